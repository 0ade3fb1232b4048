"""When do disputes open relative to purchase and delivery?

Delivery-time features are only usable if disputes open after delivery;
these reports check that. The gap is delivery minus opening, so a positive
gap means the dispute opened *before* delivery, and "at delivery" means the
same instant. Shares of the timing classes divide by the rows that have
both times; the missing-delivery share divides by all dispute rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import days_between, parse_event_time
from riskloom.operators.describe import describe_numeric
from riskloom.operators.labels import disputes_with_order_times


def parse_opened(disputes: DataFrame) -> DataFrame:
    """dispute_id, the opening text as given and its lenient timestamp ``opened``."""
    return disputes.select("dispute_id", "dispute_opened_at",
                           parse_event_time("dispute_opened_at").alias("opened"))


def dispute_gaps(disputes: DataFrame, orders: DataFrame) -> DataFrame:
    """Disputes with order times, the parsed opening time and both day gaps."""
    rows = disputes_with_order_times(disputes, orders)
    opened = parse_event_time("dispute_opened_at")
    return (rows.withColumn("opened", opened)
            .withColumn("delivery_minus_opened",
                        days_between("opened", "order_delivered_customer_date"))
            .withColumn("opened_minus_purchase",
                        days_between("order_purchase_timestamp", "opened")))


def dispute_timing(gaps: DataFrame) -> DataFrame:
    """Counts and shares of disputes opened before, after or at delivery."""
    gap = F.col("delivery_minus_opened")
    both = F.col("opened").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    counted = gaps.agg(
        F.count(F.lit(1)).alias("total_disputes"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("missing_delivery"),
        F.count_if(both).alias("with_both"),
        F.count_if(both & (gap > 0)).alias("before_delivery"),
        F.count_if(both & (gap < 0)).alias("after_delivery"),
        F.count_if(both & (gap == 0)).alias("at_delivery"),
        F.count_if(F.col("opened") < F.col("order_purchase_timestamp")).alias("before_purchase"))
    return counted.select(
        "*",
        share("missing_delivery", "total_disputes").alias("missing_delivery_share"),
        share("before_delivery", "with_both").alias("before_share"),
        share("after_delivery", "with_both").alias("after_share"),
        share("at_delivery", "with_both").alias("at_share"))


def share(num: str, den: str):
    """``num / den`` as a double, NULL when the divisor is 0."""
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def disputes_before_purchase(gaps: DataFrame) -> DataFrame:
    """Disputes opened strictly before their order's purchase; expected to be 0."""
    return gaps.agg(F.count_if(F.col("opened") < F.col("order_purchase_timestamp"))
                    .alias("before_purchase"))


def gap_summary(spark: SparkSession, gaps: DataFrame) -> DataFrame:
    """Distribution of both day gaps: count, mean, std, min, quartiles, max."""
    return describe_numeric(spark, gaps, ["delivery_minus_opened", "opened_minus_purchase"],
                            name_column="gap")

