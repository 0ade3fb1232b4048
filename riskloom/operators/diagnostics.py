"""Label diagnostics: balance, duplicate keys, time coverage and segment rates.

Each report is a small DataFrame computed with map-side partial
aggregates, so a hot merchant or a hot status value costs no more than any
other group. No report needs a cross join: one-row results are combined
by union and a final aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.labels import flag_disputed_orders, flag_disputed_payments, payments_with_orders

SEGMENT_DIMENSIONS = ["payment_type", "order_channel", "transaction_status"]


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def join_coverage(labelled: DataFrame) -> DataFrame:
    """Rows of the labelled table, its disputed rows and rows that found no order."""
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("is_disputed"), F.lit(0)).cast("long").alias("disputed_rows"),
        F.count_if(F.col("order_id").isNull()).alias("rows_without_order"))


def class_balance(payments: DataFrame, disputes: DataFrame, approximate: bool = False,
                  rsd: float = 0.005) -> DataFrame:
    """Distinct disputed payment ids (from the dispute feed) over all payment rows.

    ``approximate`` counts the distinct ids with HyperLogLog++ (relative
    standard deviation ``rsd``) instead of an exact distinct aggregate.
    """
    if approximate:
        distinct_ids = F.approx_count_distinct("transaction_id", rsd)
    else:
        distinct_ids = F.count_distinct("transaction_id")
    rows = payments.agg(F.count(F.lit(1)).alias("payment_rows"),
                        F.lit(0).cast("long").alias("disputed_ids"))
    ids = disputes.agg(F.lit(0).cast("long").alias("payment_rows"),
                       distinct_ids.cast("long").alias("disputed_ids"))
    return (rows.unionByName(ids)
            .agg(F.sum("payment_rows").cast("long").alias("payment_rows"),
                 F.sum("disputed_ids").cast("long").alias("disputed_ids"))
            .withColumn("dispute_share", F.try_divide(F.col("disputed_ids").cast("double"),
                                                      F.col("payment_rows"))))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct key values (NULL counted as one value) and extra occurrences."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(key) + F.max(F.col(key).isNull().cast("long"))).alias("distinct_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
             "rows", F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
             (F.col("rows") - F.coalesce("distinct_keys", F.lit(0))).cast("long")
             .alias("extra_occurrences"))


def duplicate_key_counts(payments: DataFrame, orders: DataFrame, disputes: DataFrame) -> DataFrame:
    return (duplicate_keys(payments, "payments", "transaction_id")
            .unionByName(duplicate_keys(orders, "shop_orders", "order_id"))
            .unionByName(duplicate_keys(disputes, "disputes", "dispute_id")))


def repeat_disputed_payments(disputes: DataFrame) -> DataFrame:
    """Distinct non-null payment ids that occur in more than one dispute row."""
    return (disputes.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("repeated_payments")))


def purchase_date_range(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Earliest and latest purchase for all order rows and for disputed ones."""
    flagged = flag_disputed_orders(orders.select("order_id", "order_purchase_timestamp"), disputes)
    ts = F.col("order_purchase_timestamp")
    hit = F.col("is_disputed_order") == 1
    agg = flagged.agg(
        F.count(F.lit(1)).alias("all_orders"), F.min(ts).alias("all_min"), F.max(ts).alias("all_max"),
        F.count_if(hit).alias("d_orders"), F.min(F.when(hit, ts)).alias("d_min"),
        F.max(F.when(hit, ts)).alias("d_max"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("all_orders").alias("orders"),
                 F.col("all_min").alias("earliest"), F.col("all_max").alias("latest")),
        F.struct(F.lit("disputed").alias("scope"), F.col("d_orders").alias("orders"),
                 F.col("d_min").alias("earliest"), F.col("d_max").alias("latest")))))


def orders_per_year(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Order rows and disputed order rows per purchase year; NULL times left out."""
    flagged = flag_disputed_orders(orders.select("order_id", "order_purchase_timestamp"), disputes)
    return (flagged.where(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.year("order_purchase_timestamp").alias("purchase_year"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("is_disputed_order").cast("long").alias("disputed_orders"))
            .orderBy("purchase_year"))


def flagged_payment_orders(payments: DataFrame, orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Payments with their order rows and a no-fan-out ``is_disputed`` flag (set D)."""
    return flag_disputed_payments(payments_with_orders(payments, orders), disputes)


def dispute_rate_by_segment(flagged: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Mean flag per value of each dimension, reported separately; NULL values left out.

    All dimensions are computed in one scan: every row is expanded into one
    (dimension, value) pair per dimension before the partial aggregate.
    """
    dims = dimensions or SEGMENT_DIMENSIONS
    pairs = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                        F.col(d).cast("string").alias("value"),
                                        F.col("is_disputed").alias("flag")) for d in dims]))
    return (flagged.select(pairs).where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("payments"), F.avg("flag").alias("dispute_rate"))
            .orderBy("dimension", F.desc("dispute_rate"), "value"))


def merchant_rates(flagged: DataFrame) -> DataFrame:
    """Payment count and dispute rate per non-null merchant."""
    return (flagged.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.avg("is_disputed").alias("dispute_rate")))


def merchant_rate_spread(flagged: DataFrame, min_payments: int = 20) -> DataFrame:
    """Sample std of merchant rates (merchants with enough payments) and the overall rate.

    One grouping by merchant (NULL merchants kept as their own group for the
    overall rate) feeds one global aggregate.
    """
    per = flagged.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("is_disputed").alias("k"))
    eligible = F.col("merchant_id").isNotNull() & (F.col("n") >= min_payments)
    return per.agg(
        F.count_if(eligible).alias("merchants"),
        F.stddev_samp(F.when(eligible, F.col("k") / F.col("n"))).alias("rate_std"),
        F.try_divide(F.sum("k").cast("double"), F.sum("n")).alias("overall_rate"))


def top_merchants(flagged: DataFrame, k: int = 10, min_payments: int = 20) -> DataFrame:
    """The ``k`` merchants with the highest dispute rate among those with enough payments."""
    top = (merchant_rates(flagged).where(F.col("payments") >= min_payments)
           .orderBy(F.desc("dispute_rate"), F.asc("merchant_id")).limit(k))
    # Numbering the at most k rows that survive the limit.
    w = Window.orderBy(F.desc("dispute_rate"), F.asc("merchant_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "merchant_id", "payments", "dispute_rate")
