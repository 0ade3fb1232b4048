"""Dispute timing and purchase calendar jobs over a raw folder.

``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import purchase_dow, purchase_hour, purchase_year
from riskloom.operators import timing
from riskloom.plans.common import load, store_report

# Lenient reading of the opening text: two layouts, valid calendar times only.
OPENED_SQL = """CASE WHEN regexp_full_match(dispute_opened_at,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(replace(dispute_opened_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""

DISPUTE_OPENED_PARSING_SQL = f"""
SELECT dispute_id, dispute_opened_at, {OPENED_SQL} AS opened FROM disputes"""

GAPS_SQL = f"""
SELECT d.*, o.order_purchase_timestamp, o.order_delivered_customer_date,
       {OPENED_SQL.replace('dispute_opened_at', 'd.dispute_opened_at')} AS opened
FROM disputes d LEFT JOIN shop_orders o ON o.order_id = d.canonical_order_id"""

DISPUTE_TIMING_REPORT_SQL = f"""
WITH g AS (SELECT *, epoch_us(order_delivered_customer_date - opened) / 86400e6 AS gap FROM ({GAPS_SQL})),
c AS (
  SELECT count(*) AS total_disputes,
         count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_delivery,
         count(*) FILTER (WHERE gap IS NOT NULL) AS with_both,
         count(*) FILTER (WHERE gap > 0) AS before_delivery,
         count(*) FILTER (WHERE gap < 0) AS after_delivery,
         count(*) FILTER (WHERE gap = 0) AS at_delivery,
         count(*) FILTER (WHERE opened < order_purchase_timestamp) AS before_purchase
  FROM g)
SELECT *, missing_delivery::DOUBLE / nullif(total_disputes, 0) AS missing_delivery_share,
       before_delivery::DOUBLE / nullif(with_both, 0) AS before_share,
       after_delivery::DOUBLE / nullif(with_both, 0) AS after_share,
       at_delivery::DOUBLE / nullif(with_both, 0) AS at_share
FROM c"""

DISPUTES_BEFORE_PURCHASE_SQL = f"""
SELECT count(*) FILTER (WHERE opened < order_purchase_timestamp) AS before_purchase FROM ({GAPS_SQL})"""

DISPUTE_GAP_SUMMARY_SQL = f"""
WITH g AS (SELECT epoch_us(order_delivered_customer_date - opened) / 86400e6 AS a,
                  epoch_us(opened - order_purchase_timestamp) / 86400e6 AS b FROM ({GAPS_SQL})),
l AS (SELECT 'delivery_minus_opened' AS gap, a AS x FROM g UNION ALL
      SELECT 'opened_minus_purchase', b FROM g)
SELECT gap, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM l GROUP BY gap"""

PURCHASE_CALENDAR_PARTS_SQL = """
SELECT order_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dow
FROM shop_orders"""


def _gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return timing.dispute_gaps(raw.disputes, raw.orders)


def dispute_opened_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    return timing.parse_opened(load(spark, base_dir).disputes)


def dispute_timing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of disputes before and after delivery; the summary of both day gaps is stored beside them."""
    counts, summary = dispute_timing_full_report(spark, base_dir)
    store_report(summary, base_dir, "dispute_timing_report", "gap_summary")
    return counts


def disputes_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return timing.disputes_before_purchase(_gaps(spark, base_dir))


def dispute_gap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return timing.gap_summary(spark, _gaps(spark, base_dir))


def dispute_timing_full_report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Timing counts and the summary of both day gaps, from one parsed join."""
    gaps = _gaps(spark, base_dir)
    return timing.dispute_timing(gaps), timing.gap_summary(spark, gaps)


def purchase_calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = load(spark, base_dir).orders
    ts = F.col("order_purchase_timestamp")
    return orders.select("order_id", purchase_year(ts).cast("int").alias("purchase_year"),
                         purchase_hour(ts).cast("int").alias("purchase_hour"),
                         purchase_dow(ts).cast("int").alias("purchase_dow"))
