"""Label diagnostics as jobs over a raw folder.

Is the dispute label usable? These jobs report class balance, duplicated
keys, repeated disputes, the time span of labels and how the dispute rate
varies by segment and merchant. ``*_SQL`` constants state the same results
in DuckDB SQL for the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import diagnostics
from riskloom.plans.common import load
from riskloom.plans.labelling import CLEAN_PAYMENTS_SQL

CLASS_BALANCE_SQL = """
SELECT (SELECT count(*) FROM payments) AS payment_rows,
       (SELECT count(DISTINCT transaction_id) FROM disputes) AS disputed_ids,
       (SELECT count(DISTINCT transaction_id) FROM disputes)::DOUBLE
         / (SELECT count(*) FROM payments) AS dispute_share"""

DUPLICATE_KEY_COUNTS_SQL = """
SELECT 'payments' AS table_name, 'transaction_id' AS key_column, count(*) AS rows,
       count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS extra_occurrences
FROM payments
UNION ALL
SELECT 'shop_orders', 'order_id', count(*),
       count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)
FROM shop_orders
UNION ALL
SELECT 'disputes', 'dispute_id', count(*),
       count(DISTINCT dispute_id) + max(CASE WHEN dispute_id IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT dispute_id) - max(CASE WHEN dispute_id IS NULL THEN 1 ELSE 0 END)
FROM disputes"""

REPEAT_DISPUTED_PAYMENTS_SQL = """
SELECT count(*) AS repeated_payments FROM (
  SELECT transaction_id FROM disputes WHERE transaction_id IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1)"""

_DISPUTED_ORDERS = "(SELECT canonical_order_id FROM disputes WHERE canonical_order_id IS NOT NULL)"

PURCHASE_DATE_RANGE_SQL = f"""
SELECT 'all' AS scope, count(*) AS orders, min(order_purchase_timestamp) AS earliest,
       max(order_purchase_timestamp) AS latest FROM shop_orders
UNION ALL
SELECT 'disputed', count(*), min(order_purchase_timestamp), max(order_purchase_timestamp)
FROM shop_orders WHERE order_id IN {_DISPUTED_ORDERS}"""

ORDERS_PER_YEAR_SQL = f"""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year, count(*) AS orders,
       count(*) FILTER (WHERE order_id IN {_DISPUTED_ORDERS}) AS disputed_orders
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""

FLAGGED_PAYMENTS_SQL = f"""
SELECT p.*, o.merchant_id, o.order_channel,
       CASE WHEN p.transaction_id IN (SELECT transaction_id FROM disputes WHERE transaction_id IS NOT NULL)
            THEN 1 ELSE 0 END AS flag
FROM ({CLEAN_PAYMENTS_SQL}) p LEFT JOIN shop_orders o ON p.canonical_order_id = o.order_id"""

DISPUTE_RATE_BY_SEGMENT_SQL = f"""
WITH d AS ({FLAGGED_PAYMENTS_SQL})
SELECT 'payment_type' AS dimension, payment_type AS value, count(*) AS payments, avg(flag) AS dispute_rate
FROM d WHERE payment_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'order_channel', order_channel, count(*), avg(flag) FROM d WHERE order_channel IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'transaction_status', transaction_status, count(*), avg(flag) FROM d
WHERE transaction_status IS NOT NULL GROUP BY 2"""

MERCHANT_DISPUTE_RATES_SQL = f"""
WITH d AS ({FLAGGED_PAYMENTS_SQL})
SELECT merchant_id, count(*) AS payments, avg(flag) AS dispute_rate
FROM d WHERE merchant_id IS NOT NULL GROUP BY 1"""

MERCHANT_RATE_SPREAD_SQL = f"""
WITH d AS ({FLAGGED_PAYMENTS_SQL}),
m AS (SELECT merchant_id, count(*) AS n, avg(flag) AS r FROM d
      WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20)
SELECT (SELECT count(*) FROM m) AS merchants, (SELECT stddev_samp(r) FROM m) AS rate_std,
       (SELECT avg(flag) FROM d) AS overall_rate"""

TOP_MERCHANTS_BY_DISPUTE_RATE_SQL = f"""
WITH d AS ({FLAGGED_PAYMENTS_SQL}),
m AS (SELECT merchant_id, count(*) AS payments, avg(flag) AS dispute_rate FROM d
      WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY dispute_rate DESC, merchant_id) AS INTEGER) AS position,
       merchant_id, payments, dispute_rate
FROM m ORDER BY dispute_rate DESC, merchant_id LIMIT 10"""


def _flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.flagged_payment_orders(raw.payments, raw.orders, raw.disputes)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.class_balance(raw.payments, raw.disputes)


def approximate_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.class_balance(raw.payments, raw.disputes, approximate=True)


def duplicate_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.duplicate_key_counts(raw.payments, raw.orders, raw.disputes)


def repeat_disputed_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.repeat_disputed_payments(load(spark, base_dir).disputes)


def purchase_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.purchase_date_range(raw.orders, raw.disputes)


def orders_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.orders_per_year(raw.orders, raw.disputes).select(
        F.col("purchase_year").cast("int"), "orders", "disputed_orders")


def dispute_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.dispute_rate_by_segment(_flagged(spark, base_dir))


def merchant_dispute_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.merchant_rates(_flagged(spark, base_dir))


def merchant_rate_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.merchant_rate_spread(_flagged(spark, base_dir))


def top_merchants_by_dispute_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.top_merchants(_flagged(spark, base_dir))


def target_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label diagnostic in one long report: (section, item, number, text).

    The flagged payment set is built once and shared by the segment and
    merchant reports; all parts run as one Spark job.
    """
    raw = load(spark, base_dir)
    flagged = diagnostics.flagged_payment_orders(raw.payments, raw.orders, raw.disputes)

    def rows(df: DataFrame, section: str, item: F.Column, number: F.Column,
             text: F.Column | None = None) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         number.cast("double").alias("number"),
                         (text if text is not None else F.lit(None)).cast("string").alias("text"))

    balance = diagnostics.class_balance(raw.payments, raw.disputes)
    dup = diagnostics.duplicate_key_counts(raw.payments, raw.orders, raw.disputes)
    rep = diagnostics.repeat_disputed_payments(raw.disputes)
    rng = diagnostics.purchase_date_range(raw.orders, raw.disputes)
    years = diagnostics.orders_per_year(raw.orders, raw.disputes)
    seg = diagnostics.dispute_rate_by_segment(flagged)
    spread = diagnostics.merchant_rate_spread(flagged)
    parts = [
        rows(balance, "class_balance", F.lit("dispute_share"), F.col("dispute_share"),
             F.concat_ws("/", "disputed_ids", "payment_rows")),
        rows(dup, "duplicate_keys", F.concat_ws(".", "table_name", "key_column"),
             F.col("extra_occurrences"), F.col("rows")),
        rows(rep, "repeat_disputes", F.lit("repeated_payments"), F.col("repeated_payments")),
        rows(rng, "purchase_date_range", F.col("scope"), F.col("orders"),
             F.concat_ws(" to ", F.col("earliest").cast("string"), F.col("latest").cast("string"))),
        rows(years, "orders_per_year", F.col("purchase_year"), F.col("orders"),
             F.col("disputed_orders")),
        rows(seg, "dispute_rate_by_segment", F.concat_ws("=", "dimension", "value"),
             F.col("dispute_rate"), F.col("payments")),
        rows(spread, "merchant_rate_spread", F.lit("rate_std"), F.col("rate_std"),
             F.concat_ws(" ", F.lit("merchants"), F.col("merchants").cast("string"),
                         F.lit("overall_rate"), F.col("overall_rate").cast("string"))),
    ]
    return reduce(DataFrame.unionByName, parts)
