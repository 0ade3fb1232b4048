"""Jobs that build the labelled table and the dispute flags from a raw folder.

Each job takes a SparkSession and the folder that holds ``payments``,
``shop_orders`` and ``disputes`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views of those names;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import diagnostics, labels
from riskloom.plans.common import load, source_name, store_report, work_path
from riskloom.sources.stages import read_stage, write_stage
from riskloom.sources.tables import DISPUTES, ORDER_COLUMNS, ORDERS, PAYMENT_COLUMNS, PAYMENTS

# A NaN amount means missing, as does NULL.
CLEAN_PAYMENTS_SQL = """
SELECT transaction_id, canonical_order_id,
       CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END AS payment_value,
       payment_type, payment_installments, authorization_status, transaction_status,
       paid_at, ingested_at
FROM payments"""

LABELLED_PAYMENTS_SQL = f"""
WITH p AS ({CLEAN_PAYMENTS_SQL})
SELECT p.*, o.order_id, o.customer_id, o.merchant_id, o.order_status, o.order_channel,
       o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.delivery_delay_days, o.purchase_to_delivery_days, o.derived_delivery_state,
       o.payment_total, o.payment_count,
       d.dispute_id, d.dispute_type, d.dispute_reason, d.dispute_amount, d.dispute_status,
       CAST(CASE WHEN d.dispute_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_disputed
FROM p
LEFT JOIN shop_orders o ON p.canonical_order_id = o.order_id
LEFT JOIN disputes d ON p.transaction_id = d.transaction_id"""

DISPUTE_LABELS_SQL = """
SELECT transaction_id, dispute_id, dispute_type, dispute_reason, dispute_amount,
       dispute_status, CAST(1 AS INTEGER) AS is_disputed
FROM disputes"""

PAYMENTS_WITH_ORDERS_SQL = f"""
WITH p AS ({CLEAN_PAYMENTS_SQL})
SELECT p.*, o.*
FROM p LEFT JOIN shop_orders o ON p.canonical_order_id = o.order_id"""

JOIN_COVERAGE_SQL = f"""
WITH l AS ({LABELLED_PAYMENTS_SQL})
SELECT count(*) AS rows, CAST(sum(is_disputed) AS BIGINT) AS disputed_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS rows_without_order
FROM l"""

TABLE_SHAPES_SQL = """
SELECT 'payments' AS table_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count FROM payments
UNION ALL SELECT 'shop_orders', count(*), CAST(15 AS INTEGER) FROM shop_orders
UNION ALL SELECT 'disputes', count(*), CAST(9 AS INTEGER) FROM disputes"""

ORDER_PAYMENT_VALUE_SQL = f"""
WITH p AS ({CLEAN_PAYMENTS_SQL}),
per AS (SELECT canonical_order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS v
        FROM p GROUP BY 1)
SELECT o.order_id, coalesce(per.v, 0.0) AS order_value
FROM (SELECT DISTINCT order_id FROM shop_orders) o
LEFT JOIN per ON per.canonical_order_id = o.order_id"""

DISPUTES_WITH_ORDER_TIMES_SQL = """
SELECT d.dispute_id, d.transaction_id, d.canonical_order_id, d.dispute_opened_at,
       o.order_purchase_timestamp, o.order_delivered_customer_date
FROM disputes d LEFT JOIN shop_orders o ON o.order_id = d.canonical_order_id"""

DISPUTED_ORDER_FLAGS_SQL = """
SELECT o.order_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM disputes d WHERE d.canonical_order_id = o.order_id)
            THEN 1 ELSE 0 END AS INTEGER) AS is_disputed_order
FROM (SELECT DISTINCT order_id FROM shop_orders) o"""

DISPUTED_PAYMENT_FLAGS_SQL = """
SELECT p.transaction_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM disputes d WHERE d.transaction_id = p.transaction_id)
            THEN 1 ELSE 0 END AS INTEGER) AS is_disputed
FROM payments p"""

DISPUTED_ORDERS_SQL = """
SELECT o.* FROM shop_orders o
WHERE o.order_id IN (SELECT canonical_order_id FROM disputes WHERE canonical_order_id IS NOT NULL)"""

DISPUTED_ORDER_IDS_SQL = """
SELECT DISTINCT canonical_order_id FROM disputes WHERE canonical_order_id IS NOT NULL"""


def labelled_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled table, lazily (no write)."""
    raw = load(spark, base_dir)
    return labels.label_payments(raw.payments, raw.orders, raw.disputes)


def build_labelled_table(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the labelled table to ``out_path`` (replacing it) and report its coverage.

    Returns the re-read table and a one-row report of rows, disputed rows
    and rows without an order, computed from the written copy.
    """
    write_stage(labelled_table(spark, base_dir), out_path)
    stored = read_stage(spark, out_path)
    return stored, diagnostics.join_coverage(stored)


def labelled_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled table, written to the shared folder and read back, with its coverage report beside it."""
    stored, coverage = build_labelled_table(spark, base_dir, work_path(spark, "labelled_payments", source_name(base_dir)))
    store_report(coverage, base_dir, "labelled_payments", "coverage")
    return stored


def dispute_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.dispute_labels(load(spark, base_dir).disputes)


def payments_with_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return labels.payments_with_orders(raw.payments, raw.orders)


def join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.join_coverage(labelled_table(spark, base_dir))


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return diagnostics.table_shapes({PAYMENTS: raw.payments, ORDERS: raw.orders,
                                     DISPUTES: raw.disputes})


def order_payment_value(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return labels.order_payment_value(raw.orders, raw.payments)


def disputes_with_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return labels.disputes_with_order_times(raw.disputes, raw.orders)


def disputed_order_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return labels.flag_disputed_orders(raw.orders.select("order_id").distinct(), raw.disputes)


def disputed_payment_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return labels.flag_disputed_payments(raw.payments.select("transaction_id"), raw.disputes)


def disputed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return labels.disputed_orders(raw.orders, raw.disputes)


def disputed_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.disputed_order_ids(load(spark, base_dir).disputes)


def labelled_columns() -> list[str]:
    """Column order of the labelled table."""
    return ([c for c, _ in PAYMENT_COLUMNS] + [c for c, _ in ORDER_COLUMNS]
            + ["dispute_id", *labels.DISPUTE_ATTRIBUTES, "is_disputed"])
