"""Customer and merchant history jobs over a raw folder.

``*_SQL`` constants state the same results in DuckDB SQL (plain windows,
and a brute-force correlated count for the point-in-time variant); the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import describe, history, labels
from riskloom.plans.common import load, source_name, store_report, work_path
from riskloom.plans.labelling import CLEAN_PAYMENTS_SQL, LABELLED_PAYMENTS_SQL
from riskloom.plans.timing import OPENED_SQL
from riskloom.sources.stages import read_stage, write_stage

_ORDERING = ("order_purchase_timestamp ASC NULLS LAST, order_id ASC, "
             "delivery_delay_days ASC NULLS FIRST, order_status ASC NULLS FIRST")

CUSTOMER_HISTORY_SQL = f"""
WITH v AS (SELECT canonical_order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS s
           FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY 1),
o AS (SELECT o.*, coalesce(v.s, 0) AS v,
             CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS c,
             CASE WHEN delivery_delay_days > 0 THEN 1 ELSE 0 END AS late,
             coalesce(delivery_delay_days, 0.0) AS d0
      FROM shop_orders o LEFT JOIN v ON v.canonical_order_id = o.order_id),
w AS (SELECT order_id, delivery_delay_days, order_purchase_timestamp,
             count(*) OVER pw AS n, CAST(coalesce(sum(v) OVER pw, 0) AS DOUBLE) AS spend,
             coalesce(sum(c) OVER pw, 0) AS cancels, coalesce(sum(late) OVER pw, 0) AS lates,
             coalesce(sum(d0) OVER pw, 0.0) AS delays,
             lag(order_purchase_timestamp) OVER (PARTITION BY customer_id ORDER BY {_ORDERING}) AS prev
      FROM o WHERE customer_id IS NOT NULL
      WINDOW pw AS (PARTITION BY customer_id ORDER BY {_ORDERING}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT order_id, CAST(n AS BIGINT) AS customer_previous_order_count,
       CAST(spend AS DOUBLE) AS customer_previous_total_spend,
       spend / nullif(n, 0) AS customer_previous_avg_order_value,
       CAST(cancels AS BIGINT) AS customer_previous_cancel_count,
       cancels / nullif(n, 0) AS customer_previous_cancellation_rate,
       CASE WHEN delivery_delay_days IS NOT NULL THEN delays / nullif(n, 0) END
         AS customer_previous_avg_delivery_delay,
       lates / nullif(n, 0) AS customer_previous_delayed_order_rate,
       epoch_us(order_purchase_timestamp - prev) / 86400e6 AS customer_days_since_previous_order
FROM w
UNION ALL
SELECT order_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM shop_orders WHERE customer_id IS NULL"""

MERCHANT_HISTORY_SQL = f"""
WITH o AS (SELECT o.*, CASE WHEN order_id IN (SELECT canonical_order_id FROM disputes
                                             WHERE canonical_order_id IS NOT NULL) THEN 1 ELSE 0 END AS f
           FROM shop_orders o),
w AS (SELECT order_id, count(*) OVER pw AS n, coalesce(sum(f) OVER pw, 0) AS k
      FROM o WHERE merchant_id IS NOT NULL
      WINDOW pw AS (PARTITION BY merchant_id ORDER BY {_ORDERING}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT order_id, CAST(n AS BIGINT) AS merchant_previous_order_count,
       CAST(k AS BIGINT) AS merchant_previous_dispute_count,
       k / nullif(n, 0) AS merchant_previous_dispute_rate
FROM w
UNION ALL
SELECT order_id, NULL, NULL, NULL FROM shop_orders WHERE merchant_id IS NULL"""

POINT_IN_TIME_MERCHANT_HISTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY {_ORDERING}) - 1 AS rk
           FROM shop_orders WHERE merchant_id IS NOT NULL),
f AS (SELECT canonical_order_id, min(opened) AS fo
      FROM (SELECT canonical_order_id, {OPENED_SQL} AS opened FROM disputes)
      WHERE opened IS NOT NULL AND canonical_order_id IS NOT NULL GROUP BY 1),
rf AS (SELECT r.*, f.fo FROM r LEFT JOIN f ON f.canonical_order_id = r.order_id),
k AS (SELECT a.order_id, a.rk,
             CASE WHEN a.order_purchase_timestamp IS NOT NULL THEN
               (SELECT count(*) FROM rf b WHERE b.merchant_id = a.merchant_id AND b.rk < a.rk
                  AND b.fo < a.order_purchase_timestamp) END AS known
      FROM rf a)
SELECT order_id, CAST(rk AS BIGINT) AS merchant_previous_order_count,
       CAST(known AS BIGINT) AS known_disputed_count, known / nullif(rk, 0) AS known_dispute_rate
FROM k
UNION ALL
SELECT order_id, NULL, NULL, NULL FROM shop_orders WHERE merchant_id IS NULL"""

MERCHANT_COLD_START_SQL = f"""
WITH h AS ({MERCHANT_HISTORY_SQL})
SELECT count(*) FILTER (WHERE merchant_previous_order_count = 0) AS cold_orders, count(*) AS total_rows,
       (count(*) FILTER (WHERE merchant_previous_order_count = 0))::DOUBLE / count(*) AS cold_share
FROM h"""

_FEATURE_STATS = """count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max"""


def _summary_sql() -> str:
    parts = [f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM c"
             for c in history.CUSTOMER_FEATURES]
    parts += [f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM m"
              for c in history.MERCHANT_FEATURES]
    return (f"WITH c AS ({CUSTOMER_HISTORY_SQL}), m AS ({MERCHANT_HISTORY_SQL}), "
            f"l AS ({' UNION ALL '.join(parts)}) "
            f"SELECT feature, {_FEATURE_STATS} FROM l GROUP BY feature")


HISTORY_FEATURE_SUMMARY_SQL = _summary_sql()

HISTORY_ENRICHED_PAYMENTS_SQL = f"""
WITH l AS ({LABELLED_PAYMENTS_SQL}), c AS ({CUSTOMER_HISTORY_SQL}), m AS ({MERCHANT_HISTORY_SQL})
SELECT l.transaction_id, l.dispute_id, l.order_id, l.is_disputed,
       {', '.join('c.' + f for f in history.CUSTOMER_FEATURES)},
       {', '.join('m.' + f for f in history.MERCHANT_FEATURES)}
FROM l LEFT JOIN c ON c.order_id = l.order_id LEFT JOIN m ON m.order_id = l.order_id"""


def customer_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return history.customer_history(raw.orders, raw.payments)


def merchant_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return history.merchant_history(raw.orders, raw.disputes)


def build_customer_history(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the customer history table (replacing it) and summarise its features."""
    write_stage(customer_history_table(spark, base_dir), out_path)
    stored = read_stage(spark, out_path)
    return stored, describe.describe_numeric(spark, stored, history.CUSTOMER_FEATURES)


def build_merchant_history(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the merchant history table (replacing it) and report the cold-start share."""
    write_stage(merchant_history_table(spark, base_dir), out_path)
    stored = read_stage(spark, out_path)
    return stored, history.cold_start(stored)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    stored, summary = build_customer_history(spark, base_dir, work_path(spark, "customer_history", source_name(base_dir)))
    store_report(summary, base_dir, "customer_history", "summary")
    return stored


def merchant_history(spark: SparkSession, base_dir: str) -> DataFrame:
    stored, cold = build_merchant_history(spark, base_dir, work_path(spark, "merchant_history", source_name(base_dir)))
    store_report(cold, base_dir, "merchant_history", "cold_start")
    return stored


def point_in_time_merchant_history(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load(spark, base_dir)
    return history.point_in_time_merchant_history(raw.orders, raw.disputes)


def merchant_cold_start(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.cold_start(merchant_history_table(spark, base_dir))


def history_feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = describe.describe_numeric(spark, customer_history_table(spark, base_dir),
                                     history.CUSTOMER_FEATURES)
    merch = describe.describe_numeric(spark, merchant_history_table(spark, base_dir),
                                      history.MERCHANT_FEATURES)
    return cust.unionByName(merch)


def approximate_history_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    cust = describe.approximate_quartiles(customer_history_table(spark, base_dir),
                                          history.CUSTOMER_FEATURES)
    merch = describe.approximate_quartiles(merchant_history_table(spark, base_dir),
                                           history.MERCHANT_FEATURES)
    return cust.unionByName(merch)


def enriched_payments(spark: SparkSession, base_dir: str, carry: list[str] | None = None) -> DataFrame:
    """Labelled rows with the eleven history features of their order attached."""
    raw = load(spark, base_dir)
    labelled = labels.label_payments(raw.payments, raw.orders, raw.disputes)
    if carry is not None:
        labelled = labelled.select(*carry)
    cust = history.customer_history(raw.orders, raw.payments)
    merch = history.merchant_history(raw.orders, raw.disputes)
    return history.attach_history(labelled, cust, merch)


def history_enriched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    out = enriched_payments(spark, base_dir, ["transaction_id", "dispute_id", "order_id", "is_disputed"])
    return out.select("transaction_id", "dispute_id", "order_id", "is_disputed",
                      *history.CUSTOMER_FEATURES, *history.MERCHANT_FEATURES)

