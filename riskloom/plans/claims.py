"""Dispute reports and the canonical payment table of a raw folder.

Feeds are exported again and again, so a dispute, a payment or an order can
occur in several rows. These jobs count each of them once. ``*_SQL`` constants
state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import parse_event_time
from riskloom.operators.joins import left_join_spread_nulls
from riskloom.operators.labels import fullest_orders
from riskloom.plans.common import load, source_name, store_report, work_path
from riskloom.plans.labelling import CLEAN_PAYMENTS_SQL
from riskloom.plans.timing import OPENED_SQL
from riskloom.sources.stages import read_stage, write_stage
from riskloom.sources.tables import ORDER_COLUMNS, PAYMENT_COLUMNS, payments_columns

MICROS_PER_WEEK = 7 * 86_400_000_000
#: Frequent Spanish words that English claims do not use.
SPANISH_WORDS = ["el", "los", "las", "una", "del", "por", "que"]


def distinct_disputes(disputes: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-null dispute id once, with ``columns`` of the copy that sorts first."""
    return (disputes.where(F.col("dispute_id").isNotNull()).groupBy("dispute_id")
            .agg(F.min(F.struct(*columns)).alias("copy")).select("dispute_id", "copy.*"))


# ---------------------------------------------------------------- reasons

DISPUTE_RATE_BY_REASON_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dispute_id ORDER BY dispute_reason NULLS FIRST,
             dispute_status NULLS FIRST, transaction_id NULLS FIRST) AS copy FROM disputes
             WHERE dispute_id IS NOT NULL) WHERE copy = 1)
SELECT dispute_reason, dispute_status, count(*) AS disputes,
       coalesce(sum(CASE WHEN isnan(dispute_amount) THEN NULL ELSE dispute_amount END), 0.0) AS disputed_amount,
       count(DISTINCT transaction_id) / nullif((SELECT count(*) FROM payments), 0)::DOUBLE AS dispute_rate
FROM d GROUP BY ALL"""


def dispute_rate_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, amount and rate of disputes per reason and status."""
    raw = load(spark, base_dir)
    disputes = distinct_disputes(raw.disputes, ["dispute_reason", "dispute_status", "transaction_id", "dispute_amount"])
    groups = disputes.groupBy("dispute_reason", "dispute_status").agg(
        F.count(F.lit(1)).alias("disputes"),
        F.coalesce(F.sum(F.col("dispute_amount").cast("decimal(28,10)")).cast("double"), F.lit(0.0)).alias("disputed_amount"),
        F.count_distinct("transaction_id").alias("payments"))
    total = raw.payments.agg(F.count(F.lit(1)).alias("total"))
    return groups.join(F.broadcast(total)).select(  # the total is a single row
        "dispute_reason", "dispute_status", "disputes", "disputed_amount",
        F.try_divide(F.col("payments").cast("double"), F.col("total").cast("double")).alias("dispute_rate"))


# ---------------------------------------------------------------- claim texts

CLAIM_TEXT_PROFILE_SQL = f"""
WITH d AS (SELECT dispute_id, arg_min(claim_text, coalesce(claim_text, '')) AS claim_text FROM disputes
           WHERE dispute_id IS NOT NULL GROUP BY 1),
k AS (SELECT length(claim_text) AS n, CASE
        WHEN claim_text IS NULL THEN 'missing'
        WHEN regexp_full_match(claim_text, '[\\pZ\\s\\x0B\\x{{85}}]*') THEN 'blank'
        WHEN regexp_matches(claim_text, '[\\x{{900}}-\\x{{97F}}]') THEN 'hi'
        WHEN regexp_matches(claim_text, '(?i)(^|\\PL)({"|".join(SPANISH_WORDS)})($|\\PL)') THEN 'es'
        WHEN regexp_matches(claim_text, '[A-Za-z]') THEN 'en' ELSE 'other' END AS kind FROM d)
SELECT kind, count(*) AS disputes, count(*) / (SELECT count(*) FROM k)::DOUBLE AS share, min(n) AS min_chars,
       quantile_cont(n, 0.5)::DOUBLE AS median_chars, max(n) AS max_chars
FROM k GROUP BY kind"""


def claim_kind(text: str) -> Column:
    """Whether a claim is missing or blank, or which reader it needs (hi, es, en, other)."""
    t = F.col(text)
    return (F.when(t.isNull(), "missing").when(t.rlike(r"(?U)^\s*\z"), "blank")
            .when(t.rlike(r"[\x{900}-\x{97F}]"), "hi")
            .when(t.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(SPANISH_WORDS)})(?!\p{{L}})"), "es")
            .when(t.rlike("[A-Za-z]"), "en").otherwise("other"))


def claim_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and length of claims by the reader they need."""
    claims = distinct_disputes(load(spark, base_dir).disputes, ["claim_text"])
    chars = F.length("claim_text")
    kinds = claims.select(claim_kind("claim_text").alias("kind"), chars.cast("bigint").alias("n")).groupBy("kind").agg(
        F.count(F.lit(1)).alias("disputes"), F.min("n").alias("min_chars"),
        F.percentile("n", 0.5).alias("median_chars"), F.max("n").alias("max_chars"))
    everything = F.sum("disputes").over(Window.partitionBy())  # over six rows at most
    return kinds.select("kind", "disputes", (F.col("disputes") / everything).alias("share"),
                        "min_chars", "median_chars", "max_chars")


# ---------------------------------------------------------------- arrival of disputes

DISPUTE_VINTAGE_CURVE_SQL = f"""
WITH p AS (SELECT transaction_id, min(paid_at) AS paid_at FROM payments WHERE transaction_id IS NOT NULL GROUP BY 1),
d AS (SELECT transaction_id, min({OPENED_SQL}) AS opened FROM disputes GROUP BY 1),
j AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS cohort_month, d.transaction_id IS NOT NULL AS disputed,
             CAST(floor(epoch_us(opened - paid_at) / {MICROS_PER_WEEK}.0) AS BIGINT) AS age_weeks
      FROM p LEFT JOIN d USING (transaction_id)),
m AS (SELECT cohort_month, count(*) AS payments FROM j GROUP BY 1),
n AS (SELECT cohort_month, age_weeks, count(*) AS newly_disputed FROM j WHERE disputed GROUP BY ALL),
c AS (SELECT n.*, CASE WHEN age_weeks IS NOT NULL THEN CAST(sum(newly_disputed) OVER (
        PARTITION BY cohort_month ORDER BY age_weeks NULLS LAST) AS BIGINT) END AS disputed_so_far FROM n)
SELECT c.*, payments, disputed_so_far / payments::DOUBLE AS disputed_share
FROM c JOIN m ON m.cohort_month IS NOT DISTINCT FROM c.cohort_month"""


def dispute_vintage_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each payment month disputed by age in weeks: how long until labels can be trusted."""
    raw = load(spark, base_dir)
    paid = (raw.payments.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(F.min("paid_at").alias("paid_at")))
    opened = (raw.disputes.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
              .agg(F.min(parse_event_time("dispute_opened_at")).alias("opened"), F.lit(True).alias("disputed")))
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("opened")) / F.lit(float(MICROS_PER_WEEK)))
    cells = (paid.join(opened, "transaction_id", "left")
             .groupBy(F.trunc(F.col("paid_at").cast("date"), "month").alias("cohort_month"), "disputed",
                      age.cast("bigint").alias("age_weeks")).agg(F.count(F.lit(1)).alias("n")))
    # From here on there is one row per month and week.
    month = Window.partitionBy("cohort_month")
    so_far = F.sum("n").over(month.orderBy(F.asc_nulls_last("age_weeks")).rangeBetween(Window.unboundedPreceding, 0))
    curve = (cells.withColumn("payments", F.sum("n").over(month)).where("disputed")
             .withColumn("disputed_so_far", F.when(F.col("age_weeks").isNotNull(), so_far)))
    return curve.select("cohort_month", "age_weeks", F.col("n").alias("newly_disputed"), "disputed_so_far", "payments",
                        (F.col("disputed_so_far") / F.col("payments")).alias("disputed_share"))


# ---------------------------------------------------------------- canonical payments

_PAYMENT_NAMES, _ORDER_NAMES = [c for c, _ in PAYMENT_COLUMNS], [c for c, _ in ORDER_COLUMNS]
_TEXT = {c for c, t in PAYMENT_COLUMNS + ORDER_COLUMNS if isinstance(t, T.StringType)} - {"transaction_id"}
_NULLS_SQL = " + ".join(f"({c} IS NULL)::INT" for c in _ORDER_NAMES)
_ORDER_RANK_SQL = ", ".join(f"{c} NULLS FIRST" for c in ["order_status", *_ORDER_NAMES])

CANONICAL_PAYMENTS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST,
             {", ".join(f"{c} NULLS FIRST" for c in _PAYMENT_NAMES)}) AS copy FROM ({CLEAN_PAYMENTS_SQL})
           WHERE transaction_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_NULLS_SQL}, {_ORDER_RANK_SQL}) AS snapshot
      FROM shop_orders),
d AS (SELECT transaction_id AS txn, count(DISTINCT dispute_id) AS n, min({OPENED_SQL}) AS opened
      FROM disputes WHERE dispute_id IS NOT NULL GROUP BY 1)
SELECT {", ".join(f"lower(regexp_replace({c}, '^[{chr(92)}pZ{chr(92)}s]+|[{chr(92)}pZ{chr(92)}s]+$', '', 'g')) AS {c}"
                  if c in _TEXT else c for c in _PAYMENT_NAMES + _ORDER_NAMES)},
       coalesce(d.n, 0) AS dispute_count, CAST(coalesce(d.n, 0) > 0 AS INTEGER) AS is_disputed,
       d.opened AS first_dispute_opened
FROM (SELECT * FROM p WHERE copy = 1) p
LEFT JOIN (SELECT * FROM o WHERE snapshot = 1) o ON canonical_order_id = order_id
LEFT JOIN d ON transaction_id = txn"""


def current_payments(payments: DataFrame) -> DataFrame:
    """The latest ingested row of every transaction id; the one that sorts first if there are several."""
    names = payments_columns(payments)
    age = F.coalesce(-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingested_at")),
                     F.lit((1 << 63) - 1))
    return (payments.where(F.col("transaction_id").isNotNull()).groupBy(F.col("transaction_id").alias("__key"))
            .agg(F.min(F.struct(age.alias("__age"), *names)).alias("row")).select(*[F.col("row")[c].alias(c) for c in names]))


def canonical_table(payments: DataFrame, orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row per transaction id with its order and its dispute history; text in lower case and trimmed."""
    joined = left_join_spread_nulls(current_payments(payments), fullest_orders(orders), "canonical_order_id", "order_id")
    per_payment = disputes.where("dispute_id is not null and transaction_id is not null").groupBy(
        F.col("transaction_id").alias("__txn")).agg(
        F.count_distinct("dispute_id").alias("dispute_count"),
        F.min(parse_event_time("dispute_opened_at")).alias("first_dispute_opened"))
    joined = joined.join(per_payment, joined["transaction_id"] == per_payment["__txn"], "left").drop("__txn")
    clean = {c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")).alias(c) for c in _TEXT}
    count = F.coalesce("dispute_count", F.lit(0))
    return joined.select(*[clean.get(c, F.col(c)) for c in joined.columns if c not in per_payment.columns],
                         count.alias("dispute_count"), (count > 0).cast("int").alias("is_disputed"), "first_dispute_opened")


def repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each feed that repeat an id, and so do not reach the canonical table."""
    raw = load(spark, base_dir)
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(key).alias("rows"),
                    (F.count(key) - F.count_distinct(key)).alias("repeated_rows"))
             for name, df, key in [("payments", raw.payments, "transaction_id"), ("shop_orders", raw.orders, "order_id"),
                                   ("disputes", raw.disputes, "dispute_id")]]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def canonical_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical table, written to the shared folder and read back, with its report beside it."""
    raw = load(spark, base_dir)
    path = work_path(spark, "canonical_payments", source_name(base_dir))
    write_stage(canonical_table(raw.payments, raw.orders, raw.disputes), path)
    store_report(repeated_rows(spark, base_dir), base_dir, "canonical_payments", "repeated_rows")
    return read_stage(spark, path)
