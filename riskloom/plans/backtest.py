"""Backtest of the risk model: train on the past as it was known, test on the next quarter.

A random split tells how well the model ranks payments of the same months. In
production it meets later ones, and the disputes of recent payments are not yet
in. Here every quarter has a model of its own, fitted to all earlier payments
with the disputes opened before the quarter.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.quantiles import exact_quantiles
from riskloom.operators import features, metrics, models
from riskloom.plans.claims import CANONICAL_PAYMENTS_SQL, canonical_table
from riskloom.plans.common import load
from riskloom.sources.stages import checkpoint

_OUTCOME = ["dispute_count", "is_disputed", "first_dispute_opened"]
_RATIO = "total_to_value_ratio"
_KNOWN = "is_known_disputed"
_WEIGHT = "class_weight"

BACKTEST_COUNTS_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('quarter', paid_at) AS DATE) AS quarter FROM ({CANONICAL_PAYMENTS_SQL})),
q AS (SELECT DISTINCT quarter AS quarter_start FROM p WHERE quarter > (SELECT min(quarter) FROM p))
SELECT quarter_start, count(*) FILTER (quarter < quarter_start) AS train_rows,
       count(*) FILTER (quarter < quarter_start AND first_dispute_opened < quarter_start) AS train_disputed,
       count(*) FILTER (quarter = quarter_start) AS test_rows,
       count(*) FILTER (quarter = quarter_start AND is_disputed = 1) AS test_disputed
FROM p, q GROUP BY quarter_start"""


def backtest(payments: DataFrame, review_share: float = 0.1, parallelism: int = 4) -> DataFrame:
    """One row per quarter of ``paid_at`` but the first: counts, ROC-AUC and recall of the reviewed share.

    ``payments`` has one row per payment, like the canonical table. Medians,
    bucket edges, levels and class weights come from each model's training rows
    alone. ``roc_auc`` and ``recall`` are null where the training or the test rows
    have one class only. Payments without a time take no part.
    """
    spark = payments.sparkSession
    rows = payments.where(F.col("paid_at").isNotNull()).withColumn("quarter", F.trunc(F.col("paid_at").cast("date"), "quarter"))
    rows = checkpoint(rows)
    quarters = [row.quarter for row in rows.select("quarter").distinct().orderBy("quarter").collect()][1:]
    schema = ("quarter_start date, train_rows bigint, train_disputed bigint, test_rows bigint, test_disputed bigint, "
              "roc_auc double, recall double")
    if not quarters:
        return spark.createDataFrame([], schema)
    counts = _class_counts(rows, quarters)
    fitted = [q for q in quarters if 0 < counts[q][1] < counts[q][0] and 0 < counts[q][3] < counts[q][2]]
    quality = {}
    if fitted:
        states = _feature_states(rows, fitted)

        def scores(quarter: date) -> DataFrame:
            train_rows, disputed = counts[quarter][:2]
            past = rows.where(F.col("quarter") < F.lit(quarter)).withColumn(_KNOWN, _opened_before(quarter).cast("int"))
            weight = F.when(F.col(_KNOWN) == 1, train_rows / (2 * disputed)).otherwise(train_rows / (2 * (train_rows - disputed)))
            state = states[quarter]
            columns = [f"feature_{i}" for i in range(len(state.features))]
            model = models.fit_pipeline(past.drop(*_OUTCOME).withColumn(_WEIGHT, weight), features.feature_statement(state), columns,
                                        models.logistic(_WEIGHT, _KNOWN, train_rows, tol=1e-8))
            return models.score(model, rows.where(F.col("quarter") == F.lit(quarter)), ["quarter", "is_disputed"])

        with models.compiled_features(spark):
            with ThreadPoolExecutor(parallelism) as pool:
                scored = list(pool.map(scores, fitted))
            everything = scored[0]
            for part in scored[1:]:
                everything = everything.unionAll(part)
            everything = checkpoint(everything)
        quality = _quality(everything, fitted, review_share)
    return spark.createDataFrame([(q, *counts[q], *quality.get(q, (None, None))) for q in quarters], schema)


def _opened_before(quarter: date) -> Column:
    return F.coalesce(F.col("first_dispute_opened") < F.lit(quarter).cast("timestamp_ntz"), F.lit(False))


def _class_counts(rows: DataFrame, quarters: list[date]) -> dict[date, tuple[int, int, int, int]]:
    """Training rows, disputed ones, test rows and disputed ones of every quarter, in one pass."""
    sums = []
    for i, quarter in enumerate(quarters):
        past, own = F.col("quarter") < F.lit(quarter), F.col("quarter") == F.lit(quarter)
        sums += [F.count_if(condition).alias(f"n{i}_{j}") for j, condition in enumerate(
            (past, past & _opened_before(quarter), own, own & (F.col("is_disputed") == 1)))]
    found = rows.agg(*sums).first()
    return {quarter: tuple(found[4 * i:4 * i + 4]) for i, quarter in enumerate(quarters)}


def _feature_states(rows: DataFrame, quarters: list[date]) -> dict[date, features.FeatureState]:
    """What the features of every quarter's model need from its training rows.

    The statistics of all quarters are found together: a value counts for each
    quarter after its own.
    """
    def past(quarter: date, value: Column) -> Column:
        return F.when(F.col("quarter") < F.lit(quarter), value)

    plain = rows.drop(*_OUTCOME)
    derived = features.with_derived(plain, features.FeatureState())
    names = [name for name, _ in features.model_feature_columns(derived)]
    # Kept once for all quarters; a copy of the values for each quarter would not fit in memory.
    derived = derived.select("quarter", *names).persist(StorageLevel.MEMORY_AND_DISK)
    wide = derived.select(*[past(q, F.col(name)).alias(f"{name}_{i}") for i, q in enumerate(quarters) for name in names])
    medians = {name: found[0] for name, found in exact_quantiles(wide, wide.columns, [0.5], persist=False).items()}
    amounts = [medians[f"payment_value_{i}"] for i in range(len(quarters))]
    filled = derived.select(*[past(q, features.fill_missing("payment_value", amount)).alias(f"q{i}")
                              for i, (q, amount) in enumerate(zip(quarters, amounts))])
    edges = exact_quantiles(filled, filled.columns, [1 / 3, 2 / 3], persist=False)
    derived.unpersist()
    encoded = [name for name in features.CATEGORICALS if name in plain.columns]
    levels = (plain.select("quarter", F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).alias("level")) for name in encoded])))
        .where("level is not null").groupBy("name", "level").agg(F.min("quarter").alias("since")).orderBy("name", "level").collect())
    states = {}
    for i, quarter in enumerate(quarters):
        vocabulary = {name: [row.level for row in levels if row.name == name and row.since < quarter] for name in encoded}
        vocabulary[features.BUCKET_COLUMN] = features.BUCKET_LEVELS
        numeric = {name: medians[f"{name}_{i}"] for name in names if medians[f"{name}_{i}"] is not None}
        states[quarter] = features.FeatureState(amounts[i], *edges[f"q{i}"], vocabulary, numeric,
                                                [*numeric, *features.dummy_names(vocabulary)])
    return states


def _quality(scored: DataFrame, quarters: list[date], review_share: float) -> dict[date, tuple[float, float]]:
    """ROC-AUC of each quarter's scores, and the share of its disputes among the reviewed payments."""
    wide = scored.select(*[F.when(F.col("quarter") == F.lit(q), F.col("risk_score")).alias(f"q{i}") for i, q in enumerate(quarters)])
    cutoffs = exact_quantiles(wide, wide.columns, [1 - review_share], persist=False)
    caught = scored.where("is_disputed = 1").agg(*[
        (F.count_if((F.col("quarter") == F.lit(q)) & (F.col("risk_score") >= cutoffs[f"q{i}"][0]))
         / F.count_if(F.col("quarter") == F.lit(q))).alias(f"q{i}") for i, q in enumerate(quarters)]).first()
    areas = {row.quarter: row.roc_auc for row in metrics.roc_auc(scored, by=["quarter"]).collect()}
    return {quarter: (areas[quarter], caught[i]) for i, quarter in enumerate(quarters)}


def out_of_time_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backtest of the folder's payments, each counted once."""
    raw = load(spark, base_dir)
    return backtest(canonical_table(raw.payments, raw.orders, raw.disputes))
