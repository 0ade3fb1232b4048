"""Which disputes can be won: a text model of claims whose dispute is settled.

The words of a claim are hashed into a sparse vector, so neither a vocabulary
nor a wide row is kept, and a logistic model learns how such claims ended. The
saved pipeline starts from the raw claim text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics, models, split
from riskloom.plans.common import load, source_name, store_report, work_path
from riskloom.sources.stages import checkpoint

WORD_SLOTS = 1 << 18
ROWS_A_PARTITION = 50_000
#: Scores are rounded to this many digits: tasks add up gradients in any order.
DIGITS = 6


def settled_cases(disputes: DataFrame) -> DataFrame:
    """One row per dispute id: claim text, ``outcome`` (1 won, 0 lost or accepted, null open) and ``role``.

    A fifth of the settled cases is held out for testing, with the same share of
    wins as the rest. Rows that repeat an id count once.
    """
    status = F.col("dispute_status")
    outcome = F.when(status == "won", 1).when(status.isin("lost", "accepted"), 0)
    cases = (disputes.where("dispute_id is not null").select("dispute_id", F.struct(outcome.alias("outcome"), "claim_text").alias("case"))
             .groupBy("dispute_id").agg(F.max("case").alias("case")).select("dispute_id", "case.outcome", "case.claim_text"))
    cases = checkpoint(cases.withColumn("transaction_id", F.lit("")))
    marked = split.stratified_split(cases.where("outcome is not null"), "outcome")
    role = F.when(F.col("is_test") == 1, "test").otherwise("train")
    return (marked.withColumn("role", role).drop("is_test").unionByName(cases.where("outcome is null").withColumn("role", F.lit("open")))
            .drop("transaction_id"))


def fit_claim_model(cases: DataFrame) -> PipelineModel | None:
    """A model of ``outcome`` from ``claim_text``; None unless there are cases of both outcomes.

    Case and white space between words make no difference, and a null text is
    an empty one. Rows are dealt by their id, so their order has no influence.
    """
    counts = {row.outcome: row["count"] for row in cases.groupBy("outcome").count().collect()}
    if len(counts) < 2:
        return None
    total = sum(counts.values())
    train = cases.repartition(max(total // ROWS_A_PARTITION, 8), "dispute_id").sortWithinPartitions("dispute_id")
    plain = SQLTransformer(statement="SELECT *, lower(upper(coalesce(claim_text, ''))) AS plain_text FROM __THIS__")
    words = RegexTokenizer(inputCol="plain_text", outputCol="words", pattern=r"(?U)\s+", toLowercase=False)
    slots = HashingTF(inputCol="words", outputCol="word_slots", numFeatures=WORD_SLOTS, binary=True)
    learner = LogisticRegression(featuresCol="word_slots", labelCol="outcome", regParam=1 / total, standardization=False, maxIter=200)
    return Pipeline(stages=[plain, words, slots, learner]).fit(train)


def score_claims(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """``claims`` with ``win_score``, the chance that the dispute is won."""
    scored = model.transform(claims)
    return scored.select(*claims.columns, F.round(models.risk_score(scored), DIGITS).alias("win_score"))


def claim_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dispute's role, outcome and chance to be won; the model and its test figures are stored.

    Without settled cases of both outcomes there is no model, and each score is one half.
    """
    cases = checkpoint(settled_cases(load(spark, base_dir).disputes))
    model = fit_claim_model(cases.where("role = 'train'"))
    if model is None:
        scored = cases.withColumn("win_score", F.lit(0.5))
    else:
        model.write().overwrite().save(work_path(spark, "models", "claim_outcome", source_name(base_dir)))
        scored = checkpoint(score_claims(model, cases))
    tested = scored.where("role = 'test'")
    figures = metrics.roc_auc(tested, "win_score", "outcome").crossJoin(metrics.average_precision(tested, "win_score", "outcome"))
    store_report(figures, base_dir, "claim_outcome_model", "test_figures")
    return scored.select("dispute_id", "role", "outcome", "win_score")
