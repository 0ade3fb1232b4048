"""Review decisions, the audit trail and the dashboard views over it.

"Top 10%" is a threshold, not a quota: every case scoring at or above the
interpolated 0.9 quantile of the batch's scores is escalated, so ties at
the cutoff all escalate and constant scores escalate everything. The
cutoff is an exact order statistic computed without funnelling the scores
through one task (``functions.quantiles``); it is then a literal in the
decision expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quantiles import exact_quantile

ESCALATE = "escalate"
RESOLVE = "resolve"
REVIEW_QUANTILE = 0.90


def risk_cutoff(scored: DataFrame, score: str = "risk_score", q: float = REVIEW_QUANTILE) -> float | None:
    """Exact, linearly interpolated ``q`` quantile of the scores."""
    return exact_quantile(scored.select(score), score, q)


def approximate_risk_cutoff(scored: DataFrame, score: str = "risk_score", q: float = REVIEW_QUANTILE,
                            accuracy: int = 10_000) -> DataFrame:
    """One row: exact row count and a sketch quantile with rank error ≤ rows / accuracy."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.percentile_approx(F.col(score).cast("double"), q, accuracy).alias("cutoff"))


def decide(scored: DataFrame, cutoff: float | None, score: str = "risk_score",
           decision: str = "decision") -> DataFrame:
    """Add ``decision``: escalate when the score is at or above ``cutoff``."""
    c = F.lit(cutoff).cast("double")
    return scored.withColumn(decision, F.when(F.col(score) >= c, F.lit(ESCALATE)).otherwise(F.lit(RESOLVE)))


def decision_overview(decided: DataFrame, decision: str = "decision") -> DataFrame:
    """Cases evaluated, escalated to review and auto-resolved."""
    return decided.agg(F.count(F.lit(1)).alias("evaluated"),
                       F.count_if(F.col(decision) == ESCALATE).alias("escalated"),
                       F.count_if(F.col(decision) == RESOLVE).alias("resolved"))


def audit_preview(decided: DataFrame, columns: list[str], k: int = 200) -> DataFrame:
    """The ``k`` cases with the smallest keys (transaction id, then dispute id, NULL first)."""
    return (decided.orderBy(F.asc("transaction_id"), F.asc_nulls_first("dispute_id"))
            .limit(k).select(*columns))


def inspect_case(decided: DataFrame, case_id: str, columns: list[str]) -> DataFrame:
    """Every row of one case, looked up by payment id."""
    return decided.where(F.col("transaction_id") == F.lit(case_id)).select(*columns)


def case_details(decided: DataFrame, case_id: str, shown: list[str] | None = None) -> DataFrame:
    """Every other column of one case as (row, column, value) text, for a detail view.

    ``shown`` columns (score, decision, outcome) are left out; the rest are
    unpivoted into one row per column with the value cast to text.
    """
    shown = shown or ["risk_score", "decision", "actual_disputed"]
    rest = [c for c in decided.columns if c not in shown and c != "transaction_id"]
    rows = (decided.where(F.col("transaction_id") == F.lit(case_id))
            .select("transaction_id", F.monotonically_increasing_id().alias("row"),
                    *[F.col(c).cast("string").alias(c) for c in rest]))
    return rows.unpivot(["transaction_id", "row"], rest, "column", "value")
