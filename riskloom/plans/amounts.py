"""How payment amounts move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.day_summaries import read_day_summaries, rolling_quantiles, store_day_summaries
from riskloom.plans.common import load, source_name, work_path


def rolling_amount_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of the payment amounts of the last 30 days, for every day, from stored day summaries."""
    path = work_path(spark, "amount_summaries", source_name(base_dir))
    store_day_summaries(load(spark, base_dir).payments, "paid_at", "payment_value", path)
    found = rolling_quantiles(read_day_summaries(spark, path), [0.25, 0.5, 0.75])
    return found.select("day", F.col("n").alias("payments"), *[F.col("quantiles")[i].alias(name)
                                                               for i, name in enumerate(["p25", "p50", "p75"])])
