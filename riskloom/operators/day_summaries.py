"""Quantiles of a growing feed from one small summary per day.

A summary is a KLL sketch of the day's values. Sketches merge, so the quantiles
of any range of days come from its summaries alone, however many values there
were. When values land, only the summaries of their days are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint, read_stage, write_stage

#: Sketch size. Quantiles are exact up to about so many values, and beyond them off by 0.1 % of the ranks at most.
SIZE = 8192
COLUMNS = ["day", "n", "sketch", "batch"]


def summarise_days(rows: DataFrame, time: str, value: str, batch: int = 0) -> DataFrame:
    """``day``, number ``n`` of values that are neither null nor NaN, and their ``sketch``.

    Days whose rows all lack a value have a summary with ``n`` = 0. Rows without a time are left out.
    """
    x = F.col(value).cast("double")
    return (rows.where(F.col(time).isNotNull()).select(F.col(time).cast("date").alias("day"), F.when(~F.isnan(x), x).alias("x"))
            .groupBy("day").agg(F.count("x").alias("n"), F.kll_sketch_agg_double("x", SIZE).alias("sketch"))
            .withColumn("batch", F.lit(batch).cast("bigint")))


def store_day_summaries(rows: DataFrame, time: str, value: str, path: str) -> None:
    """Replace the summaries at ``path`` by those of ``rows``."""
    write_stage(summarise_days(rows, time, value), path, partition_by=["day"])


def add_to_day_summaries(rows: DataFrame, time: str, value: str, path: str, batch: int) -> None:
    """Merge newly landed ``rows`` into the stored summaries of their days; other days stay untouched.

    ``batch`` numbers the landings, from 1 upwards. Each summary knows the last
    one it holds, so a landing that is repeated after a crash counts once.
    """
    fresh = checkpoint(summarise_days(rows, time, value, batch))
    days = [row.day for row in fresh.select("day").collect()]
    stored = read_day_summaries(rows.sparkSession, path).where(F.col("day").isin(days))
    done = stored.where(F.col("batch") >= batch).select("day")
    merged = (fresh.unionByName(stored).join(done, "day", "left_anti").groupBy("day")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"), F.max("batch").alias("batch")))
    (checkpoint(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_stage(spark, path).select(*COLUMNS)


def range_quantiles(summaries: DataFrame, shares: list[float], by: list[str] | None = None) -> DataFrame:
    """``n`` and the ``quantiles`` of all values that ``summaries`` hold, per group of ``by``; null without values."""
    filled = F.when(F.col("n") > 0, F.col("sketch"))
    merged = summaries.groupBy(*(by or [])).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                                                F.kll_merge_agg_double(filled, SIZE).alias("sketch"))
    return merged.select(*(by or []), "n", F.when(F.col("n") > 0, _quantiles("sketch", shares)).alias("quantiles"))


def _quantiles(sketch: str, shares: list[float]) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(share) for share in shares]))


def rolling_quantiles(summaries: DataFrame, shares: list[float], days: int = 30) -> DataFrame:
    """For every day from the first to the last: ``n`` and ``quantiles`` of that day and the ``days`` - 1 before it."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("on"))
    # One row per day and each of the days that count it, so the rows grow with the calendar and not with the feed.
    counted = summaries.select("n", "sketch", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("on"))
    return range_quantiles(calendar.join(counted, "on", "left"), shares, ["on"]).withColumnRenamed("on", "day")
