"""Numeric summaries: count, mean, sample std, min, quartiles and max.

Moments and extremes come from one aggregate pass; the quartiles are
exact and interpolated (see ``functions.quantiles``) or, when
``approximate`` is set, read from a ``percentile_approx`` sketch whose
rank error is bounded by 1 / ``accuracy`` of the count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("p25", T.DoubleType()),
    T.StructField("p50", T.DoubleType()),
    T.StructField("p75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def _moments(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: {"count": row[f"n{i}"], "mean": row[f"m{i}"], "std": row[f"s{i}"],
                "min": row[f"lo{i}"], "max": row[f"hi{i}"]} for i, c in enumerate(columns)}


def describe_numeric(spark: SparkSession, df: DataFrame, columns: list[str],
                     name_column: str = "feature") -> DataFrame:
    """One summary row per column over its non-missing values (exact quartiles)."""
    values = df.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = _moments(values, columns)
        quart = exact_quantiles(values, columns, QUARTILES, persist=False)
    finally:
        values.unpersist()
    rows = []
    for c in columns:
        m = moments[c]
        q = quart[c]
        rows.append((c, int(m["count"]), m["mean"], m["std"], m["min"], q[0], q[1], q[2], m["max"]))
    out = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    return out.withColumnRenamed("name", name_column)


def approximate_quartiles(df: DataFrame, columns: list[str], accuracy: int = 1000,
                          name_column: str = "feature") -> DataFrame:
    """Exact count and approximate quartiles per column, in one aggregate pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.count(x).alias(f"n{i}"),
                 F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias(name_column), F.col(f"n{i}").alias("count"),
                        F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                        F.col(f"q{i}")[2].alias("p75")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*structs)))
