"""Importing the raw feeds from CSV, the form in which the source systems export them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.stages import read_stage, write_stage
from riskloom.sources.tables import DISPUTES, ORDERS, PAYMENTS, read_table, table_path


def import_feeds(spark: SparkSession, csv_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the feeds of ``csv_dir`` to ``out_dir`` as Parquet with their column types, and report what they hold.

    The other jobs read ``out_dir`` then. With ``strict`` an unreadable number
    or time fails the import instead of becoming null. Earlier versions are replaced.
    """
    reports = []
    for table in (ORDERS, PAYMENTS, DISPUTES):
        write_stage(read_table(spark, csv_dir, table, "csv", strict), table_path(out_dir, table))
        reports.append(filled_columns(read_stage(spark, table_path(out_dir, table)), table))
    return reports[0].unionAll(reports[1]).unionAll(reports[2])


def filled_columns(df: DataFrame, name: str) -> DataFrame:
    """Per column of ``df``: its rows, how many are filled, and how many different values they hold.

    Values are counted as rows of their own, which stay narrow however many columns there are.
    """
    def text(column: str, kind: str) -> Column:
        value = F.col(f"`{column}`")
        return (value + F.lit(0.0) if kind in ("double", "float") else value).cast("string")  # -0.0 is 0.0

    values = df.select(F.inline(F.array(*[F.struct(F.lit(column).alias("column_name"), text(column, kind).alias("value"), F.lit(1).alias("n"))
                                          for column, kind in df.dtypes])))
    # Columns of a table without rows are listed too.
    known = df.sparkSession.createDataFrame([(column, None, 0) for column in df.columns], "column_name string, value string, n int")
    counts = values.unionAll(known).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return counts.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"))
