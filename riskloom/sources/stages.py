"""Writing and re-reading intermediate tables and the decision audit trail.

Stages are Parquet by default (typed, columnar, pruned on read); CSV with
a header is available for hand-offs to spreadsheet users. Every write
replaces the previous version at that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: str | None = None) -> DataFrame:
    """Re-read a stage written by :func:`write_stage`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema:
            reader = reader.schema(schema)
        return reader.csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a temporary stage. Pass only a path that the caller made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_audit_trail(df: DataFrame, path: str, key: str = "transaction_id", columns: list[str | Column] | None = None) -> None:
    """Save the decision log partitioned by ``decision``, replacing the previous one.

    Rows are dealt into files by ranges of ``key`` and sorted by it, so the
    statistics of a file tell whether it can hold a case, and a lookup skips the others.
    ``columns`` are the stored columns, by default those of ``df``. They are built after
    sorting, so wide ones such as maps are neither shuffled nor sorted.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions("decision", key)
    write_stage(ordered.select(*(columns or df.columns)), path, partition_by=["decision"])


def read_audit_trail(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Re-read an audit trail with its columns in the written order."""
    return spark.read.parquet(path).select(*columns)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    The folder is ``spark.checkpoint.dir``, which on a cluster names storage
    every executor can reach; a lost executor then rereads files instead of
    recomputing the plan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
