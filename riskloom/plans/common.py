"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.stages import write_stage
from riskloom.sources.tables import RawTables, read_raw_tables


def load(spark: SparkSession, base_dir: str) -> RawTables:
    """The three raw feeds of ``base_dir`` with declared types."""
    return read_raw_tables(spark, base_dir)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data.

    It is the session's ``spark.checkpoint.dir``; jobs that must cut
    lineage or keep state write below it. A session without one is a
    configuration error, because a machine-local folder would not survive
    the loss of an executor on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for a named output below the shared folder."""
    return "/".join([shared_dir(spark), "riskloom", *parts])


def source_name(base_dir: str) -> str:
    """A short name for an input folder, so that results of different inputs do not share a path."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]


def report_path(spark: SparkSession, base_dir: str, job: str, report: str) -> str:
    """Where a job leaves a report that goes with its result."""
    return work_path(spark, "reports", source_name(base_dir), job, report)


def store_report(df: DataFrame, base_dir: str, job: str, report: str) -> None:
    """Write a small report of ``job``, replacing that of an earlier run."""
    write_stage(df.coalesce(1), report_path(df.sparkSession, base_dir, job, report))
