"""A table kept current by small changes, readable in a few files however many batches ran.

Every micro-batch writes the rows that changed. Each tenth batch also merges the
last ten into one run, each hundredth the last ten runs, and so on. So a reader
opens nine runs of each level at most, a row is rewritten once per level, and no
batch touches the whole table. A batch that is repeated after a crash writes the
same files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS = 10
_BATCH = "__batch"


def change_writer(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that logs a batch's changed rows, one for each of ``keys``, below ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id + 1
        batch.withColumn(_BATCH, F.lit(number).cast("bigint")).write.mode("overwrite").parquet(_run(path, 0, number))
        level = 1
        while number % RUNS ** level == 0:
            parts = _cover(_runs(spark, path), number - RUNS ** level, number, level - 1)
            merged = _latest(spark.read.parquet(*[_run(path, *part) for part in parts]), keys)
            merged.write.mode("overwrite").parquet(_run(path, level, number))
            level += 1
    return write


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The last written row of every key, or None if nothing was written yet."""
    runs = _runs(spark, path)
    if not runs:
        return None
    last = max(number for _, number in runs)
    parts = _cover(runs, 0, last, max(level for level, _ in runs))
    return _latest(spark.read.parquet(*[_run(path, *part) for part in parts]), keys).drop(_BATCH)


def _run(path: str, level: int, number: int) -> str:
    return f"{path}/level-{level}/upto-{number}"


def _runs(spark: SparkSession, path: str) -> set[tuple[int, int]]:
    """Level and last batch of every finished run."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "level-*/upto-*/_SUCCESS")) or []
    folders = [status.getPath().getParent() for status in found]
    return {(int(folder.getParent().getName()[6:]), int(folder.getName()[5:])) for folder in folders}


def _cover(runs: set[tuple[int, int]], first: int, last: int, highest: int) -> list[tuple[int, int]]:
    """The fewest runs that hold the batches after ``first`` up to ``last``."""
    parts = []
    while first < last:
        level = next((level for level in range(highest, -1, -1) if first % RUNS ** level == 0
                      and first + RUNS ** level <= last and (level, first + RUNS ** level) in runs), None)
        first += 1 if level is None else RUNS ** level
        if level is not None:
            parts.append((level, first))
    return parts


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    rows = changes.groupBy(*[F.col(key).alias(f"__{key}") for key in keys]).agg(F.max_by(F.struct(*changes.columns), _BATCH).alias("row"))
    return rows.select("row.*")
