"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all ids that never take part in fitting."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, columns: list[str], rows: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Text and labels of at most ``rows`` labelled documents that are not held out.

    The ids with the smallest hashes are taken, so the sample does not depend on
    partitions. Only the chosen ids, a bounded number, are broadcast. Rows
    without an id or with a null label are left out.
    """
    chosen = (labels.select(F.col(id_column).alias("__id"), *columns).dropna()
              .where(~held_out("__id")).dropDuplicates(["__id"]).orderBy(F.xxhash64("__id"), "__id").limit(rows))
    return (documents.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
            .join(F.broadcast(chosen), "__id").select(F.col("__text").alias("text"), *columns))
