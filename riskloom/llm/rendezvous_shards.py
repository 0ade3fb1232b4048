"""Shards by weighted rendezvous hashing of a stable record key.

Every shard draws a pseudo-random number for a key and the best draw, scaled by
the shard's weight, wins. A key's shard depends on nothing but the key and the
shards, so adding a shard moves only the rows that it wins, about its share of
the weight, and removing one moves only its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; a null key counts as a key of its own.

    A shard of weight w scores -w / ln(u), where u in (0, 1) is drawn from a
    hash of the key and the shard number, so it wins a share w / sum of weights
    of all keys. Shards of weight 0 win nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\0null"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
            scores.append(F.struct((-float(weight) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard, in no set order.

    Rows are numbered within (shard, input partition) and the counts of earlier
    partitions are added, so no task gathers a shard. ``rows`` is checkpointed
    first, which fixes the partitions; pass only the columns you need.
    """
    part, before = "__part", "__before"
    rows = checkpoint(rows).withColumn(part, F.spark_partition_id())
    counts = rows.groupBy(shard, part).count()
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col(shard).alias("__shard"), F.col(part).alias("__of"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    numbered = rows.withColumn(slot, F.row_number().over(
        Window.partitionBy(shard, part).orderBy(F.monotonically_increasing_id())).cast("bigint") - 1)
    return (numbered.join(counts, F.col(shard).eqNullSafe(F.col("__shard")) & (F.col(part) == F.col("__of")))
            .withColumn(slot, F.col(slot) + F.col(before)).drop(part, before, "__shard", "__of"))


def shard_documents(documents: DataFrame, shards: int = 40, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's size, text CRC-32, shard, slot, and shard if there were one more.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    Rows that share an id share a shard.
    """
    text = F.col(text_column)
    digested = documents.select(
        id_column, (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(id_column, [1.0] * shards).alias("shard"),
        shard_of(id_column, [1.0] * (shards + 1)).alias("grown_shard"))
    return number_in_shards(digested).select(id_column, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
