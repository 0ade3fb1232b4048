"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than the smallest of its component.

    ``links`` has two bigint columns, ``node`` and ``root``, in any order and
    with repeats; self-links and nulls are ignored. Each pass points a node's
    larger neighbours, then its smaller ones, at the smallest node it knows,
    so the number of passes grows with the logarithm of the longest chain.
    Every pass is checkpointed to the shared folder.
    """
    stars = checkpoint(links.where("node <> root")
                       .select(F.greatest("node", "root").alias("node"),
                               F.least("node", "root").alias("root")).distinct())
    before = _digest(stars)
    while before[0]:
        raised = _with_lowest(stars, stars, "root").select("node", F.coalesce("low", "root").alias("root"))
        lowered = (_with_lowest(raised, raised, "node").where("root > low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = checkpoint(lowered.unionAll(raised.groupBy("node").agg(F.min("root").alias("root"))).distinct())
        after = _digest(stars)
        if after == before:
            break
        before = after
    return stars


def _with_lowest(rows: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``low``, the smallest root that ``links`` gives the node in ``column``.

    A node may have a third of all links. Keys that are expressions make Spark
    shuffle both sides for the join itself, and only then can adaptive execution
    split such a node's rows over several tasks.
    """
    lowest = links.groupBy("node").agg(F.min("root").alias("low")).select((-F.col("node")).alias("__key"), "low")
    return rows.join(lowest, -F.col(column) == F.col("__key"), "left").drop("__key")


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
