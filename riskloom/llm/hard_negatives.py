"""Hard negatives: vectors of another label that an anchor nearly confuses with its own kind.

Scores are exact inner products of whole-number vectors. They come from
Kronecker-packed products: the components of several candidates are shifted to
be non-negative and put into separate fields of one wide integer, so that one
multiplication per anchor component serves them all, and each field of the sum
is one candidate's score. The wide integers live in the 53 bits that a double
holds exactly, because that is the widest integer that a matrix product
multiplies at full speed. A field is as wide as the largest possible sum.

Anchors are a stated part of the rows and meet all rows. The rows are dealt into
blocks, every block sees all anchors in small batches, and only the best few
rows of each block leave its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint

BLOCK_ROWS = 1 << 16
SCORES_AT_ONCE = 1 << 20
EXACT_BITS = 53
_LARGEST = 2**63 - 1
_ORDER = ["size", "block", "asks", "id", "row"]


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    A component x counts as floor(``scale`` * x), and a score is the inner
    product with the anchor. An anchor's positives are the ``positives`` best
    other rows of its label. For each of them the ``negatives`` best rows of
    other labels are returned whose score lies between the two ``percent`` of
    the positive's. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null, NaN or infinite component
    take no part. Vectors meet only vectors of the same length. Rows that repeat
    an id are rows of their own, also to each other. Scaled components and
    scores beyond a bigint count as the nearest bigint.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(scale * x.cast("double")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = checkpoint(rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"),
        F.xxhash64(label_column).alias("kind"), whole.alias("parts"), F.coalesce(anchors, F.lit(False)).alias("anchor")))
    count, low, high = rows.agg(F.count("*"), F.min(F.array_min("parts")), F.max(F.array_max("parts"))).first()
    blocks = max(-(-count // BLOCK_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    span = (low or 0, high or 0)

    def alike(scores: np.ndarray, same_kind: np.ndarray, itself: np.ndarray, _: np.ndarray) -> np.ndarray:
        return same_kind & ~itself

    def confusing(scores: np.ndarray, same_kind: np.ndarray, _: np.ndarray, positive: np.ndarray) -> np.ndarray:
        hundreds, rest = np.divmod(positive, 100)  # a percentage of a large score may not fit before the division
        least = percent[0] * hundreds - (-percent[0] * rest) // 100
        most = percent[1] * hundreds + percent[1] * rest // 100
        return ~same_kind & (scores >= least) & (scores <= most)

    asking = rows.where("anchor").drop("anchor")
    nearest = _best_of_all(rows, asking.withColumn("bound", F.lit(0).cast("bigint")), blocks, span, alike, positives)
    nearest = checkpoint(nearest.select("asker", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    bounds = nearest.select(F.col("asker").alias("row"), F.col("positive_score").alias("bound")).distinct()
    found = _best_of_all(rows, asking.join(bounds, "row"), blocks, span, confusing, negatives)
    found = found.select("asker", F.col("bound").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
    return (nearest.join(found, ["asker", "positive_score"])
            .join(asking.select(F.col("row").alias("asker"), F.col("id").alias("anchor_id")), "asker")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _best_of_all(rows: DataFrame, asking: DataFrame, blocks: int, span: tuple[int, int], allowed: Callable,
                 count: int) -> DataFrame:
    """The ``count`` best allowed rows for every asking vector and its bound, with their ``rank``."""
    size = F.size("parts").alias("size")
    held = rows.select(size, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                       "id", "row", "kind", "parts", F.lit(0).cast("bigint").alias("bound"))
    asked = asking.select(size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                          "id", "row", "kind", "parts", "bound")
    # In a block the rows come before the asking vectors, in the order that settles ties.
    best = (held.unionAll(asked).repartition("size", "block").sortWithinPartitions(*_ORDER)
            .mapInArrow(_block_search(span, allowed, count), "asker bigint, bound bigint, score bigint, id bigint, row bigint"))
    order = Window.partitionBy("asker", "bound").orderBy(F.desc("score"), "id", "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _block_search(span: tuple[int, int], allowed: Callable, count: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, packed = None, [], None
        for key, asks, part in _stretches(batches):
            if key != block:
                block, waiting, packed = key, [], None
            if not asks:
                waiting.append(part)
                continue
            if waiting:
                ids, numbers, kinds, parts, _ = (np.concatenate(column) for column in zip(*waiting))
                packed, waiting = PackedVectors(parts, span), []
            if packed is None:
                continue
            step = max(SCORES_AT_ONCE // len(ids), 1)
            for at in range(0, len(part[0]), step):
                _, asker, kind, vectors, bound = (column[at:at + step] for column in part)
                scores = packed.products(vectors)
                fits = allowed(scores, kind[:, None] == kinds, asker[:, None] == numbers, bound[:, None])
                left, right = best_columns(scores, fits, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (asker[left], bound[left], scores[left, right], ids[right], numbers[right])],
                    ["asker", "bound", "score", "id", "row"])
    return search


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, tuple]]:
    """(vector length and block, whether they ask, columns) for stretches of rows that agree in these."""
    for batch in batches:
        size, block, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        edges = np.flatnonzero((np.diff(size) != 0) | (np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            if start < end:
                part = batch.slice(start, end - start)
                parts = part.column(6).flatten().to_numpy().reshape(end - start, size[start])
                yield (int(size[start]), int(block[start])), bool(asks[start]), (
                    *(part.column(i).to_numpy() for i in (3, 4, 5)), parts, part.column(7).to_numpy())


class PackedVectors:
    """Whole-number vectors, several to a wide integer, for exact inner products.

    ``span`` bounds the components of these vectors and of those they are multiplied with.
    """

    def __init__(self, vectors: np.ndarray, span: tuple[int, int]) -> None:
        self.count, size = vectors.shape
        self.low, high = span
        self.width = max((size * (high - self.low) ** 2).bit_length(), 1)
        self.fields = EXACT_BITS // self.width
        if size * max(abs(self.low), abs(high)) ** 2 > _LARGEST // 4:
            self.fields = 0
        if not self.fields:  # too large for a field: Python's integers hold any product
            self.wide = vectors.T.astype(object)
            return
        shifted = np.zeros((-(-self.count // self.fields) * self.fields, size))
        shifted[:self.count] = vectors - self.low
        self.wide = sum(shifted[field::self.fields] * 2.0 ** (self.width * field) for field in range(self.fields)).T
        self.sums = (vectors - self.low).sum(1) * self.low + size * self.low ** 2

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Inner products, one row for each of ``vectors``."""
        if not self.fields:
            exact = vectors.astype(object) @ self.wide if vectors.shape[1] else np.zeros((len(vectors), self.count))
            return np.clip(exact, -_LARGEST, _LARGEST).astype(np.int64)
        shifted = vectors - self.low
        wide = (shifted.astype(np.float64) @ self.wide).astype(np.int64)
        scores = np.empty((len(vectors), wide.shape[1] * self.fields), np.int64)
        for field in range(self.fields):
            scores[:, field::self.fields] = (wide >> (self.width * field)) & ((1 << self.width) - 1)
        return scores[:, :self.count] + self.sums + shifted.sum(1, keepdims=True) * self.low


def best_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; ties go to the earlier column."""
    scores = np.where(allowed, scores, -_LARGEST - 1)
    if count < scores.shape[1]:
        least = np.partition(scores, -count, axis=1)[:, -count]
        allowed = allowed & (scores >= least[:, None])
    left, right = np.nonzero(allowed)
    order = np.lexsort((right, -scores[left, right], left))
    left, right = left[order], right[order]
    rank = np.arange(len(left)) - np.searchsorted(left, left)
    return left[rank < count], right[rank < count]
