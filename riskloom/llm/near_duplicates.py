"""Near-duplicate documents: MinHash signatures joined within a Hamming distance.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold. Texts with the same set are one class. A class has a
signature of b-bit MinHash values. The signature is cut into chunks; by the
pigeonhole principle two signatures that differ in few values have a chunk with
few errors, and enumerating the allowed errors per chunk as wildcards makes
them meet under a common key. So every pair of classes within the signature
distance is found. A group of classes that such pairs connect is then compared
on the full shingle sets, and confirmed links form the components.

No step writes the pairs of a group. A task searches its bucket or group
breadth first and returns at most one link per row. Buckets and groups over a
fixed size are cut into blocks, and each pair of blocks is a task of its own,
so a group of any size is compared in bounded memory and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.word_arrays import (U, binary_column, byte_rows, mix, shingle_sets, text_slices,
                                      word_hashes)
from riskloom.sources.stages import checkpoint

CHUNKS, CHUNK_VALUES, CHUNK_ERRORS = 8, 4, 1
VALUES = CHUNKS * CHUNK_VALUES
#: Below this many differing values one chunk has at most CHUNK_ERRORS of them.
DISTANCE = CHUNKS * (CHUNK_ERRORS + 1) - 1
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000
_SEEDS = mix(np.arange(1, VALUES + 1, dtype=U) * U(0x9E3779B97F4A7C15)) | U(1)
_KEPT = [[chunk * CHUNK_VALUES + i for i in kept] for chunk in range(CHUNKS)
         for kept in combinations(range(CHUNK_VALUES), CHUNK_VALUES - CHUNK_ERRORS)]


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when 100 * common shingles >= ``percent`` * shingles of
    either. ``component_id`` is the smallest id that links reach, and ``kept``
    marks that document. Ids are integers. Null and empty texts, and texts
    without words, are linked with nothing. A row with a null id keeps a null
    component, is linked with nothing and is kept. Rows that repeat an id are
    each placed by their own text. Other columns are not read.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must lie between 60 and 100: the signature distance is set for it")
    texts = documents.select(F.col(id_column).cast("bigint").alias("node"),
                             F.col(text_column).alias("text"))
    sketches = checkpoint(texts.mapInArrow(
        _sketcher(shingle_words), "node bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"))
    classes = checkpoint(sketches.where("node is not null and n_shingles > 0").groupBy("set_a", "set_b")
                         .agg(F.min("node").alias("first"), F.max("n_shingles").alias("n_shingles"),
                              F.first("signature").alias("signature")))
    candidates = connected_components(_bucket_links(classes))
    links = _confirmed_links(texts, classes, candidates, shingle_words, percent)
    roots = connected_components(links)
    placed = (classes.join(roots, classes["first"] == roots["node"], "left")
              .select("set_a", "set_b", F.coalesce("root", "first").alias("component")))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("node"))
    return (sketches.join(placed, ["set_a", "set_b"], "left")
            .select(F.col("node").alias(id_column), "n_shingles",
                    F.when(F.col("node").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def _sketcher(size: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                found, ends = shingle_sets(*word_hashes(data, offsets), size)
                counts = np.diff(ends)
                full = counts > 0
                digests = np.zeros((2, len(counts)), U)
                values = np.zeros((len(counts), VALUES), np.uint16)
                if full.any():
                    heads = ends[:-1][full]
                    digests[0, full] = np.add.reduceat(mix(found), heads)
                    digests[1, full] = np.add.reduceat(mix(found ^ U(0xA0761D6478BD642F)), heads)
                    for k, seed in enumerate(_SEEDS):
                        lowest = np.minimum.reduceat((found ^ (seed >> U(7))) * seed, heads)
                        values[full, k] = mix(lowest) & U(0xFFFF)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(counts),
                     pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                     binary_column(values)],
                    ["node", "n_shingles", "set_a", "set_b", "signature"])
    return sketch


def _keys_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = byte_rows(batch.column(1), 2 * VALUES).view(np.uint16)
        for key in _bucket_keys(values):
            yield pa.RecordBatch.from_arrays([pa.array(key)], ["bucket"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class once per key, with the low byte of every signature value."""
    for batch in batches:
        values = byte_rows(batch.column(1), 2 * VALUES).view(np.uint16)
        short = binary_column(values.astype(np.uint8))
        for key in _bucket_keys(values):
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0), short],
                                             ["bucket", "node", "signature"])


def _bucket_keys(values: np.ndarray) -> Iterator[np.ndarray]:
    for number, kept in enumerate(_KEPT):
        key = np.full(len(values), U(number))
        for position in kept:
            key = (key << U(16)) | values[:, position].astype(U)
        yield mix(key * U(0x9E3779B97F4A7C15)).view(np.int64)


def _bucket_links(classes: DataFrame) -> DataFrame:
    """Links that connect all classes within the signature distance of one another."""
    source = classes.select("first", "signature")
    keyed = source.mapInArrow(_keyed, "bucket bigint, node bigint, signature binary")
    large = checkpoint(source.mapInArrow(_keys_only, "bucket bigint").groupBy("bucket").count()
                       .where(F.col("count") > BLOCK_ROWS)
                       .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    keyed = _in_blocks(keyed, large, "bucket")
    return _grouped(keyed, "bucket").mapInArrow(_link_buckets, "node bigint, root bigint")


def _in_blocks(rows: DataFrame, large: DataFrame, group: str) -> DataFrame:
    """Replace each group in ``large`` by one group for every pair of its blocks."""
    found = large.count()
    if not found:
        return rows
    if found <= BROADCAST_ROWS:
        large = F.broadcast(large)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
    return (rows.join(large, group, "left")
            .withColumn(group, F.explode(F.when(F.col("blocks").isNull(), F.array(group)).otherwise(pairs)))
            .drop("blocks"))


def _grouped(rows: DataFrame, group: str) -> DataFrame:
    return rows.repartition(group).sortWithinPartitions(group)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, cut so that no group is divided."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        if waiting and waiting[-1].column(0)[-1].as_py() != key[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _runs(batches):
        bucket, node = table["bucket"].to_numpy(), table["node"].to_numpy()
        signature = byte_rows(table["signature"].combine_chunks(), VALUES)
        heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[heads, len(bucket)])
        pair = heads[sizes == 2]
        pair = pair[(signature[pair] != signature[pair + 1]).sum(1) <= DISTANCE]
        links = [np.stack([node[pair], node[pair + 1]])]
        for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = signature[head:head + size]
            found = _spanning_links(size, lambda i, rest: (own[rest] != own[i]).sum(1) <= DISTANCE)
            links.append(node[head:head + size][found])
        yield _link_batch(np.concatenate(links, 1))


def _spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Breadth-first links (2 x n) from each component's first member to the others."""
    rest, links = np.arange(size), []
    while len(rest):
        root, rest = int(rest[0]), rest[1:]
        waiting = [root]
        while waiting and len(rest):
            hit = near(waiting.pop(), rest)
            if hit.any():
                waiting.extend(rest[hit].tolist())
                links.append(np.stack([rest[hit], np.full(int(hit.sum()), root)]))
                rest = rest[~hit]
    return np.concatenate(links, 1) if links else np.zeros((2, 0), np.int64)


def _link_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["node", "root"])


def _confirmed_links(texts: DataFrame, classes: DataFrame, candidates: DataFrame,
                     size: int, percent: int) -> DataFrame:
    """Links between classes of one candidate group whose full sets are similar enough."""
    members = candidates.unionAll(candidates.select("root", "root").distinct().toDF("node", "root"))
    members = checkpoint(members.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node")
                         .groupBy("node").agg(F.min("root").alias("bucket"), F.max("n_shingles").alias("n")))
    large = checkpoint(members.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK_SHINGLES)
                       .select("bucket", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    wanted = members.select("node", "bucket")
    if members.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    rows = _in_blocks(texts.join(wanted, "node").select("bucket", "node", "text"), large, "bucket")
    return _grouped(rows, "bucket").mapInArrow(_set_comparer(size, percent), "node bigint, root bigint")


def _set_comparer(size: int, percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            bucket, node = table["bucket"].to_numpy(), table["node"].to_numpy()
            sets = []
            for _, _, data, offsets in text_slices(table["text"].combine_chunks()):
                found, ends = shingle_sets(*word_hashes(data, offsets), size)
                sets.extend(np.split(found, ends[1:-1]))
            heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]).tolist()
            links = [np.zeros((2, 0), np.int64)]
            for head, end in zip(heads, [*heads[1:], len(bucket)]):
                links.append(node[head:end][_similar_sets(sets[head:end], percent)])
            yield _link_batch(np.concatenate(links, 1))
    return compare


def _similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Spanning links of the sets whose Jaccard similarity reaches ``percent``."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(len(names), bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(rest), bool)
        close = (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])) & (sizes[rest] > 0)
        chosen = rest[close]
        if len(chosen) and sizes[i]:
            marked[flat[ends[i]:ends[i + 1]]] = True
            starts, lengths = ends[chosen], sizes[chosen]
            shifts = np.r_[0, np.cumsum(lengths)[:-1]]
            positions = np.arange(int(lengths.sum())) + np.repeat(starts - shifts, lengths)
            common = np.add.reduceat(marked[flat[positions]].astype(np.int64), shifts)
            marked[flat[ends[i]:ends[i + 1]]] = False
            hit[close] = 100 * common >= percent * (lengths + sizes[i] - common)
        return hit

    return _spanning_links(len(sets), near)
