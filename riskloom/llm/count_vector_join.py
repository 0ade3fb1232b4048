"""N-gram Jaccard join: documents whose word shingles overlap, found in an R-tree of count vectors.

The shingles of a document are hashed into groups, and the number in each group
makes the document a point. Two documents share at most the sum of the smaller
count of every group, so a tree of such points, with the greatest counts and the
smallest size below each node, leaves out whole branches that cannot overlap a
document enough. The pairs that survive are verified on the full shingle sets.

One tree over everything would compare each document with a part of all others
that grows with the corpus. So documents that could be similar are brought
together first, without losing a pair. All documents show their shingles from
the same ``SHOWN`` share of the hash values, and more where that is fewer than a
fifth. A document of which more shown shingles than a partner may lack occur
nowhere else has no partner; that settles most documents after one shuffle. Of
the others, two similar ones must share one of their rarest fifth of shingles.
Documents connected that way are a group with a tree of its own. A very large group is cut
into blocks, and every pair of blocks has a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.word_arrays import U, mix, shingle_sets, text_slices, word_hashes
from riskloom.sources.stages import checkpoint

SHOWN = 0.3
#: Occurrences are counted up to here; more frequent shingles are all equally bad.
FREQUENT = 1000
FANOUT = 32
#: Shingles for each group of a count vector, on average.
GROUP_SHINGLES = 8
BLOCK_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000


def overlapping_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents are linked when 100 * common shingles >= ``percent`` * shingles of
    either, and ``component_id`` is the smallest id that links reach. Ids are
    integers. Null and empty texts, and texts without words, are linked with
    nothing. A row with a null id is linked with nothing and has a null
    component. Rows that repeat an id are each placed by their own text. Other
    columns are not read.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text_column).alias("text"))
    sets = checkpoint(texts.mapInArrow(_set_reader(shingle_words, percent),
                                       "node bigint, n_shingles bigint, set_a bigint, set_b bigint, shown array<bigint>"))
    classes = (sets.where("node is not null and n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("node").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("shown").alias("shown")))
    classes = checkpoint(classes.withColumn("class", F.monotonically_increasing_id()))
    groups = connected_components(_possible_links(classes, percent))
    roots = connected_components(_verified_links(texts, classes, groups, shingle_words, percent))
    placed = (classes.join(roots, classes["class"] == roots["node"], "left")
              .select("set_a", "set_b", "first", F.coalesce("root", "class").alias("root")))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component"))
    placed = placed.join(lowest, "root").select("set_a", "set_b", "component")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("node"))
    return (sets.drop("shown").join(placed, ["set_a", "set_b"], "left")
            .select(F.col("node").alias(id_column), "n_shingles", F.when(F.col("node").isNotNull(), own).alias("component_id")))


def _digest(shingles: np.ndarray, heads: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mix(shingles), heads)


def _set_reader(words: int, percent: int) -> Callable:
    """Size, digests and shown shingles of every text, the shown ones by hash value."""
    limit = U(int(SHOWN * 2**64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                found, ends = shingle_sets(*word_hashes(data, offsets), words)
                counts = np.diff(ends)
                full = counts > 0
                digests = np.zeros((2, len(counts)), U)
                if full.any():
                    digests[0, full] = _digest(found, ends[:-1][full])
                    digests[1, full] = _digest(found ^ U(0xA0761D6478BD642F), ends[:-1][full])
                below = np.r_[0, np.cumsum(found < limit)]
                rarest = counts - -(-counts * percent // 100) + 1
                shown = np.where(full, np.maximum(below[ends[1:]] - below[ends[:-1]], rarest), 0)
                places = np.arange(len(found)) - np.repeat(ends[:-1], counts) < np.repeat(shown, counts)
                values = (found[places] >> U(1)).view(np.int64)  # never negative, so that Spark keeps their order
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(counts), *(pa.array(digest.view(np.int64)) for digest in digests),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(shown)], pa.int32()), pa.array(values))],
                    ["node", "n_shingles", "set_a", "set_b", "shown"])
    return read


def _possible_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links that connect any two classes similar enough, and some others."""
    shown = classes.select(F.explode("shown").alias("shingle"), "class")
    shared = (shown.repartition("shingle").sortWithinPartitions("shingle")
              .mapInArrow(_shared_shingles, "shingle bigint, class bigint, uses bigint"))
    # The common order of shingles: those that every document shows, the rarest ahead, and then the others.
    uses = F.when(F.col("shingle") < int(SHOWN * 2**63), F.col("uses")).otherwise(FREQUENT + 1)
    held = shared.groupBy("class").agg(F.sort_array(F.collect_list(F.struct(uses.alias("uses"), "shingle"))).alias("shared"))
    rarest = F.col("n_shingles") - F.floor((F.col("n_shingles") * percent + 99) / 100) + 1
    # Shingles that occur nowhere else are the rarest; the shared ones fill the places that these leave.
    places = (rarest - F.size("shown") + F.size("shared")).cast("int")
    chosen = (held.join(classes.select("class", "n_shingles", "shown"), "class").where(places > 0)
              .select("class", F.explode(F.slice("shared", F.lit(1), places)).alias("at")))
    return (chosen.select("at.shingle", "class").repartition("shingle").sortWithinPartitions("shingle", "class")
            .mapInArrow(_links_to_first, "node bigint, root bigint").where("node <> root").distinct())


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of shingles that occur more than once, with the number of their ``uses``, ``FREQUENT`` at most.

    Rows come sorted. The last shingle's rows wait for the next batch, unless there are ``FREQUENT`` already.
    """
    def shared(rows: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
        several = uses > 1
        return pa.RecordBatch.from_arrays([pa.array(column[several]) for column in (*rows, np.minimum(uses, FREQUENT))],
                                          ["shingle", "class", "uses"])

    waiting, frequent = np.zeros((2, 0), np.int64), None
    for batch in batches:
        rows = np.concatenate([waiting, np.stack([column.to_numpy() for column in batch.columns])], 1)
        if not rows.shape[1]:
            continue
        heads = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
        counts = np.diff(np.r_[heads, rows.shape[1]])
        uses = counts.copy()
        if rows[0, 0] == frequent:
            uses[0] = FREQUENT
        frequent = rows[0, -1] if uses[-1] >= FREQUENT else None
        end = rows.shape[1] if frequent is not None else heads[-1]
        waiting = rows[:, end:]
        yield shared(rows[:, :end], np.repeat(uses, counts)[:end])
    yield shared(waiting, np.full(waiting.shape[1], waiting.shape[1]))


def _links_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row's class to the first class with the same shingle."""
    last = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, np.stack([column.to_numpy() for column in batch.columns])], 1)
        if not rows.shape[1]:
            continue
        heads = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
        roots = np.repeat(rows[1, heads], np.diff(np.r_[heads, rows.shape[1]]))
        last = np.array([[rows[0, -1]], [roots[-1]]])
        yield pa.RecordBatch.from_arrays([pa.array(rows[1]), pa.array(roots)], ["node", "root"])


def _verified_links(texts: DataFrame, classes: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the classes of a group whose full shingle sets are similar enough."""
    members = groups.unionAll(groups.select("root", "root").distinct()).toDF("class", "group")
    members = checkpoint(members.join(classes.select("class", "first", "set_a", "n_shingles"), "class"))
    large = (members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
             .where("blocks > 1"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    wanted = (members.join(large, "group", "left")
              .select(F.col("first").alias("node"), "class", "set_a", "group",
                      F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)).alias("part")))
    if wanted.count() <= BROADCAST_ROWS:  # a member of a very large group has a row for each of its blocks
        wanted = F.broadcast(wanted)

    def verify(table: pa.Table) -> pa.Table:
        sets, found = [], []
        for first, last, data, offsets in text_slices(table["text"].combine_chunks()):
            shingles, ends = shingle_sets(*word_hashes(data, offsets), words)
            sets.extend(np.split(shingles, ends[1:-1]))
        digests = table["set_a"].to_numpy()
        # An id may be repeated with another text, which is of another class.
        own = [i for i, held in enumerate(sets) if len(held) and _digest(held, [0]).view(np.int64)[0] == digests[i]]
        found = table["class"].to_numpy()[own][similar_sets([sets[i] for i in own], percent)]
        return pa.table({"node": found[0], "root": found[1]})

    return (texts.join(wanted, "node").select("class", "set_a", "text", "group", "part.low", "part.high")
            .groupBy("group", "low", "high").applyInArrow(verify, "node bigint, root bigint"))


class CountTree:
    """A packed R-tree of the sets' count vectors that finds partners by the sum of the smaller counts."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        bits = max(int(sizes.sum()) // len(sets) // GROUP_SHINGLES, 4).bit_length()
        groups = (np.concatenate(sets) >> U(64 - bits)).astype(np.int64)
        points = np.bincount((np.repeat(np.arange(len(sets)), sizes) << bits) + groups, minlength=len(sets) << bits)
        points = points.reshape(len(sets), -1).astype(np.int32)
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        self.place = np.argsort(self.order)
        while len(self.levels[-1][0]) > FANOUT:
            greatest, least = self.levels[-1]
            heads = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(greatest, heads), np.minimum.reduceat(least, heads)))

    def possible_partners(self, one: int, left: np.ndarray) -> np.ndarray:
        """The sets of those ``left`` (a flag for each) that may overlap set ``one`` enough."""
        point, size = (level[self.place[one]] for level in self.levels[0])
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            greatest, least = self.levels[depth]
            if not depth:
                nodes = nodes[left[self.order[nodes]]]
            bound = np.minimum(greatest[nodes], point).sum(1)
            nodes = nodes[(100 + self.percent) * bound >= self.percent * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][1])]
        return self.order[nodes]


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Links (2 x n) that connect all sets joined by pairs of enough similarity, at most one for each set."""
    links = [np.zeros((2, 0), np.int64)]
    if len(sets) < 2:
        return links[0]
    tree = CountTree(sets, percent)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    named = np.split(flat, np.cumsum([len(held) for held in sets])[:-1])
    marked, left = np.zeros(len(names), bool), np.ones(len(sets), bool)
    for first in range(len(sets)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting and left.any():
            one = waiting.pop()
            marked[named[one]] = True
            found = [other for other in tree.possible_partners(one, left).tolist()
                     if (100 + percent) * np.count_nonzero(marked[named[other]]) >= percent * (len(named[one]) + len(named[other]))]
            marked[named[one]] = False
            left[found] = False
            waiting.extend(found)
            links.append(np.array([found, [first] * len(found)], np.int64))
    return np.concatenate(links, 1)
