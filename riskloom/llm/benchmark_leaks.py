"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Documents and items are cut into passages of 16 words, fewer for short items. A
TF-IDF passage is projected on the leading right singular vectors of all document
passages, which a randomised SVD finds from matrix products made over partitions.
Document passages whose projection lies close to one of an item are candidates. A
candidate is a leak if the text around it holds most of the item's words in order
(their longest common subsequence) and most of the item's answer.

Document passages overlap by half, and an item's passage length is chosen so that
one of them lies within any copy that the last test accepts. As such a copy keeps
``LEAST_COMMON`` of the words, some passage of it keeps that share too, and with it
two of any few words; document passages without two of an item passage's rarest
words are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.word_arrays import U, text_slices, word_hashes
from riskloom.sources.stages import checkpoint

PASSAGE = 16
SLACK = 8
FEATURES = 1 << 14
RANK, SPARE = 64, 8
COSINE = 0.6
LEAST_COMMON = 0.7
ITEMS_A_BLOCK = 2_000
WORDS_AT_ONCE = 1 << 15
CELLS_AT_ONCE = 1 << 22


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> U(50)).astype(np.int64)


def _passages(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and last word + 1 of the passages that cover all texts, side by side."""
    counts = np.diff(ends)
    passages = -(-counts // PASSAGE)
    owner = np.repeat(np.arange(len(counts)), passages)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    heads = ends[owner] + order * PASSAGE
    return heads, np.minimum(heads + PASSAGE, ends[owner + 1])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's texts have each hashed word, and their passages as hashed words."""
    counts, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(0)):
            words, ends = word_hashes(data, offsets)
            texts += last - first
            features = _features(words)
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                seen = np.zeros(FEATURES, bool)
                seen[features[start:end]] = True
                counts += seen
            heads, tails = _passages(ends)
            places = heads[:, None] + np.arange(PASSAGE)
            rows = np.where(places < tails[:, None], np.r_[features, np.full(PASSAGE, FEATURES)][places], FEATURES)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array(
                [rows.astype(np.int16).tobytes()], pa.binary())], ["feature", "n", "passages"])
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[texts, counts[used]]),
                                      pa.nulls(len(used) + 1, pa.binary())], ["feature", "n", "passages"])


def _gram_product(passages: DataFrame, idf: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A'A times ``right`` for the TF-IDF matrix A of all passages, summed per task and then by dimension."""
    context, width = passages.sparkSession.sparkContext, right.shape[1]
    shared = context.broadcast(np.vstack([idf[:, None] * right, np.zeros((1, width))]).astype(np.float32))

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, FEATURES + 1))
        for batch in batches:
            for value in batch.column(0):
                rows = np.frombuffer(value.as_py(), np.int16).reshape(-1, PASSAGE).astype(np.int64)
                projected = sum(shared.value[rows[:, word]] for word in range(PASSAGE))
                for column in range(width):
                    total[column] += np.bincount(rows.ravel(), np.repeat(projected[:, column], PASSAGE), FEATURES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array([t[:-1].tobytes() for t in total], pa.binary())],
                                         ["dimension", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in parts["part"])
        return pa.table({"dimension": parts["dimension"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    kind = "dimension bigint, part binary"
    # One part for each core: a part is as large for few passages as for many.
    sums = passages.coalesce(context.defaultParallelism).mapInArrow(product, kind).groupBy("dimension").applyInArrow(add, kind)
    result = np.zeros((width, FEATURES))
    for dimension, part in sums.collect():
        result[dimension] = np.frombuffer(part)
    return idf[:, None] * result.T


def fit_projection(documents: DataFrame, text_column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashed words to latent dimensions, a FEATURES x RANK table that includes the IDF, and the IDF itself.

    Document frequencies and singular vectors are those of all documents.
    """
    found = checkpoint(documents.select(F.col(text_column).alias("text")).mapInArrow(
        _document_counts, "feature bigint, n bigint, passages binary"))
    counts = found.where("feature is not null").groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature").n
    seen = counts.reindex(range(FEATURES), fill_value=0).to_numpy()
    idf = np.log((1 + counts.get(-1, 0)) / (1 + seen)) + 0.1
    passages = found.where("passages is not null").select("passages")
    start = np.random.default_rng(11).normal(size=(FEATURES, RANK + SPARE))
    basis = np.linalg.qr(_gram_product(passages, idf, start))[0]
    squares, turns = np.linalg.eigh(basis.T @ _gram_product(passages, idf, basis))
    best = np.argsort(-squares)[:RANK]
    # Divided by the singular values, no direction that most passages share outweighs the others.
    singular = basis @ turns[:, best] / np.sqrt(np.maximum(squares[best], 1e-9 * squares.max(initial=1e-9)))
    return (idf[:, None] * singular).astype(np.float32), idf


@dataclass
class ItemPassages:
    """All items' passages of one length: unit vectors, item numbers, places, and the words that a copy has two of."""

    size: int
    vectors: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    telling: np.ndarray
    least_telling: int


@dataclass
class BenchmarkBlock:
    """Some items as words, their passages by length, and how often each item has each word."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    passages: list[ItemPassages]
    known: np.ndarray
    uses: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(1, keepdims=True)), 1e-9)


def _passage_length(words: int) -> int:
    """The longest passage of which one in any half-overlapping row lies within a copy of so many words."""
    size = PASSAGE
    while size > 1 and size + size // 2 - 1 > LEAST_COMMON * words:
        size //= 2
    return size


def _cells(words: np.ndarray) -> np.ndarray:
    return (words >> U(44)).astype(np.int64)


def prepare_items(rows: list, projection: np.ndarray, idf: np.ndarray) -> BenchmarkBlock:
    """``rows`` are (id, text, answer); without an answer the last quarter of the item is it."""
    words = [_words_of(text) for _, text, _ in rows]
    answers = [_words_of(answer) if answer else own[-max(1, len(own) // 4):] for own, (_, _, answer) in zip(words, rows)]
    by_length: dict[int, list] = {}
    for i, own in enumerate(words):
        size = _passage_length(len(own))
        for start in range(0, len(own) - size + 1, max(size // 8, 1)):
            by_length.setdefault(size, []).append((i, start))
    passages = []
    for size, found in by_length.items():
        owner, place = np.array(found).T
        held = np.stack([words[i][start:start + size] for i, start in found])
        # Of 16 words a copy may lack 5, so of the 7 rarest it has at least 2.
        lost, least = size - int(np.ceil(LEAST_COMMON * size)), 2 if size >= 4 else 1
        rarest = np.argsort(-idf[_features(held)], axis=1, kind="stable")[:, :lost + least]
        telling = np.zeros(1 << 20, bool)
        telling[_cells(np.take_along_axis(held, rarest, 1))] = True
        passages.append(ItemPassages(size, _unit(projection[_features(held)].sum(1)).T.copy(), owner, place, telling, least))
    known, word = np.unique(np.concatenate(words), return_inverse=True)
    lengths = [len(own) for own in words]
    uses = np.zeros((len(known) + 1, len(words)), np.min_scalar_type(max(lengths)))  # the last row is for all other words
    np.add.at(uses, (word, np.repeat(np.arange(len(words)), lengths)), 1)
    return BenchmarkBlock([r[0] for r in rows], words, answers, passages, known, uses)


def _words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``left``."""
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for word in right.tolist():
        hit = row & places.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(left) - row.bit_count()


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", answer_column: str | None = None) -> DataFrame:
    """(id, item, ``common``) for each item found in a document.

    ``common`` is the share of the item's words that the document holds in
    order, ``LEAST_COMMON`` at least. Null and empty texts and items match
    nothing. An item's repeated rows and a document's repeated ids give repeated
    results. The benchmark is read in blocks of ``ITEMS_A_BLOCK`` items, each
    sent to all tasks.
    """
    spark = documents.sparkSession
    key, item = documents.select(id_column).schema[0], benchmark.select(item_column).schema[0]
    schema = T.StructType([key, T.StructField(item_column, item.dataType), T.StructField("common", T.DoubleType())])
    items = benchmark.select(item_column, "text", F.col(answer_column) if answer_column else F.lit(None).cast("string"))
    items = items.where(F.trim("text").rlike("[^ \t\n\r\f\x0b]"))
    texts = documents.select(id_column, F.col(text_column))
    projection, result, block = None, spark.createDataFrame([], schema), []
    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_A_BLOCK:
            projection = fit_projection(documents, text_column) if projection is None else projection
            result, block = result.unionAll(_search(texts, block, *projection, schema)), []
    if block:
        projection = fit_projection(documents, text_column) if projection is None else projection
        result = result.unionAll(_search(texts, block, *projection, schema))
    return result


def _search(texts: DataFrame, rows: list, projection: np.ndarray, idf: np.ndarray, schema: T.StructType) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((prepare_items(rows, projection, idf), projection))
    kind = pa.int64() if isinstance(schema[1].dataType, T.LongType) else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, table = shared.value
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words, ends = word_hashes(data, offsets)
                found = sorted(_leaks_in(words, ends, items, table).items())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last].take(pa.array([d for (d, _), _ in found], pa.int64())),
                     pa.array([items.ids[i] for (_, i), _ in found], kind), pa.array([c for _, c in found], pa.float64())],
                    schema.names)

    return texts.mapInArrow(search, schema)


def _candidates(words: np.ndarray, ends: np.ndarray, start: int, items: BenchmarkBlock,
                table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text numbers, words where the items would start, item numbers) of close passages from word ``start`` on.

    Passages begin at multiples of half their length, whatever text these lie in.
    """
    part = words[start:start + WORDS_AT_ONCE + PASSAGE]
    sums, length = table[_features(part)], 1  # of stretches of `length` words, side by side
    for size in sorted({passages.size for passages in items.passages}):
        while 2 * length < size:
            sums, length = sums[:len(sums) // 2 * 2:2] + sums[1::2], 2 * length
        passages = next(passages for passages in items.passages if passages.size == size)
        first = np.arange(0, min(len(part) - size + 1, WORDS_AT_ONCE), length)
        text = np.searchsorted(ends, start + first, "right") - 1
        telling = np.r_[0, np.cumsum(passages.telling[_cells(part)])]
        chosen = np.flatnonzero((telling[first + size] - telling[first] >= passages.least_telling)
                                & (start + first + size <= ends[text + 1]))
        step = max(CELLS_AT_ONCE // len(passages.owner), 1)
        for at in range(0, len(chosen), step):
            rows = chosen[at:at + step]
            vectors = sums[rows] + sums[rows + 1] if size > 1 else sums[rows]
            row, near = np.divmod(np.flatnonzero(_unit(vectors) @ passages.vectors >= COSINE), len(passages.owner))
            yield text[rows[row]], start + first[rows[row]] - passages.place[near], passages.owner[near]


def _leaks_in(words: np.ndarray, ends: np.ndarray, items: BenchmarkBlock, table: np.ndarray) -> dict:
    """{(text number, item number): common share} of the texts whose words are given."""
    leaks: dict[tuple[int, int], float] = {}
    if not len(words):
        return leaks
    pairs, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), WORDS_AT_ONCE):
        for text, place, item in _candidates(words, ends, start, items, table):
            pairs.append(text * len(items.words) + item)
            starts.append(place)
    # A document may quote a part of an item and hold all of it elsewhere, so every start counts.
    longest = max(map(len, items.words))
    keys = np.unique(np.concatenate(pairs) * (len(words) + longest) + np.concatenate(starts) + longest)
    pairs, starts = np.divmod(keys, len(words) + longest)
    texts, chosen = np.divmod(pairs, len(items.words))
    lengths = np.array([len(own) for own in items.words])[chosen]
    slack = SLACK + lengths // 4
    heads = np.maximum(starts - longest - slack, ends[texts])
    tails = np.minimum(starts - longest + lengths + slack, ends[texts + 1])
    slots = np.searchsorted(items.known, words)
    slots[items.known[np.minimum(slots, len(items.known) - 1)] != words] = len(items.known)
    rows_at_once = max(CELLS_AT_ONCE // (4 * (longest + SLACK)), 1)
    for at in range(0, len(keys), rows_at_once):
        part = slice(at, at + rows_at_once)
        places = heads[part, None] + np.arange((tails - heads)[part].max())
        near = np.where(places < tails[part, None], slots[np.minimum(places, len(words) - 1)], len(items.known))
        held = items.uses[near, chosen[part, None]] > 0
        # No more words can be common in order than the text there and the item share at all.
        rows = np.flatnonzero(held.sum(1) >= LEAST_COMMON * lengths[part])
        distinct = np.sort(near[rows], axis=1)
        covered = items.uses[distinct, chosen[at + rows, None]] * np.c_[np.ones(len(rows), bool), np.diff(distinct) > 0]
        for row in rows[covered.sum(1) >= LEAST_COMMON * lengths[at + rows]].tolist():
            text, item = int(texts[at + row]), int(chosen[at + row])
            if leaks.get((text, item)) == 1:
                continue
            wanted, answer = items.words[item], items.answers[item]
            around = words[places[row, held[row]]]
            share = common_subsequence(wanted, around) / len(wanted)
            if share >= LEAST_COMMON and 2 * common_subsequence(
                    answer, words[heads[at + row]:tails[at + row]]) >= len(answer):
                leaks[text, item] = max(share, leaks.get((text, item), 0))
    return leaks
