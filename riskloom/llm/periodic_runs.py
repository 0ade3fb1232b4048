"""Periodic runs: stretches of text that repeat the same few words over and over.

A run with period q has the same word at every two places q apart. It is found
by seed and extend. Runs of at least four periods hold 3 * 2**j consecutive
matches for every period from 2**j on, so word sequences of that length are
indexed, and two successive occurrences in one text whose distance lies in that
octave of periods are a seed. A seed is extended in both directions along its
diagonal, the places a fixed lag apart, and a table of how far each lag is
covered keeps a run from being extended again from its other seeds.

Successive occurrences suffice: inside a run with smallest period q a sequence
of q or more words comes again after exactly q words, never earlier. So the
seeds grow with the text and not with the square of its repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.word_arrays import U, mix, text_slices

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Consecutive matches that any run has: six words with period 1 match five times.
SEED = LEAST_WORDS - 1
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, its ``runs`` and the text with every run ``collapsed`` to one period.

    Words are separated by spaces and the controls from tab to carriage return,
    and differ if their case does. A run is a stretch of words with smallest
    period q that is at least four periods and six words long and that no word
    beside it extends. Runs are structs of ``start`` (a word number from 0),
    ``length`` and ``period``, by start and then period. ``collapsed`` holds the
    words outside runs and each run's first period, joined by single spaces.
    Null and empty texts have no runs and an empty ``collapsed``. Every row is
    judged alone, so repeated rows and null ids stay as they are.
    """
    key = documents.select(id_column).schema[0]
    run = T.StructType([T.StructField(field.name, T.LongType()) for field in _RUN])
    schema = T.StructType([key, T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[start:end].split() for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                runs, counts = runs_of_texts(texts)
                ends = np.r_[0, np.cumsum(counts)]
                collapsed = [b" ".join(_collapse(words, runs[ends[i]:ends[i + 1]])) for i, words in enumerate(texts)]
                structs = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], schema.names)

    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(search, schema)


def runs_of_texts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, text by text, and the number of runs of each text."""
    known: dict[bytes, int] = {}
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    heads = np.cumsum(lengths + 1) - lengths - 1
    words = np.empty(int(lengths.sum()) + len(texts), np.int64)
    for i, (head, text) in enumerate(zip(heads.tolist(), texts)):
        words[head:head + len(text)] = [known.setdefault(word, len(known)) for word in text]
        words[head + len(text)] = -1 - i  # a word of its own ends each text, so no run passes it
    found = []
    for lag, start in _seeds(words):
        found.extend(_extended(words, lag, start))
    if not found:
        return np.zeros((0, 3), np.int64), np.zeros(len(texts), np.int64)
    runs = np.array(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(heads, runs[:, 0], "right") - 1
    runs[:, 0] -= heads[owner]
    return runs, np.bincount(owner, minlength=len(texts))


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each lag with the places where a stretch of matches at that lag begins or goes on."""
    if len(words) <= SEED:
        return
    spread = mix(words.view(U) + U(1))
    sequences = np.zeros(len(words) - SEED + 1, U)
    for step in range(SEED):
        sequences = sequences * U(0xD6E8FEB86659FD93) + spread[step:step + len(sequences)]
    places, names = _repeated(np.arange(len(sequences)), mix(sequences).view(np.int64))
    longest, shift = 1, 1  # the lags from `longest` up to twice that; how far the two halves of a sequence lie apart
    while len(places):
        order = np.argsort(names, kind="stable")
        left, right = places[order[:-1]], places[order[1:]]
        near = (names[order[:-1]] == names[order[1:]]) & (right - left >= longest) & (right - left < 2 * longest)
        lags, left = (right - left)[near], left[near]
        order = np.lexsort((left, lags))
        lags, left = lags[order], left[order]
        fresh = np.r_[True, (lags[1:] != lags[:-1]) | (left[1:] != left[:-1] + 1)][:len(lags)]
        lags, left = lags[fresh], left[fresh]
        cuts = np.flatnonzero(np.r_[True, lags[1:] != lags[:-1]])[:len(lags)]
        for start, end in zip(cuts, [*cuts[1:], len(lags)]):
            yield int(lags[start]), left[start:end]
        # A sequence for the next octave is repeated only where both of its halves are.
        name_at = np.full(len(words) + shift, -1)
        name_at[places] = names
        both = name_at[places + shift] >= 0
        places, names = _repeated(places[both], names[both] * (len(words) + 1) + name_at[places[both] + shift])
        shift = SEED + 1 if shift == 1 else 2 * shift
        longest *= 2


def _repeated(places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose value occurs more than once, and small numbers for these values."""
    _, names, counts = np.unique(values, return_inverse=True, return_counts=True)
    often = counts[names] > 1
    return places[often], names[often]


def _extended(words: np.ndarray, lag: int, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs that seeds at one lag grow to; ``starts`` are in order."""
    covered = -1
    for start in starts.tolist():
        if start < covered:
            continue
        first = start - _matches(words[:start][::-1], words[:start + lag][::-1])
        covered = start + _matches(words[start:], words[start + lag:])
        if covered - first + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            yield first, covered - first + lag, lag


def _matches(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words agree."""
    size, at, width = min(len(left), len(right)), 0, 64
    while at < size:
        end = min(at + width, size)
        differs = left[at:end] != right[at:end]
        if differs.any():
            return at + int(differs.argmax())
        at, width = end, 2 * width
    return size


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    if not len(runs):
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]
