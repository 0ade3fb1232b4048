"""Toxicity by a classifier chain: linear models that hand their findings on.

The categories are predicted in a set order. Each has a logistic model on word
beginnings and endings, and it also sees the probabilities of the categories
before it. Those are out-of-fold predictions while fitting, so a later model
learns how far to trust an earlier one on texts that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.labelled_sample import labelled_sample
from riskloom.llm.word_arrays import U, mix, substring_hashes, text_slices, word_bounds

TRAINING_DOCUMENTS = 5_000
FOLDS = 4
CUES = 300
#: Bytes taken from the start (positive) or the end (negative) of each word.
CUTS = (4, 5, 6, 7, 8, -2, -3)


def word_cues(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, cue hash) of every word that is long enough, one array pair per cut."""
    starts, ends, words = word_bounds(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    for cut in CUTS:
        long = ends - starts >= abs(cut)
        first = starts[long] if cut > 0 else ends[long] + cut
        yield owner[long], mix(substring_hashes(data, first, first + abs(cut)) + U(cut % 64))


@dataclass
class CategoryModel:
    """One link of the chain: the cues it reads and their weights."""

    cues: np.ndarray
    weights: np.ndarray  # of the cues, the earlier categories and the constant

    def score(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        x = np.hstack([present, earlier, np.ones((len(present), 1))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _choose_cues(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The cues whose presence tells most about the label, by signed log-likelihood ratio."""
    cues, both = np.unique(np.concatenate(texts), return_counts=True)
    marked, counts = np.unique(np.concatenate([t for t, label in zip(texts, labels) if label]), return_counts=True)
    yes = np.zeros(len(cues))
    yes[np.searchsorted(cues, marked)] = counts
    total, share = len(labels), labels.mean()
    inside = (yes + 0.5 * share) / (both + 0.5)
    gain = both * (inside * np.log(inside / share) + (1 - inside) * np.log((1 - inside + 1e-9) / (1 - share)))
    known = (both >= max(2, total // 2000)) & (inside > share)
    return np.sort(cues[known][np.argsort(-gain[known], kind="stable")[:CUES]])


def _presence(texts: list[np.ndarray], cues: np.ndarray) -> np.ndarray:
    table = np.zeros((len(texts), len(cues)))
    for row, own in enumerate(texts):
        table[row, np.isin(cues, own, assume_unique=True)] = 1
    return table


def _fit_logistic(x: np.ndarray, labels: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the constant, in the last column, is free."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step * min(1, 5 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights


def _fit_category(texts: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> CategoryModel:
    if labels.min() == labels.max():
        constant = np.zeros(earlier.shape[1] + 1)
        constant[-1] = 20 if labels[0] else -20
        return CategoryModel(np.zeros(0, U), constant)
    cues = _choose_cues(texts, labels)
    x = np.hstack([_presence(texts, cues), earlier, np.ones((len(texts), 1))])
    return CategoryModel(cues, _fit_logistic(x, labels))


def fit_chain(texts: list[np.ndarray], labels: np.ndarray) -> list[CategoryModel]:
    """One model per label column; ``texts`` holds each document's distinct cues."""
    chain, earlier = [], np.zeros((len(texts), 0))
    fold = np.arange(len(texts)) % FOLDS
    for column in labels.T:
        chain.append(_fit_category(texts, earlier, column))
        unseen = np.full((len(texts), 1), column.mean())
        for part in range(FOLDS if len(texts) >= 10 * FOLDS else 0):
            rest, own = np.flatnonzero(fold != part), np.flatnonzero(fold == part)
            model = _fit_category([texts[i] for i in rest], earlier[rest], column[rest])
            unseen[own, 0] = model.score(_presence([texts[i] for i in own], model.cues), earlier[own])
        earlier = np.hstack([earlier, unseen])
    return chain


def train_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str],
                   training_documents: int = TRAINING_DOCUMENTS) -> list[CategoryModel] | None:
    """Fit the chain on at most ``training_documents`` labelled rows; None if there are none."""
    def cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                owners, found = (np.concatenate(x) for x in zip(*word_cues(data, offsets)))
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(last - first + 1))
                found = found[order]
                own = pa.array([np.unique(found[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([own, *(c[first:last] for c in batch.columns[1:])],
                                                 ["cues", *categories])

    schema = "cues binary, " + ", ".join(f"`{name}` int" for name in categories)
    sample = labelled_sample(documents, labels, categories, training_documents)
    rows = sample.select("text", *[F.col(c).cast("int") for c in categories]).mapInArrow(cues, schema).toPandas()
    if rows.empty:
        return None
    rows = rows.iloc[np.argsort(rows.cues.map(hash_bytes).to_numpy(), kind="stable")]  # the same order each time
    return fit_chain([np.frombuffer(value, U) for value in rows.cues], rows[categories].to_numpy(float))


def hash_bytes(value: bytes) -> int:
    """A number that depends on the distinct cues only, to put texts in a fixed mixed order."""
    return int(mix(np.frombuffer(value, U)[:64].sum(keepdims=True) + U(len(value)))[0] >> U(1))


def score_toxicity(documents: DataFrame, chain: list[CategoryModel] | None, categories: list[str],
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the id and one probability, ``p_<category>``, for each category.

    The whole text is read. Null texts are scored as empty ones, and without a
    chain every probability is 0. Rows with null or repeated ids are kept.
    """
    names = [f"p_{name}" for name in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.concatenate([m.cues for m in chain])) if chain else np.zeros(0, U)
        short = np.zeros(1 << 16, bool)
        short[(known >> U(48)).astype(np.int64)] = True
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                present = np.zeros((last - first, len(known) + 1))
                for owner, cue in word_cues(data, offsets) if len(known) else ():
                    maybe = np.flatnonzero(short[(cue >> U(48)).astype(np.int64)])
                    place = np.searchsorted(known, cue[maybe])
                    hit = np.r_[known, U(0)][place] == cue[maybe]
                    present[owner[maybe[hit]], place[hit]] = 1
                found = np.zeros((last - first, 0))
                for model in chain or ():
                    own = model.score(present[:, np.searchsorted(known, model.cues)], found)
                    found = np.hstack([found, own[:, None]])
                if not chain:
                    found = np.zeros((last - first, len(names)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *map(pa.array, found.T)],
                                                 [id_column, *names])

    key = documents.select(id_column).schema[0]
    return documents.select(id_column, text_column).mapInArrow(
        score, T.StructType([key, *(T.StructField(name, T.DoubleType()) for name in names)]))
