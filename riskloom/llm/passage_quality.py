"""Document quality by attention over passages, learned from document labels.

A document is a bag of passages of 64 words. Each passage becomes a few shares
(kinds of characters, repeated and distinct words) and is encoded by a small
layer. Gated attention weighs the passages, and a logistic model scores their
weighted mean, so a label of the whole document teaches which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.labelled_sample import held_out, labelled_sample
from riskloom.llm.word_arrays import U, text_slices, word_bounds, word_hashes

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 3_000
HIDDEN = 12
_KINDS = np.zeros(256, np.int64)  # 0: other symbols
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t\r\n\v\f",
                                b".,;:", b"?'\"()-", b"!", b"|", b"$%&*#@"), 1):
    _KINDS[list(_bytes)] = _kind
N_KINDS = int(_KINDS.max()) + 1
FEATURES = N_KINDS + 5


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and each text's offsets into them; every text has one at least."""
    starts, _, _ = word_bounds(data, offsets)
    hashes, words = word_hashes(data, offsets)
    counts = np.diff(words)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    ends = np.r_[0, np.cumsum(passages)]
    text = np.repeat(np.arange(len(counts)), passages)
    place = np.arange(ends[-1]) - ends[text]
    first = words[text] + place * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words[text + 1])
    heads = np.where(place == 0, offsets[text], np.r_[starts, len(data)][np.minimum(first, len(starts))])
    sizes = np.diff(np.r_[heads, len(data)])
    owner = np.repeat(np.arange(len(text)), sizes)
    kinds = np.bincount(owner * N_KINDS + _KINDS[data], minlength=len(text) * N_KINDS).reshape(-1, N_KINDS)
    n = last - first
    of_word = np.repeat(np.arange(len(text)), n)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    keys = np.sort((of_word.astype(U) << U(40)) | (hashes >> U(24)))
    fresh = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    distinct = np.bincount((keys[fresh] >> U(40)).astype(np.int64), minlength=len(text))
    full, filled = np.maximum(n, 1), np.maximum(sizes, 1)
    table = np.empty((len(text), FEATURES), np.float32)
    table[:, :N_KINDS] = np.sqrt(kinds / filled[:, None])
    table[:, N_KINDS] = np.bincount(of_word, same, minlength=len(text)) / full
    table[:, N_KINDS + 1] = distinct / full
    table[:, N_KINDS + 2] = np.minimum(sizes / full / 10, 3)
    table[:, N_KINDS + 3] = n / PASSAGE_WORDS
    table[:, N_KINDS + 4] = 1
    return table, ends


@dataclass
class PassageModel:
    """Weights of the encoder, the attention gate and the classifier."""

    encode: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray

    def forward(self, x: np.ndarray, heads: np.ndarray, owner: np.ndarray) -> tuple:
        h = np.tanh(x @ self.encode)
        t, s = np.tanh(h @ self.tanh_gate), _sigmoid(h @ self.sigmoid_gate)
        raw = (t * s) @ self.attend
        raw = np.exp(raw - np.maximum.reduceat(raw, heads)[owner])
        a = raw / np.add.reduceat(raw, heads)[owner]
        z = np.add.reduceat(a[:, None] * h, heads)
        return h, t, s, a, z, _sigmoid(z @ self.classify[:-1] + self.classify[-1])

    def score(self, x: np.ndarray, ends: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        return self.forward(x, ends[:-1], owner)[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_passage_model(x: np.ndarray, ends: np.ndarray, labels: np.ndarray, steps: int = 400) -> PassageModel:
    """Fit all weights together by Adam on the mean log loss of whole documents."""
    rng = np.random.default_rng(7)
    shapes = [(x.shape[1], HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
    model = PassageModel(*[rng.normal(0, 0.4, shape) for shape in shapes])
    weights = list(vars(model).values())
    means, squares = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    heads, owner = ends[:-1], np.repeat(np.arange(len(labels)), np.diff(ends))
    for step in range(1, steps + 1):
        h, t, s, a, z, p = model.forward(x, heads, owner)
        error = (p - labels) / len(labels)
        dz = error[:, None] * model.classify[:-1]
        da = (dz[owner] * h).sum(1)
        draw = a * (da - np.add.reduceat(a * da, heads)[owner])
        dt = draw[:, None] * model.attend * s * (1 - t * t)
        ds = draw[:, None] * model.attend * t * s * (1 - s)
        dh = a[:, None] * dz[owner] + dt @ model.tanh_gate.T + ds @ model.sigmoid_gate.T
        slopes = [x.T @ (dh * (1 - h * h)), h.T @ dt, h.T @ ds, (t * s).T @ draw, np.r_[z.T @ error, error.sum()]]
        for weight, slope, mean, square in zip(weights, slopes, means, squares):
            slope = slope + 1e-5 * weight
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weight -= 0.03 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(0)):
            table, ends = passage_features(data, offsets)
            values = pa.array([table[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([values, batch.column(1)[first:last]], ["features", "label"])


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  training_documents: int = TRAINING_DOCUMENTS) -> PassageModel | None:
    """Fit on at most ``training_documents`` labelled rows; None if there are none."""
    sample = labelled_sample(documents, labels, [label], training_documents)
    rows = (sample.select("text", F.col(label).cast("int").alias("label"))
            .mapInArrow(_featured, "features binary, label int").toPandas())
    if rows.empty:
        return None
    rows = rows.iloc[np.argsort(rows.features.map(bytes).to_numpy(), kind="stable")]  # the same order each time
    tables = [np.frombuffer(value, np.float32).reshape(-1, FEATURES) for value in rows.features]
    return fit_passage_model(np.concatenate(tables), np.r_[0, np.cumsum([len(t) for t in tables])],
                             rows.label.to_numpy(float))


def score_quality(documents: DataFrame, model: PassageModel | None, id_column: str = "doc_id",
                  text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Per document the id, ``held_out``, ``score`` and ``predicted``.

    Only the text is read for a score. Null texts are scored as empty ones, and
    without a model every score is 0.5. Rows with null or repeated ids are kept.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                scores = (np.full(last - first, 0.5) if model is None
                          else model.score(*passage_features(data, offsets)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(scores, pa.float64())],
                                                 [id_column, "score"])

    key = documents.select(id_column).schema[0]
    scored = documents.select(id_column, text_column).mapInArrow(
        score, T.StructType([key, T.StructField("score", T.DoubleType())]))
    return scored.select(id_column, F.coalesce(held_out(id_column), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
