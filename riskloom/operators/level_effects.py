"""Effects of a category with any number of levels in a logistic model, such as one for each merchant.

The model has an indicator per level and a few shared indicators, all with a
ridge penalty, and a free intercept. Given the shared coefficients, each level's
own coefficient depends on its rows alone and is found where these lie. So only
the shared coefficients are fitted by Newton steps on the driver, with the
level coefficients eliminated from gradient and Hessian. No vector with an entry
per level exists anywhere, and each pass reads one short row per level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.stages import checkpoint

MAX_STEPS = 50
LEVEL_STEPS = 100
_GRADIENT = 1e-9


def level_effects(rows: DataFrame, level: str, shared: list[str], label: str) -> DataFrame:
    """Per non-null ``level``: its ``rows``, those with ``positives`` (label 1), and its ``effect``.

    The coefficients minimise half their squared length plus the summed log loss
    of all rows. Each value of a ``shared`` column has an indicator, null
    included. Effects are null if all labels are equal. The shared columns are
    meant to have few values: these are fetched, the levels never are.
    """
    rows = rows.where(F.col(level).isNotNull())
    values = {name: [row[0] for row in rows.select(name).where(F.col(name).isNotNull()).distinct().orderBy(name).collect()]
              for name in shared}
    places, width = [], 1
    for name in shared:
        known = F.array(*[F.lit(value) for value in values[name]]) if values[name] else F.array().cast("array<string>")
        places.append((F.coalesce(F.array_position(known, F.col(name)), F.lit(0)) + width).cast("int").alias(f"place{len(places)}"))
        width += len(values[name]) + 1
    names = [f"place{i}" for i in range(len(places))]
    # A level has at most one cell for each combination of shared values, however many rows it has.
    cells = (rows.select(F.col(level).alias("level"), *places, F.col(label).cast("double").alias("label"))
             .groupBy("level", *names).agg(F.count("*").cast("double").alias("n"), F.sum("label").alias("k")))
    levels = checkpoint(cells.groupBy("level").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("k").cast("bigint").alias("positives"),
        F.flatten(F.collect_list(F.array("n", "k", *[F.col(name).cast("double") for name in names]))).alias("cells")))
    total, positives = levels.agg(F.sum("rows"), F.sum("positives")).first()
    if not total or positives in (0, total):
        return levels.select(F.col("level").alias(level), "rows", "positives", F.lit(None).cast("double").alias("effect"))
    shared_part = _fit_shared(levels, width, len(names) + 2, positives / total)
    kind = levels.select(F.col("level").alias(level), "rows", "positives", F.lit(0.0).alias("effect")).schema

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = LevelCells(batch.column(3), len(names) + 2).effects(shared_part)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(own)], kind.names)

    return levels.mapInArrow(effects, kind)


def _fit_shared(levels: DataFrame, width: int, cell: int, share: float) -> np.ndarray:
    """Intercept and shared coefficients, by Newton steps with halving."""
    def objective(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whole = np.zeros(1 + width + width * width)
            for batch in batches:
                if batch.num_rows:
                    whole += LevelCells(batch.column(0), cell).sums(at)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(whole))), pa.array(whole)], ["place", "value"])

        parts = levels.select("cells").mapInArrow(sums, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
        found = np.array([row.value for row in parts.orderBy("place").collect()])
        penalty = np.r_[0.0, np.ones(width - 1)]
        return (found[0] + (penalty * at ** 2).sum() / 2, found[1:1 + width] + penalty * at,
                found[1 + width:].reshape(width, width) + np.diag(penalty))

    at = np.r_[np.log(share / (1 - share)), np.zeros(width - 1)]
    loss, gradient, curvature = objective(at)
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() <= _GRADIENT * max(loss, 1.0):
            break
        step = np.linalg.solve(curvature, gradient)
        for _ in range(30):
            tried = objective(at - step)
            if tried[0] <= loss + 1e-12 * abs(loss):
                break
            step = step / 2
        at, (loss, gradient, curvature) = at - step, tried
    return at


class LevelCells:
    """The cells of a batch of levels: row and positive counts and the places of their shared indicators."""

    def __init__(self, cells: pa.ListArray, width: int) -> None:
        flat = cells.flatten().to_numpy().reshape(-1, width)
        self.n, self.k, self.places = flat[:, 0], flat[:, 1], flat[:, 2:].astype(np.int64)
        counts = cells.value_lengths().to_numpy() // width
        self.heads = np.cumsum(counts) - counts
        self.owner = np.repeat(np.arange(len(counts)), counts)

    def effects(self, shared: np.ndarray) -> np.ndarray:
        """The best coefficient of every level beside the shared ones: the root of an increasing function."""
        offset = shared[0] + shared[self.places].sum(1)
        limit = np.add.reduceat(self.n, self.heads)
        low, high, own = -limit, limit.copy(), np.zeros(len(limit))
        for _ in range(LEVEL_STEPS):
            chance = _sigmoid(offset + own[self.owner])
            slope = own + np.add.reduceat(self.n * chance - self.k, self.heads)
            low, high = np.where(slope < 0, own, low), np.where(slope > 0, own, high)
            following = own - slope / (1 + np.add.reduceat(self.n * chance * (1 - chance), self.heads))
            following = np.where((following > low) & (following < high), following, np.where(slope == 0, own, (low + high) / 2))
            if np.abs(following - own).max() < 1e-13:
                break
            own = following
        return own

    def sums(self, shared: np.ndarray) -> np.ndarray:
        """Loss, gradient and Hessian in the shared coefficients when every level has its best one."""
        own, width = self.effects(shared), len(shared)
        score = shared[0] + shared[self.places].sum(1) + own[self.owner]
        chance = _sigmoid(score)
        loss = (self.n * np.logaddexp(0, score) - self.k * score).sum() + (own ** 2).sum() / 2
        inputs = np.zeros((len(score), width))
        inputs[:, 0] = 1
        np.put_along_axis(inputs, self.places, 1, 1)
        weight = self.n * chance * (1 - chance)
        mixed = np.add.reduceat(weight[:, None] * inputs, self.heads)
        left = mixed / (1 + np.add.reduceat(weight, self.heads))[:, None]
        curvature = inputs.T @ (weight[:, None] * inputs) - left.T @ mixed
        return np.r_[loss, inputs.T @ (self.n * chance - self.k), curvature.ravel()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
