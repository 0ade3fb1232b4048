import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.hard_negatives import PackedVectors, best_columns, mine_hard_negatives


def brute_force(rows, anchor_of):
    rows = [(key, [math.floor(256 * x) for x in vector], label) for key, vector, label in rows
            if key is not None and label is not None and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for i, (anchor, own, kind) in enumerate(rows):
        if not anchor_of(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, other)), key, label) for j, (key, other, label) in enumerate(rows)
                        if j != i and len(other) == len(own))
        for p, positive, _ in [row for row in scores if row[2] == kind][:5]:
            near = [row for row in scores if row[2] != kind and -50 * p <= -100 * row[0] <= -95 * p][:3]
            result += [(anchor, positive, rank, key, -p, -n) for rank, (n, key, _) in enumerate(near, 1)]
    return sorted(result)


def made_up_vectors(count, copies):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(3)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 3]], rng.randrange(3)) for i in range(count)]
    return rows + [(1000 + i, rows[7][1], i % 2) for i in range(copies)]


def test_matches_brute_force(spark):
    rows = made_up_vectors(300, 40) + [
        (5, [0.5] * 12, 1), (5, [0.5] * 12, 1), (2000, None, 1), (2010, [None] * 12, 1), (2020, [float("nan")] * 12, 1),
        (2030, [float("inf")] + [0.1] * 11, 1), (None, [0.3] * 12, 1), (2040, [0.1] * 12, None), (2050, [], 1), (2055, [], 2),
        (2060, [0.2] * 3, 1), (2061, [0.2] * 3, 1), (2062, [0.15] * 3, 2), (2070, [0.0] * 12, 0)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                  "vec_id bigint, embedding array<double>, label int, row int, kind string")
    got = sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect())
    wanted = brute_force(rows, lambda key: key % 5 == 0)
    assert len(wanted) > 300 and got == wanted
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).collect() == []


@pytest.mark.parametrize("low,high", [(-3, 3), (-150, 150), (0, 1), (5, 5), (-40_000, 90_000), (-2**31, 2**31), (2**40, 2**40 + 3)])
def test_packed_products_are_exact(low, high):
    rng = np.random.default_rng(1)
    left, right = (rng.integers(low, high, (size, 17), endpoint=True) for size in (5, 23))
    wanted = np.clip(left.astype(object) @ right.T.astype(object), 1 - 2**63, 2**63 - 1)
    assert (PackedVectors(right, (low, high)).products(left) == wanted).all()


def test_best_columns_settle_ties_by_place():
    scores = np.array([[3, 9, 9, 9, 1], [1, 1, 1, 1, 1]])
    allowed = np.array([[True] * 5, [False, True, False, False, True]])
    left, right = best_columns(scores, allowed, 2)
    assert list(zip(left.tolist(), right.tolist())) == [(0, 1), (0, 2), (1, 1), (1, 4)]
