import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.level_effects import level_effects
from riskloom.plans.claims import CANONICAL_PAYMENTS_SQL
from riskloom.plans.merchants import merchant_effect_model
from tests.compare import duck
from tests.conftest import data_root


def newton(columns, labels):
    """All coefficients by plain Newton steps on the whole matrix; returns those of the first column's values."""
    parts = []
    for column in columns:
        values = sorted(set(column), key=str)
        parts.append(np.array([[value == other for other in values] for value in column], float))
    x = np.hstack([np.ones((len(labels), 1)), *parts])
    y, at, penalty = np.array(labels, float), np.zeros(x.shape[1]), np.r_[0, np.ones(x.shape[1] - 1)]
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ at))
        at -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty), x.T @ (p - y) + penalty * at)
    return dict(zip(sorted(set(columns[0]), key=str), at[1:]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_newton_on_the_whole_matrix(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = duck(f"SELECT merchant_id, payment_type, order_channel, derived_delivery_state, is_disputed "
                f"FROM ({CANONICAL_PAYMENTS_SQL}) WHERE merchant_id IS NOT NULL", base)[1]
    *columns, labels = zip(*rows)
    wanted = newton(columns, labels)
    got = {row.merchant_id: row for row in merchant_effect_model(spark, base).collect()}
    assert got.keys() == wanted.keys()
    assert sum(row.payments for row in got.values()) == len(rows) and sum(row.disputed for row in got.values()) == sum(labels)
    assert all(got[key].effect == pytest.approx(value, rel=1e-5, abs=1e-6) for key, value in wanted.items())


def test_very_many_levels(spark):
    """Every seventh of 60,000 made-up shops has only disputed payments."""
    rows = spark.range(180_000).select((F.col("id") % 60_000).alias("shop"), F.lit("card").alias("kind"),
                                       (F.col("id") % 60_000 % 7 == 0).cast("int").alias("bad"))
    found = level_effects(rows, "shop", ["kind"], "bad")
    low, high, count = found.agg(F.max(F.when(F.col("shop") % 7 != 0, F.col("effect"))),
                                 F.min(F.when(F.col("shop") % 7 == 0, F.col("effect"))), F.count("effect")).first()
    assert count == 60_000 and low < 0 < high


def test_equal_labels_and_no_rows(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "a", 1), (None, "a", 0)], "shop bigint, kind string, bad int")
    assert sorted(map(tuple, level_effects(rows, "shop", ["kind"], "bad").collect())) == [(1, 1, 1, None), (2, 1, 1, None)]
    assert level_effects(rows.limit(0), "shop", ["kind"], "bad").collect() == []
