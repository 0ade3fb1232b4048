"""Laws of the jobs whose output is not fixed: the combined diagnostics, the forest, the comparison."""

import math
import os
import random

import numpy as np
import pytest
from riskloom.plans import diagnostics, modelling
from riskloom.plans.history import HISTORY_ENRICHED_PAYMENTS_SQL
from tests.compare import duck
from tests.conftest import data_root


def _auc(scores, labels):
    s, y = np.asarray(scores, float), np.asarray(labels, int)
    pos, neg = s[y == 1], s[y == 0]
    return (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()


def test_target_diagnostics_agrees_with_its_parts(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = diagnostics.target_diagnostics(spark, base).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"class_balance", "duplicate_keys", "repeat_disputes", "purchase_date_range",
                        "orders_per_year", "dispute_rate_by_segment", "merchant_rate_spread"}
    share = [r["number"] for r in rows if r["section"] == "class_balance"][0]
    assert share == diagnostics.class_balance(spark, base).collect()[0]["dispute_share"]
    years = {r["item"]: r["number"] for r in rows if r["section"] == "orders_per_year"}
    direct = {str(r["purchase_year"]): r["orders"] for r in diagnostics.orders_per_year(spark, base).collect()}
    assert years == direct


def test_random_forest_scores_laws(spark):
    base = os.path.join(data_root(), "sf0.01")
    _, enriched = duck(f"SELECT is_disputed FROM ({HISTORY_ENRICHED_PAYMENTS_SQL})", base)
    rows = modelling.random_forest_scores(spark, base).collect()
    assert len(rows) == math.ceil(0.2 * len(enriched))
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in rows)
    assert _auc([r["risk_score"] for r in rows], [r["is_disputed"] for r in rows]) > 0.5
