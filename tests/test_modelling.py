"""Feature, split and model jobs: DuckDB SQL where the result is fixed, laws otherwise."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import features
from riskloom.plans import modelling as mod
from riskloom.plans.labelling import LABELLED_PAYMENTS_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "median_imputed_payments": (mod.median_imputed_payments, mod.MEDIAN_IMPUTED_PAYMENTS_SQL),
    "amount_tertile_buckets": (mod.amount_tertile_buckets, mod.AMOUNT_TERTILE_BUCKETS_SQL),
    "one_hot_vocabulary": (mod.one_hot_vocabulary, mod.ONE_HOT_VOCABULARY_SQL),
    "model_feature_columns": (mod.model_feature_columns, mod.MODEL_FEATURE_COLUMNS_SQL),
    "comparison_feature_sets": (mod.comparison_feature_sets, mod.COMPARISON_FEATURE_SETS_SQL),
    "stratified_split_counts": (mod.stratified_split_counts, mod.STRATIFIED_SPLIT_COUNTS_SQL),
    "balanced_class_weights": (mod.balanced_class_weights, mod.BALANCED_CLASS_WEIGHTS_SQL),
    "training_standardization": (mod.training_standardization, mod.TRAINING_STANDARDIZATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    fn, sql = CASES[name]
    base = os.path.join(data_root(), folder)
    assert_same(fn(spark, base), sql, base)


def _newton(x, y, w, iters=100):
    """Minimise ½‖β‖² + Σ w·logloss with an unpenalised intercept (Newton's method)."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xa @ beta)))
        grad = xa.T @ (w * (p - y)) + pen * beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-14:
            break
    return beta


def test_logistic_coefficients_match_newton_solve(spark):
    base = os.path.join(data_root(), "sf0.01")
    cols, rows = duck(LABELLED_PAYMENTS_SQL, base)
    idx = {c: i for i, c in enumerate(cols)}
    num = features.CURRENT_NUMERIC
    x = np.array([[np.nan if r[idx[c]] is None else float(r[idx[c]]) for c in num] for r in rows])
    x = np.where(np.isnan(x), np.nanmedian(x, axis=0), x)
    y = np.array([r[idx["is_disputed"]] for r in rows], float)
    keys = [hashlib.md5(f"42:{r[idx['transaction_id']]}:{r[idx['dispute_id']] or ''}".encode()).hexdigest()
            for r in rows]
    n = len(rows)
    total = math.ceil(0.2 * n)
    counts = {c: int((y == c).sum()) for c in (0, 1)}
    quota = {c: total * k // n for c, k in counts.items()}
    for c in sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))[: total - sum(quota.values())]:
        quota[c] += 1
    test = np.zeros(n, bool)
    for c in (0, 1):
        members = sorted((k, i) for i, k in enumerate(keys) if y[i] == c)
        for _, i in members[: quota[c]]:
            test[i] = True
    tr = ~test
    n_tr = tr.sum()
    w = np.where(y[tr] == 1, n_tr / (2 * (y[tr] == 1).sum()), n_tr / (2 * (y[tr] == 0).sum()))
    beta = _newton(x[tr], y[tr], w)
    got = {r["feature"]: r["coefficient"] for r in mod.logistic_coefficients(spark, base).collect()}
    expected = dict(zip(num + ["intercept"], beta))
    for name, b in expected.items():
        assert abs(got[name] - b) <= max(1e-3 * abs(b), 1e-5), (name, got[name], b)


def _auc(scores, labels):
    s, y = np.asarray(scores, float), np.asarray(labels, int)
    pos, neg = s[y == 1], s[y == 0]
    return ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())


def test_risk_model_training_laws(spark):
    base = os.path.join(data_root(), "sf0.01")
    _, labelled = duck(f"SELECT is_disputed FROM ({LABELLED_PAYMENTS_SQL})", base)
    n = len(labelled)
    rows = mod.risk_model_training(spark, base).collect()
    assert len(rows) == math.ceil(0.2 * n)
    esc = sum(r["decision"] == "escalate" for r in rows)
    assert esc >= 0.1 * len(rows)
    assert _auc([r["risk_score"] for r in rows], [r["actual_disputed"] for r in rows]) > 0.5
    top = mod.top_coefficients(spark, base).collect()
    assert [r["position"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["coefficient"] >= b["coefficient"] for a, b in zip(top, top[1:]))
    names = {r["feature"] for r in mod.model_feature_columns(spark, base).collect()}
    assert {r["feature"] for r in top} <= names


def test_saved_model_rescores_identically(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = mod.saved_model_rescoring(spark, base).collect()
    assert rows and all(r["rescored_rows"] == r["stored_rows"] for r in rows)
    assert max(r["max_abs_difference"] for r in rows) < 1e-12


def test_contributions_add_up_to_logit(spark):
    base = os.path.join(data_root(), "sf0.01")
    run = mod._run(spark, base)
    cols = [f"feature_{i}" for i in range(len(run.feature_names))]
    full = mod.models.contributions(run.imputed_test, run.coefficients, cols, mod.KEYS,
                                    k=len(cols)).collect()
    intercept = dict(run.coefficients)["intercept"]
    total = {}
    for r in full:
        total.setdefault((r["transaction_id"], r["dispute_id"]), []).append(r["contribution"])
    scores = {}
    for r in run.decisions.collect():
        scores.setdefault((r["transaction_id"], r["dispute_id"]), []).append(r["risk_score"])
    checked = 0
    for key, vals in total.items():
        if len(scores[key]) != 1 or len(vals) != len(cols):
            continue
        p = scores[key][0]
        assert abs(intercept + sum(vals) - math.log(p / (1 - p))) < 1e-6
        checked += 1
    assert checked > 100
    top3 = mod.case_contributing_factors(spark, base).collect()
    by_key = {}
    for r in top3:
        by_key.setdefault((r["transaction_id"], r["dispute_id"], r["rank"]), r["contribution"])
    for (t, d, rank), c in by_key.items():
        if rank > 1 and (t, d, rank - 1) in by_key:
            assert by_key[(t, d, rank - 1)] >= c


def test_scaled_logistic_scores_laws(spark):
    base = os.path.join(data_root(), "sf0.01")
    _, counts = duck(mod.STRATIFIED_SPLIT_COUNTS_SQL, base)
    rows = mod.scaled_logistic_scores(spark, base).collect()
    assert len(rows) == sum(c[2] for c in counts)
    per_class = {c[0]: c[2] for c in counts}
    assert sum(r["is_disputed"] == 1 for r in rows) == per_class[1]
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in rows)
    assert _auc([r["risk_score"] for r in rows], [r["is_disputed"] for r in rows]) > 0.5


def test_order_grouped_split_laws(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = mod.order_grouped_split(spark, base).collect()
    n = sum(r["rows"] for r in rows)
    test_rows = sum(r["rows"] for r in rows if r["is_test"])
    largest = max(r["rows"] for r in rows)
    assert abs(test_rows - 0.2 * n) <= 0.005 * n + largest
    if test_rows >= 2000:
        share_test = sum(r["disputed_rows"] for r in rows if r["is_test"]) / test_rows
        share_all = sum(r["disputed_rows"] for r in rows) / n
        assert abs(share_test - share_all) <= 0.01, (share_test, share_all)
    assert len({r["group_key"] for r in rows}) == len(rows)
    again = sorted((r["group_key"], r["is_test"]) for r in mod.order_grouped_split(spark, base).collect())
    assert again == sorted((r["group_key"], r["is_test"]) for r in rows)


def test_columns_without_nulls_need_no_median(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(mod, "exact_medians", lambda df, columns: asked.extend(columns) or {c: 3.0 for c in columns})
    frame = spark.range(4).select("id", F.when(F.col("id") > 0, 1.0).alias("a"), F.col("id").isNull().cast("double").alias("b"))
    filled, medians = mod._imputed(frame, ["a", "b"], ["id"])
    assert asked == ["a"] and medians == {"a": 3.0, "b": 0.0}
    assert [tuple(row) for row in filled.orderBy("id").collect()] == [(0, 3.0, 0.0), (1, 1.0, 0.0), (2, 1.0, 0.0), (3, 1.0, 0.0)]


def test_the_risk_model_prepares_only_what_features_are_made_of(spark, sf_small):
    rows = mod.prepare(spark, sf_small).rows
    assert set(rows.columns) == {*mod.SPLIT_KEEP, "order_purchase_timestamp", *features.CURRENT_NUMERIC, *features.CATEGORICALS}
