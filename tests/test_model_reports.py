"""Reports on the trained models against values computed from the stored scores."""

import numpy as np
import pytest

from riskloom.plans import modelling as mod


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return mod._run(spark, sf_small)


@pytest.fixture
def stored(monkeypatch, run):
    """The run's decisions as rows; the report jobs reuse the run instead of training again."""
    monkeypatch.setattr(mod, "_run", lambda spark, base_dir: run)
    return run.decisions.collect()


def _auc(rows):
    up = np.array([r.risk_score for r in rows if r.actual_disputed])
    down = np.array([r.risk_score for r in rows if not r.actual_disputed])
    return ((up[:, None] > down) + 0.5 * (up[:, None] == down)).mean()


def test_business_metrics(spark, sf_small, stored):
    got = mod.model_review_business_metrics(spark, sf_small).first()
    sent = [r for r in stored if r.decision == "escalate"]
    caught = sum(r.actual_disputed for r in sent)
    assert (got.rows, got.reviewed, got.disputes_caught) == (len(stored), len(sent), caught)
    assert got.precision == pytest.approx(caught / len(sent))
    assert got.roc_auc == pytest.approx(_auc(stored))


def test_confusion_and_classification(spark, sf_small, stored):
    pairs = [(r.actual_disputed, int(r.risk_score > 0.5)) for r in stored]
    tp, fp, fn, tn = (pairs.count(p) for p in [(1, 1), (0, 1), (1, 0), (0, 0)])
    assert tuple(mod.model_confusion_matrix(spark, sf_small).first()) == (tp, fp, fn, tn)
    report = {r.label: r for r in mod.model_classification_report(spark, sf_small).collect()}
    assert report["1"].recall == pytest.approx(tp / (tp + fn))
    assert report["0"].precision == pytest.approx(tn / (tn + fn))
    assert report["accuracy"].f1 == pytest.approx((tp + tn) / len(pairs))


def test_case_details(spark, sf_small, run, stored):
    first = min(r.transaction_id for r in stored)
    got = mod.model_case_details(spark, sf_small).collect()
    rows = [r for r in stored if r.transaction_id == first]
    assert len(got) == len(rows) * len(run.feature_names)
    assert {(r.risk_score, r.decision) for r in got} == {(r.risk_score, r.decision) for r in rows}
    assert all(float(r.value) is not None for r in got)
    assert mod.model_case_details(spark, sf_small, "no such case").count() == 0


def test_reports_read_the_stored_run(spark, sf_small, run, monkeypatch, tmp_path):
    def no_training(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(mod, "train_risk_model", no_training)
    assert mod.top_coefficients(spark, sf_small).count() == 10
    same = mod.saved_model_rescoring(spark, sf_small)
    assert same.where("rescored_rows <> stored_rows or max_abs_difference > 1e-12").count() == 0 < same.count()
    for name in ("payments", "shop_orders", "disputes"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(AssertionError, match="trained again"):
        mod.top_coefficients(spark, str(tmp_path))


def test_forest_interval(spark, sf_small):
    got = mod.forest_bootstrap_auc_interval(spark, sf_small, trees=10).first()
    assert 0 <= got.auc_lower <= got.auc_mean <= got.auc_upper <= 1
    assert got.replicates_used > 900
