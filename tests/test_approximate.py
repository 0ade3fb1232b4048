"""Approximate reports stay within their stated error bounds."""

import os

import numpy as np

from riskloom.plans import diagnostics as diag
from riskloom.plans import history as hist
from tests.compare import duck
from tests.conftest import data_root


def _exact_quantile(values, q):
    return float(np.quantile(np.asarray(values, dtype=float), q)) if len(values) else None


def test_history_quartiles_within_one_percent_rank(spark):
    base = os.path.join(data_root(), "sf0.01")
    approx = {r["feature"]: r for r in hist.approximate_history_quartiles(spark, base).collect()}
    _, cust = duck(hist.CUSTOMER_HISTORY_SQL, base)
    _, merch = duck(hist.MERCHANT_HISTORY_SQL, base)
    cols = hist.history.CUSTOMER_FEATURES
    tables = [(cols, cust), (hist.history.MERCHANT_FEATURES, merch)]
    assert len(approx) == 11
    for names, rows in tables:
        for i, name in enumerate(names, start=1):
            vals = [r[i] for r in rows if r[i] is not None]
            row = approx[name]
            assert row["count"] == len(vals)
            for q, got in zip([0.25, 0.5, 0.75], [row["p25"], row["p50"], row["p75"]]):
                lo = _exact_quantile(vals, max(0.0, q - 0.01))
                hi = _exact_quantile(vals, min(1.0, q + 0.01))
                assert lo - 1e-9 <= got <= hi + 1e-9, (name, q, lo, got, hi)


def test_approximate_class_balance_within_two_percent(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = diag.approximate_class_balance(spark, base).collect()[0]
    exact = diag.class_balance(spark, base).collect()[0]
    assert got["payment_rows"] == exact["payment_rows"]
    assert abs(got["disputed_ids"] - exact["disputed_ids"]) <= 0.02 * exact["disputed_ids"]


def test_approximate_amount_tertiles_within_bounds(spark):
    from riskloom.plans import modelling
    from riskloom.plans.labelling import CLEAN_PAYMENTS_SQL

    base = os.path.join(data_root(), "sf0.01")
    _, rows = duck(f"SELECT payment_value FROM ({CLEAN_PAYMENTS_SQL})", base)
    present = [r[0] for r in rows if r[0] is not None]
    med = float(np.median(present))
    filled = np.array([med if r[0] is None else r[0] for r in rows], float)
    got = modelling.approximate_amount_tertiles(spark, base).collect()[0]
    assert np.quantile(filled, 0.323) <= got["edge_low"] <= np.quantile(filled, 0.343)
    assert np.quantile(filled, 0.657) <= got["edge_high"] <= np.quantile(filled, 0.677)
    assert got["edge_low"] <= got["edge_high"]
