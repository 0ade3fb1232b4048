"""Physical plans stay on the JVM, prune columns at the scan and never window globally."""

import os

import pytest

from riskloom.operators import history, labels
from riskloom.plans import diagnostics, labelling, timing
from riskloom.plans.common import load
from tests.conftest import data_root

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, base):
    raw = load(spark, base)
    return {
        "labelled": labelling.labelled_table(spark, base),
        "segments": diagnostics.dispute_rate_by_segment(spark, base),
        "timing": timing.dispute_timing_report(spark, base),
        "customer_history": history.customer_history(raw.orders, raw.payments),
        "merchant_history": history.merchant_history(raw.orders, raw.disputes),
        "point_in_time": history.point_in_time_merchant_history(raw.orders, raw.disputes),
        "flags": labels.flag_disputed_payments(raw.payments, raw.disputes),
    }


@pytest.mark.parametrize("name", ["labelled", "segments", "timing", "customer_history",
                                  "merchant_history", "point_in_time", "flags"])
def test_no_python_in_plans(spark, name):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(_jobs(spark, base)[name])
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(diagnostics.repeat_disputed_payments(spark, base))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("claim_text" not in s and "dispute_amount" not in s for s in scans), scans
    assert any("PushedFilters: [IsNotNull(transaction_id)]" in s for s in scans), scans


def test_history_windows_are_partitioned(spark):
    base = os.path.join(data_root(), "sf0.001")
    raw = load(spark, base)
    for df in (history.customer_history(raw.orders, raw.payments),
               history.merchant_history(raw.orders, raw.disputes)):
        plan = _plan(df)
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows
        # Every window names a partitioning: the entity, or the entity and its month bucket.
        assert all("__pt_bucket" in w or "_id" in w for w in windows), windows
