"""Dispute reports and canonical payments against their DuckDB statements."""

import os

import pytest

from riskloom.plans import claims
from riskloom.plans.common import report_path
from tests.compare import assert_same
from tests.conftest import data_root

CASES = {
    "dispute_rate_by_reason": (claims.dispute_rate_by_reason, claims.DISPUTE_RATE_BY_REASON_SQL),
    "claim_text_profile": (claims.claim_text_profile, claims.CLAIM_TEXT_PROFILE_SQL),
    "dispute_vintage_curve": (claims.dispute_vintage_curve, claims.DISPUTE_VINTAGE_CURVE_SQL),
    "canonical_payments": (claims.canonical_payments, claims.CANONICAL_PAYMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    fn, sql = CASES[name]
    base = os.path.join(data_root(), folder)
    assert_same(fn(spark, base), sql, base)


def test_canonical_payments_report_repeats(spark, sf_small):
    rows = claims.canonical_payments(spark, sf_small).count()
    report = {r.table_name: r for r in spark.read.parquet(
        report_path(spark, sf_small, "canonical_payments", "repeated_rows")).collect()}
    assert report["payments"].rows - report["payments"].repeated_rows == rows
    assert report["shop_orders"].repeated_rows > 0


def test_claim_kinds(spark):
    # Claims made up for the test.
    texts = [(None, "missing"), ("", "blank"), ("  \n", "blank"), ("not elअ", "hi"), ("NO, POR favor", "es"),
             ("quella", "en"), ("élan", "en"), ("123", "other")]
    got = spark.createDataFrame(texts, "t string, want string").select("want", claims.claim_kind("t").alias("got"))
    assert all(r.want == r.got for r in got.collect())
