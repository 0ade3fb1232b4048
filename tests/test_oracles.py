"""Each job against its DuckDB statement on the sf0.01 tables and the odd tables."""

import os

import pytest

from riskloom.plans import diagnostics as diag
from riskloom.plans import history as hist
from riskloom.plans import labelling as lab
from riskloom.plans import timing as tim
from tests.compare import assert_same
from tests.conftest import data_root

CASES = {
    "labelled_payments": (lab.labelled_table, lab.LABELLED_PAYMENTS_SQL),
    "dispute_labels": (lab.dispute_labels, lab.DISPUTE_LABELS_SQL),
    "payments_with_orders": (lab.payments_with_orders, lab.PAYMENTS_WITH_ORDERS_SQL),
    "join_coverage": (lab.join_coverage, lab.JOIN_COVERAGE_SQL),
    "table_shapes": (lab.table_shapes, lab.TABLE_SHAPES_SQL),
    "order_payment_value": (lab.order_payment_value, lab.ORDER_PAYMENT_VALUE_SQL),
    "disputes_with_order_times": (lab.disputes_with_order_times, lab.DISPUTES_WITH_ORDER_TIMES_SQL),
    "disputed_order_flags": (lab.disputed_order_flags, lab.DISPUTED_ORDER_FLAGS_SQL),
    "disputed_payment_flags": (lab.disputed_payment_flags, lab.DISPUTED_PAYMENT_FLAGS_SQL),
    "disputed_orders": (lab.disputed_orders, lab.DISPUTED_ORDERS_SQL),
    "disputed_order_ids": (lab.disputed_order_ids, lab.DISPUTED_ORDER_IDS_SQL),
    "class_balance": (diag.class_balance, diag.CLASS_BALANCE_SQL),
    "duplicate_key_counts": (diag.duplicate_key_counts, diag.DUPLICATE_KEY_COUNTS_SQL),
    "repeat_disputed_payments": (diag.repeat_disputed_payments, diag.REPEAT_DISPUTED_PAYMENTS_SQL),
    "purchase_date_range": (diag.purchase_date_range, diag.PURCHASE_DATE_RANGE_SQL),
    "orders_per_year": (diag.orders_per_year, diag.ORDERS_PER_YEAR_SQL),
    "dispute_rate_by_segment": (diag.dispute_rate_by_segment, diag.DISPUTE_RATE_BY_SEGMENT_SQL),
    "merchant_dispute_rates": (diag.merchant_dispute_rates, diag.MERCHANT_DISPUTE_RATES_SQL),
    "merchant_rate_spread": (diag.merchant_rate_spread, diag.MERCHANT_RATE_SPREAD_SQL),
    "top_merchants_by_dispute_rate": (diag.top_merchants_by_dispute_rate,
                                      diag.TOP_MERCHANTS_BY_DISPUTE_RATE_SQL),
    "dispute_opened_parsing": (tim.dispute_opened_parsing, tim.DISPUTE_OPENED_PARSING_SQL),
    "dispute_timing_report": (tim.dispute_timing_report, tim.DISPUTE_TIMING_REPORT_SQL),
    "disputes_before_purchase": (tim.disputes_before_purchase, tim.DISPUTES_BEFORE_PURCHASE_SQL),
    "dispute_gap_summary": (tim.dispute_gap_summary, tim.DISPUTE_GAP_SUMMARY_SQL),
    "purchase_calendar_parts": (tim.purchase_calendar_parts, tim.PURCHASE_CALENDAR_PARTS_SQL),
    "customer_history": (hist.customer_history, hist.CUSTOMER_HISTORY_SQL),
    "merchant_history": (hist.merchant_history, hist.MERCHANT_HISTORY_SQL),
    "point_in_time_merchant_history": (hist.point_in_time_merchant_history,
                                       hist.POINT_IN_TIME_MERCHANT_HISTORY_SQL),
    "merchant_cold_start": (hist.merchant_cold_start, hist.MERCHANT_COLD_START_SQL),
    "history_feature_summary": (hist.history_feature_summary, hist.HISTORY_FEATURE_SUMMARY_SQL),
    "history_enriched_payments": (hist.history_enriched_payments, hist.HISTORY_ENRICHED_PAYMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    fn, sql = CASES[name]
    base = os.path.join(data_root(), folder)
    assert_same(fn(spark, base), sql, base)


@pytest.mark.parametrize("name", ["customer_history", "merchant_history", "point_in_time_merchant_history"])
def test_history_with_hot_entities_matches_sql(spark, monkeypatch, name):
    # A tiny threshold marks most entities hot, so their rows go through day cells.
    monkeypatch.setattr(hist.history, "CELL_ROWS", 20)
    fn, sql = CASES[name]
    base = os.path.join(data_root(), "sf0.01")
    assert_same(fn(spark, base), sql, base)
