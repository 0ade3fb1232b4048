"""The stored feature table: its values, absent inputs and extra columns."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features, labels
from riskloom.plans.common import report_path
from riskloom.plans.feature_store import FEATURE_TABLE_SQL, build_feature_table, feature_table
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(feature_table(spark, base), FEATURE_TABLE_SQL, base)
    assert spark.read.parquet(report_path(spark, base, "feature_table", "shape")).first().rows > 0


def test_absent_and_extra_columns(spark, sf_small, tmp_path):
    for name in ("payments", "shop_orders", "disputes"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if name == "shop_orders":
            table = table.drop("delivery_delay_days", "order_channel").withColumn("weight", F.lit(2.5))
        if name == "disputes":
            table = table.withColumn("handler", F.lit("made up"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows, report = build_feature_table(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/labelled")
    assert {"weight", "handler"} <= set(rows.columns) and "is_delayed" not in rows.columns
    assert len(rows.first().dummies) == 6
    assert report.first().rows == rows.count()


def test_equal_amounts_have_all_buckets(spark):
    rows = spark.createDataFrame([("a", 5.0), ("b", 5.0), (None, 5.0)], "payment_type string, payment_value double")
    state = features.fit_feature_state(rows)
    assert [name for name in features.feature_table(rows, state).columns if name.startswith("amount_bucket")] == [
        "amount_bucket_low", "amount_bucket_medium", "amount_bucket_high", "amount_bucket_nan"]
    counts = features.vocabulary_counts(features.with_derived(rows, state), ["payment_type", "amount_bucket"]).collect()
    assert {row.dummy_column: row.rows for row in counts} == {
        "payment_type_a": 1, "payment_type_b": 1, "payment_type_nan": 1, "amount_bucket_low": 3, "amount_bucket_medium": 0,
        "amount_bucket_high": 0, "amount_bucket_nan": 0}


def test_fullest_snapshot_of_an_order_counts(spark):
    rows = [(1, 5, "shipped", None), (1, 5, "delivered", None), (1, None, "approved", None), (2, None, "created", "web"), (2, 3, None, None)]
    orders = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_status string, order_channel string")
    got = {row.order_id: row.order_status for row in labels.fullest_orders(orders).collect()}
    assert got == {1: "delivered", 2: "created"}
