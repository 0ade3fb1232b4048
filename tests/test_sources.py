"""Reading the feeds: a CSV round trip gives the same typed rows as Parquet."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskloom.operators import decisions
from riskloom.sources.stages import read_audit_trail, write_audit_trail
from riskloom.sources.tables import DISPUTES, ORDERS, PAYMENTS, read_table
from tests.conftest import data_root


def test_csv_round_trip_matches_parquet(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="riskloom-csv-")
    for table in (PAYMENTS, ORDERS, DISPUTES):
        parquet = read_table(spark, base, table)
        (spark.read.parquet(f"{base}/{table}.parquet").write.option("header", True)
         .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{out}/{table}.csv"))
        csv = read_table(spark, out, table, fmt="csv")
        assert csv.columns == parquet.columns
        assert csv.dtypes == parquet.dtypes
        # CSV has no empty string distinct from NULL: empty fields read as missing.
        a = sorted((tuple(None if v == "" else v for v in r) for r in parquet.collect()), key=repr)
        b = sorted(map(tuple, csv.collect()), key=repr)
        assert a == b


def test_case_details_lists_other_columns(spark):
    # Made-up audit rows for the test.
    df = spark.createDataFrame(
        [("t1", "d1", 0.7, "escalate", 1, 3.0), ("t1", None, 0.2, "resolve", 0, None),
         ("t2", None, 0.1, "resolve", 0, 1.0)],
        "transaction_id string, dispute_id string, risk_score double, decision string, "
        "actual_disputed int, delivery_delay_days double")
    rows = decisions.case_details(df, "t1").collect()
    assert {r["column"] for r in rows} == {"dispute_id", "delivery_delay_days"}
    assert len(rows) == 4
    assert sorted(r["value"] for r in rows if r["column"] == "dispute_id" and r["value"]) == ["d1"]
    assert decisions.case_details(df, "missing").count() == 0
    assert df.where(F.col("transaction_id") == "t1").count() == 2


def test_strict_reading_rejects_unreadable_times(spark):
    import pytest
    out = tempfile.mkdtemp(prefix="riskloom-csv-")
    # Made-up order rows for the test; the second purchase time is unreadable.
    spark.createDataFrame([("1", "2024-01-02 03:04:05"), ("2", "not a time")],
                          "order_id string, order_purchase_timestamp string") \
        .write.option("header", True).csv(f"{out}/{ORDERS}.csv")
    lenient = read_table(spark, out, ORDERS, fmt="csv")
    assert sorted(r[1] is None for r in lenient.collect()) == [False, True]
    with pytest.raises(Exception):
        read_table(spark, out, ORDERS, fmt="csv", strict=True).collect()


def test_case_lookup_skips_most_files(spark, tmp_path):
    cases = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("transaction_id"),
                                       F.when(F.col("id") % 10 == 0, "escalate").otherwise("resolve").alias("decision"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_audit_trail(cases.repartition(5), str(tmp_path / "trail"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wanted = cases.first().transaction_id
    groups = [file.metadata.row_group(i).column(0).statistics for file in map(pq.ParquetFile, (tmp_path / "trail").rglob("*.parquet"))
              for i in range(file.metadata.num_row_groups)]
    assert len(groups) >= 16 and sum(group.min <= wanted <= group.max for group in groups) <= 2
    trail = read_audit_trail(spark, str(tmp_path / "trail"), cases.columns)
    assert trail.count() == 20_000 and decisions.inspect_case(trail, wanted, ["transaction_id", "decision"]).count() == 1


def test_wide_audit_columns_are_built_after_sorting(spark, tmp_path):
    cases = spark.range(100).selectExpr("CAST(id AS string) AS transaction_id", "'resolve' AS decision", "id * 2.0 AS amount")
    columns = ["transaction_id", F.create_map(F.lit("amount"), F.col("amount")).alias("features"), "decision"]
    write_audit_trail(cases, str(tmp_path / "trail"), columns=columns)
    trail = read_audit_trail(spark, str(tmp_path / "trail"), ["transaction_id", "features", "decision"]).collect()
    assert {row.transaction_id: row.features for row in trail} == {str(i): {"amount": i * 2.0} for i in range(100)}
