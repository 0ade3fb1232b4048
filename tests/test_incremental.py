"""Results that must survive later batches and later runs, on rows made up for the tests."""

import os
import uuid

from pyspark.sql import functions as F

from riskloom.functions.columns import parse_event_time
from riskloom.operators.labels import order_payment_value
from riskloom.plans.common import work_path
from riskloom.plans.labelling import join_coverage, labelled_payments
from riskloom.sources.tables import read_raw_tables, read_table
from riskloom.streaming.jobs import event_stream, incremental_labeller


def test_a_waiting_dispute_is_filed_once(spark, sf_small):
    raw = read_raw_tables(spark, sf_small)
    payments = raw.payments.where("canonical_order_id is not null").dropDuplicates(["transaction_id"])
    ids = [r[0] for r in payments.select("transaction_id").orderBy("transaction_id").limit(3).collect()]
    dispute = raw.disputes.limit(1).withColumn("transaction_id", F.lit(ids[0]))
    store = work_path(spark, "tests", uuid.uuid4().hex)
    merge = incremental_labeller(spark, raw.orders.dropDuplicates(["order_id"]), store)
    batches = [(payments.limit(0), dispute), *((payments.where(F.col("transaction_id") == i), dispute.limit(0)) for i in ids)]
    for number, (paid, disputed) in enumerate(batches):
        merge(event_stream(paid, disputed), number)
    rows = spark.read.parquet(f"{store}/labelled").groupBy("transaction_id").agg(F.count("*"), F.sum("is_disputed"))
    assert {tuple(r) for r in rows.collect()} == {(ids[0], 1, 1), (ids[1], 1, 0), (ids[2], 1, 0)}


def test_a_batch_writes_one_file_for_each_month(spark, sf_small):
    raw = read_raw_tables(spark, sf_small)
    store = work_path(spark, "tests", uuid.uuid4().hex)
    merge = incremental_labeller(spark, raw.orders, store)
    merge(event_stream(raw.payments.repartition(8), raw.disputes.repartition(8)), 0)
    for table in ("payments", "disputes", "labelled"):
        stored = spark.read.parquet(f"{store}/{table}")
        assert len(stored.inputFiles()) == stored.select("month").distinct().count(), table


def test_a_second_folder_leaves_the_first_result_readable(spark, sf_small, sf_mid):
    first = labelled_payments(spark, sf_small)
    second = labelled_payments(spark, sf_mid)
    assert 0 < first.count() < second.count()


def test_small_amounts_are_summed_exactly(spark):
    orders = spark.createDataFrame([(1,)], "order_id bigint")
    paid = spark.range(1000).select(F.lit(1).cast("bigint").alias("canonical_order_id"), F.lit(0.004).alias("payment_value"))
    assert order_payment_value(orders, paid).first().order_value == 4.0


def test_time_text_with_a_line_end_is_not_a_time(spark):
    rows = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [False, True]


def test_csv_keeps_long_ids_and_quoted_lines(spark, tmp_path):
    folder = tmp_path / "disputes.csv"
    os.makedirs(folder)
    (folder / "a.csv").write_text('dispute_id,canonical_order_id,claim_text\nd1,9007199254740993,"two\nlines"\nd2,3.0,x\n')
    rows = read_table(spark, str(tmp_path), "disputes", fmt="csv").collect()
    assert [(r.canonical_order_id, r.claim_text) for r in rows] == [(9007199254740993, "two\nlines"), (3, "x")]


def test_join_coverage_reads_only_its_keys(spark, sf_small):
    plan = join_coverage(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    read = {c.split(":")[0] for part in plan.split("ReadSchema: struct<")[1:] for c in part.split(">")[0].split(",")}
    assert read <= {"transaction_id", "canonical_order_id", "order_id"}
