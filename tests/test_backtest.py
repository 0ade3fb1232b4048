"""The backtest learns from the past only."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from riskloom.plans import backtest as bt
from riskloom.plans.claims import canonical_payments
from tests.compare import assert_same
from tests.conftest import data_root


def made_up_payments(spark, months, seed=3):
    """Payments invented for the test: vouchers are disputed far more often, a month after payment."""
    rng = random.Random(seed)
    rows = []
    for month in range(months):
        for i in range(150):
            paid = dt.datetime(2023 + month // 12, month % 12 + 1, rng.randint(1, 28), rng.randint(0, 23))
            kind = rng.choice(["voucher", "card", "card"])
            disputed = rng.random() < (0.6 if kind == "voucher" else 0.05)
            opened = paid + dt.timedelta(days=30) if disputed else None
            rows.append((f"t{month}_{i}", rng.choice([None, rng.uniform(1, 90)]), kind, rng.randint(1, 5), paid, opened, int(disputed), int(disputed)))
    return spark.createDataFrame(rows, "transaction_id string, payment_value double, payment_type string, payment_installments bigint, "
                                       "paid_at timestamp_ntz, first_dispute_opened timestamp_ntz, dispute_count bigint, is_disputed int")


def test_later_data_change_no_earlier_quarter(spark):
    payments = made_up_payments(spark, 12)
    border = F.lit("2023-10-01").cast("timestamp_ntz")
    before = bt.backtest(payments.where(F.col("paid_at") < border)).collect()
    after = bt.backtest(payments.withColumn("payment_type", F.when(F.col("paid_at") >= border, "new kind").otherwise(F.col("payment_type")))).collect()
    assert [row.quarter_start.month for row in after] == [4, 7, 10]
    for old, new in zip(before, after):
        assert old[:5] == new[:5] and new[5:] == pytest.approx(old[5:], abs=1e-6)
        assert old.roc_auc > 0.7 and old.recall > 0.2
    assert before[0].train_disputed < payments.where("is_disputed = 1 and paid_at < '2023-04-01'").count()


def test_one_class_and_no_payments(spark):
    payments = made_up_payments(spark, 6).withColumn("first_dispute_opened", F.lit(None).cast("timestamp_ntz"))
    row, = bt.backtest(payments).collect()
    assert (row.train_disputed, row.roc_auc, row.recall) == (0, None, None) and row.test_disputed > 0
    assert bt.backtest(payments.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = bt.out_of_time_backtest(spark, base)
    assert_same(rows.select("quarter_start", "train_rows", "train_disputed", "test_rows", "test_disputed"), bt.BACKTEST_COUNTS_SQL, base)
    assert canonical_payments(spark, base).count() >= max(row.train_rows + row.test_rows for row in rows.collect())
