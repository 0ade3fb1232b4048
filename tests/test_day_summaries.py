import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import day_summaries as ds
from riskloom.plans.amounts import rolling_amount_quartiles
from tests.conftest import data_root


def assert_near(values, share, found, error=0.01):
    values, last = sorted(values), len(values) - 1
    assert values[max(math.floor((share - error) * last), 0)] <= found <= values[min(math.ceil((share + error) * last), last)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_quartiles(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = spark.read.parquet(f"{base}/payments.parquet").select(F.col("paid_at").cast("date").alias("day"), "payment_value").collect()
    got = {row.day: row for row in rolling_amount_quartiles(spark, base).collect()}
    first, last = min(row.day for row in rows), max(row.day for row in rows)
    assert sorted(got) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for day in sorted(got)[::23]:
        values = [row.payment_value for row in rows if day - dt.timedelta(29) <= row.day <= day
                  and row.payment_value is not None and not math.isnan(row.payment_value)]
        assert got[day].payments == len(values)
        for share, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            if values:
                assert_near(values, share, got[day][name])
            else:
                assert got[day][name] is None


def test_landings_change_their_days_only(spark, tmp_path):
    rng = random.Random(5)
    noon = dt.datetime(2024, 3, 1, 12)
    rows = [(noon + dt.timedelta(days=rng.choice([0, 0, 1, 5])), rng.lognormvariate(3, 1)) for _ in range(60_000)]
    rows += [(noon + dt.timedelta(days=9), None), (noon + dt.timedelta(days=9), float("nan")), (None, 1.0)]
    late = [(noon + dt.timedelta(days=1), rng.uniform(500, 900)) for _ in range(20_000)]
    frame = lambda part: spark.createDataFrame(part, "at timestamp_ntz, amount double")
    path = str(tmp_path / "days")
    ds.store_day_summaries(frame(rows), "at", "amount", path)
    before = {row.day: (row.n, bytes(row.sketch)) for row in ds.read_day_summaries(spark, path).collect()}
    for _ in range(2):  # the second time as after a crash
        ds.add_to_day_summaries(frame(late), "at", "amount", path, 1)
    after = {row.day: (row.n, bytes(row.sketch)) for row in ds.read_day_summaries(spark, path).collect()}
    touched = dt.date(2024, 3, 2)
    assert {day: value for day, value in after.items() if day != touched} == {day: value for day, value in before.items() if day != touched}
    assert after[touched][0] == before[touched][0] + 20_000 and before[dt.date(2024, 3, 10)][0] == 0
    shares = [0.01, 0.25, 0.5, 0.75, 0.99]
    whole = ds.range_quantiles(ds.read_day_summaries(spark, path).where("day < '2024-03-04'"), shares).first()
    values = [amount for at, amount in rows + late if at and at.day < 4]
    assert whole.n == len(values)
    for share, found in zip(shares, whole.quantiles):
        assert_near(values, share, found, 0.005)


def test_no_rows(spark, tmp_path):
    ds.store_day_summaries(spark.createDataFrame([], "at timestamp_ntz, amount double"), "at", "amount", str(tmp_path / "days"))
    none = ds.summarise_days(spark.createDataFrame([], "at timestamp_ntz, amount double"), "at", "amount")
    assert ds.rolling_quantiles(none, [0.5]).collect() == []
    assert tuple(ds.range_quantiles(none, [0.5]).first()) == (0, None)
