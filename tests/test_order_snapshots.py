"""What the streaming scores read of the orders."""

from pyspark.sql import functions as F

from riskloom.sources.tables import read_raw_tables
from riskloom.streaming import jobs


def test_snapshots_are_found_once_and_are_the_fullest(spark, sf_small, tmp_path):
    orders = read_raw_tables(spark, sf_small).orders.limit(50)
    emptier = orders.withColumn("order_channel", F.lit(None).cast("string"))
    stored = jobs.store_order_snapshots(orders.unionByName(emptier), str(tmp_path / "orders"))
    expected = orders.select(stored.columns).where("order_channel is not null")
    assert stored.where("order_channel is not null").exceptAll(expected).count() == 0
    assert stored.count() == orders.select("order_id").distinct().count()
    assert "Aggregate" not in stored._jdf.queryExecution().optimizedPlan().toString()
