"""The profile of imported columns."""

from riskloom.plans.csv_import import filled_columns


def test_filled_columns_count_values_in_narrow_rows(spark):
    rows = spark.createDataFrame([(1, 0.0, "a"), (2, -0.0, None), (2, None, "A"), (2, float("nan"), "a")], "i int, x double, s string")
    got = filled_columns(rows, "t")
    assert sorted(map(tuple, got.collect())) == [("t", "i", 4, 4, 2), ("t", "s", 4, 3, 2), ("t", "x", 4, 3, 2)]
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, filled_columns(rows.limit(0), "t").collect())) == [("t", c, 0, 0, 0) for c in "isx"]
