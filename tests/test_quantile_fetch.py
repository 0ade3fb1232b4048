"""Quantiles of many columns."""

from riskloom.functions import quantiles


def test_whole_columns_are_told_apart_by_their_key(spark, monkeypatch):
    def compared(searches):
        raise AssertionError(f"each value is compared with {len(searches)} searches")

    monkeypatch.setattr(quantiles, "_tag", compared)
    wide = spark.range(5).selectExpr(*[f"cast(id * {i} as double) c{i}" for i in range(30)])
    assert quantiles.exact_medians(wide, wide.columns) == {f"c{i}": 2.0 * i for i in range(30)}
