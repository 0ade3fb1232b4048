"""The split marks its rows, and the amount edges are found, in few passes."""

import numpy as np
import pytest

from riskloom.operators import features, split


def test_rows_without_copies_are_marked_in_one_pass(spark):
    rows = spark.range(200).selectExpr("cast(id as string) transaction_id", "cast(null as string) dispute_id", "cast(id % 4 = 0 as int) is_disputed")
    marked = split.stratified_split(rows)
    assert sorted(tuple(r) for r in split.split_counts(marked).collect()) == [(0, 150, 30, 120), (1, 50, 10, 40)]
    assert "Union" not in marked._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("present, missing", [([1.0, 2.0, 3.0, 10.0], 3), ([5.0, 1.0, 9.0], 0), ([7.0], 4), ([3.0, 1.0, 4.0, 1.0, 5.0], 1)])
def test_edges_are_those_of_the_filled_values(spark, present, missing):
    got = features.tertile_edges(spark.createDataFrame([(v,) for v in [*present, *[None] * missing]], "payment_value double"))
    filled = [*present, *[float(np.median(present))] * missing]
    assert got == pytest.approx((np.median(present), *np.quantile(filled, [1 / 3, 2 / 3])))
