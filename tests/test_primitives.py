"""The scale primitives against brute force on small rows built here, odd rows included."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

import riskloom.functions.quantiles as q
from riskloom.operators.history import prior_totals

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=300),
       st.lists(st.floats(0, 1), min_size=1, max_size=5))
def test_exact_quantiles_equal_numpy(spark, values, probs):
    old = q.FETCH_LIMIT
    q.FETCH_LIMIT = 7  # force the bracketing rounds even on a few rows
    try:
        df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
        got = q.exact_quantiles(df, ["x"], probs)["x"]
    finally:
        q.FETCH_LIMIT = old
    present = np.array([v for v in values if v is not None], float)
    if len(present) == 0:
        assert got == [None] * len(probs)
    else:
        assert np.allclose(got, np.quantile(present, probs), rtol=1e-12, atol=1e-9)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2, 3, 3, 3, 3]),  # entity 3 is hot
                          st.integers(0, 40), st.integers(-3, 3)), min_size=1, max_size=120))
def test_prior_totals_equal_plain_window(spark, rows):
    data = [(i, e, t, v) for i, (e, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, entity long, t long, v long")
    bucket = (F.col("t") / 10).cast("long")  # coarse buckets, monotone in t
    got = prior_totals(df, "entity", bucket, [F.asc("t"), F.asc("id")], sums={"s": F.col("v")},
                       last=("prev_t", F.col("t")))
    w = Window.partitionBy("entity").orderBy("t", "id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("id", F.when(F.col("entity").isNotNull(), F.row_number().over(w) - 1).alias("n"),
                         F.when(F.col("entity").isNotNull(),
                                F.coalesce(F.sum("v").over(before), F.lit(0))).alias("s"),
                         F.when(F.col("entity").isNotNull(), F.lag("t").over(w)).alias("prev_t"))
    a = sorted(tuple(r) for r in got.select("id", F.col("__prior_rows").alias("n"), "s", "prev_t").collect())
    b = sorted(tuple(r) for r in expected.collect())
    assert a == b


def _brute_auc(rows):
    pos = [(s, w) for s, y, w in rows if y == 1 and w > 0]
    neg = [(s, w) for s, y, w in rows if y == 0 and w > 0]
    if not pos or not neg:
        return None
    num = sum(wp * wn * (1.0 if sp > sn else 0.5 if sp == sn else 0.0) for sp, wp in pos for sn, wn in neg)
    return num / (sum(w for _, w in pos) * sum(w for _, w in neg))
