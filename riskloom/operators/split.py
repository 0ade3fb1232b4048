"""Seeded, exact and partition-independent train/test splits.

``randomSplit`` and ``sampleBy`` give neither exact sizes nor the same
membership when the input is partitioned differently. The stratified split
here is a pure function of the data:

- the test set has T = ceil(share · n) rows; class c gets
  floor(T · n_c / n), and the remaining rows go to the classes with the
  largest remainders;
- within a class the rows with the smallest ``md5(seed:key)`` are taken,
  where the key is the payment id and dispute id of a labelled row. The
  cut-off hash is an exact order statistic (``functions.quantiles``), so
  nothing is sorted globally; rows that share the cut-off hash (copies of
  one labelled row) are resolved by a small window over those rows only.

The order-grouped split keeps all rows of an order on one side: groups are
taken in hash order, per stratum (groups with or without a dispute), until
the stratum's test share is reached. The running row count uses the same
two-level running total as the history features.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import select_ranks
from riskloom.operators.history import prior_totals

TEST_SHARE = 0.2
SEED = 42


def row_key(seed: int = SEED) -> Column:
    """md5 hex of 'seed:transaction_id:dispute_id' for a labelled row."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("transaction_id"), F.lit(":"),
                          F.coalesce(F.col("dispute_id"), F.lit(""))))


def class_quotas(counts: dict[int, int], share: float = TEST_SHARE) -> dict[int, int]:
    """Test rows per class: proportional floors, remainder by largest fraction."""
    n = sum(counts.values())
    total = math.ceil(share * n)
    quotas = {c: (total * k) // n for c, k in counts.items()}
    rest = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    for c in order[:rest]:
        quotas[c] += 1
    return quotas


def _by_class(label: str, values: dict) -> Column:
    """The value of each row's class."""
    expr = None
    for c, v in values.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def stratified_split(df: DataFrame, label: str = "is_disputed", share: float = TEST_SHARE,
                     seed: int = SEED, flag: str = "is_test") -> DataFrame:
    """Mark every row with ``flag`` = 1 (test) or 0 (train)."""
    hashed = df.withColumn("__h", row_key(seed)).withColumn(
        "__hv", F.conv(F.substring("__h", 1, 15), 16, 10).cast("long"))
    # The search reads the hashes several times: keep them, and nothing else, for it.
    hashes = hashed.select(F.col(label).alias("k"), F.col("__hv").alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[0]: r[1] for r in hashes.groupBy("k").count().collect()}
        quotas = class_quotas(counts, share)
        wanted = {c: [q - 1] for c, q in quotas.items() if q > 0}
        cut = {c: v for (c, _), v in select_ranks(hashes, wanted, counts).items()}
        if not cut:
            return df.withColumn(flag, F.lit(0))
        at_cut = _by_class("k", cut)
        found = {r[0]: (r[1], r[2]) for r in hashes.groupBy("k").agg(
            F.count_if(F.col("v") < at_cut), F.count_if(F.col("v") == at_cut)).collect()}
    finally:
        hashes.unpersist()
    need = {c: quotas[c] - found[c][0] for c in cut}
    hashed = hashed.withColumn("__cut", _by_class(label, cut))
    if all(need[c] == found[c][1] for c in cut):  # all rows at the cut-off hash belong to the test set
        return hashed.withColumn(flag, F.when(F.col("__hv") <= F.col("__cut"), 1).otherwise(0)).drop("__h", "__hv", "__cut")

    need_col = _by_class(label, need)
    clear = hashed.where(F.col("__cut").isNull() | (F.col("__hv") != F.col("__cut"))).withColumn(
        flag, F.when(F.col("__hv") < F.col("__cut"), F.lit(1)).otherwise(F.lit(0)))
    # Rows at the cut-off hash: few copies; pick the first `need` in a fixed order.
    tied = hashed.where(F.col("__hv") == F.col("__cut"))
    order = [F.asc("__h")] + [F.asc_nulls_first(c) for c in df.columns]
    w = Window.partitionBy(label, "__hv").orderBy(*order)
    tied = tied.withColumn(flag, F.when(F.row_number().over(w) <= need_col, F.lit(1)).otherwise(F.lit(0)))
    return clear.unionByName(tied).drop("__h", "__hv", "__cut")


def split_counts(split: DataFrame, label: str = "is_disputed", flag: str = "is_test") -> DataFrame:
    return (split.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum(flag).cast("long").alias("test_rows"))
            .withColumn("train_rows", F.col("rows") - F.col("test_rows")))


def balanced_weights(split: DataFrame, label: str = "is_disputed", flag: str = "is_test"
                     ) -> dict[int, float]:
    """Row weight per class, n_train / (2 · n_train_class), from training rows."""
    counts = {r[0]: r[1] for r in split.where(F.col(flag) == 0).groupBy(label).count().collect()}
    n = sum(counts.values())
    return {c: n / (len(counts) * k) for c, k in counts.items()}


def weight_column(weights: dict[int, float], label: str = "is_disputed") -> Column:
    return _by_class(label, weights)


def order_group_key() -> Column:
    """'o:' + order id, or 't:' + payment id for a payment without an order id."""
    return F.when(F.col("canonical_order_id").isNotNull(),
                  F.concat(F.lit("o:"), F.col("canonical_order_id").cast("string"))
                  ).otherwise(F.concat(F.lit("t:"), F.col("transaction_id")))


def order_grouped_split(labelled: DataFrame, share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """One row per order group: rows, disputed rows and ``is_test``."""
    groups = (labelled.groupBy(order_group_key().alias("group_key"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_disputed").cast("long").alias("disputed_rows"))
              .withColumn("__stratum", (F.col("disputed_rows") > 0).cast("int"))
              .withColumn("__h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("group_key")))))
    totals = {r[0]: r[1] for r in groups.groupBy("__stratum").agg(F.sum("rows")).collect()}
    ranked = prior_totals(groups, "__stratum", F.substring("__h", 1, 3), [F.asc("__h"), F.asc("group_key")],
                          sums={"__rows_before": F.col("rows")})
    target = None
    for s, n in totals.items():
        cond = F.col("__stratum") == F.lit(s)
        target = F.when(cond, F.lit(share * n)) if target is None else target.when(cond, F.lit(share * n))
    return ranked.select("group_key", "rows", "disputed_rows",
                         F.when(F.col("__rows_before") < target, F.lit(1)).otherwise(F.lit(0))
                         .alias("is_test"))
