"""Join helpers that stay balanced when a join key is often NULL.

A left join sends every row with a NULL key to the same shuffle partition,
although none of them can match. At cluster scale a feed with a fraction of
a percent of NULL keys turns that partition into a straggler. The helper
below replaces a NULL left key by a spread-out salt for partitioning and
keeps an explicit "key is not null" condition, so salted rows never match
and come out with NULL right columns, exactly as in a plain left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           salt: Column | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key``, NULL keys spread.

    ``salt`` is a long-valued expression over left columns used in place of
    a NULL key; it defaults to a hash of the first left column that is not the
    key, so the scan reads no column for it but an id. The result keeps
    every left column followed by every right column; the names must not
    clash (apart from the keys, which are both kept).
    """
    clash = (set(left.columns) & set(right.columns))
    if clash:
        raise ValueError(f"column names on both sides: {sorted(clash)}")
    if salt is None:
        salt = F.xxhash64(F.col(next((c for c in left.columns if c != left_key), left_key)))
    spread = "__join_key"
    key_type = dict(left.dtypes)[left_key]
    if key_type == "string":
        salted = F.coalesce(F.col(left_key), F.concat(F.lit("\u0000"), salt.cast("string")))
    else:
        salted = F.coalesce(F.col(left_key), salt.cast(key_type))
    lk = left.withColumn(spread, salted)
    cond = (lk[spread] == right[right_key]) & lk[left_key].isNotNull()
    return lk.join(right, cond, "left").drop(spread)


def existence_flag(df: DataFrame, key: str, keys: DataFrame, keys_col: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 when ``df[key]`` occurs in ``keys[keys_col]``, else 0.

    The key set is deduplicated first (a partial aggregate whose shuffle the
    join then reuses), so a key named many times never multiplies rows.
    """
    distinct_keys = (keys.select(F.col(keys_col).alias("__flag_key"))
                     .where(F.col("__flag_key").isNotNull()).distinct()
                     .withColumn("__flag_hit", F.lit(1)))
    joined = left_join_spread_nulls(df, distinct_keys, key, "__flag_key")
    return (joined.withColumn(flag, F.coalesce(F.col("__flag_hit"), F.lit(0)).cast("int"))
            .drop("__flag_key", "__flag_hit"))
