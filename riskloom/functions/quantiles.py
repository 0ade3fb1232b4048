"""Exact order statistics and interpolated quantiles at cluster scale.

``F.percentile`` is exact but merges every distinct value of a column into
one buffer in one task, which does not survive billions of distinct
scores. The selection here keeps the exact answer with a bounded driver
footprint. A *search* is an open or closed value range of one key that is
known to hold some wanted ranks. Each round:

1. searches holding few rows (or few distinct values) are finished by
   fetching their (value, multiplicity) pairs;
2. the others get one aggregate pass of approximate quantiles
   (``percentile_approx``) that bracket each wanted rank, and one pass that
   counts rows inside and between the brackets. Each wanted rank then lies
   in exactly one bracket or gap, which becomes a narrower search.

Every pass is a scan with a map-side partial aggregate; only a handful of
rows per wanted rank reach the driver. If a sketch brackets badly the rank
simply lands in a gap and the next round narrows further, so the answer
never depends on the sketch's error bound. Interpolated quantiles use
``lo + (h - floor(h)) * (hi - lo)`` at ``h = p * (n - 1)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A search with at most this many rows or distinct values is fetched.
FETCH_LIMIT = 20_000
# Rank accuracy of the bracketing sketch (rank error about n / accuracy).
SKETCH_ACCURACY = 10_000
# Half-width of a bracket as a share of the search's rows.
BRACKET = 4.0 / SKETCH_ACCURACY
MAX_ROUNDS = 12


@dataclass
class _Search:
    key: object
    low: object = None        # None = unbounded
    low_closed: bool = False
    high: object = None
    high_closed: bool = False
    offset: int = 0           # rows of the key below this range
    rows: int = 0             # rows of the key inside this range
    distinct: int | None = None
    ranks: list[int] = field(default_factory=list)

    def condition(self) -> Column:
        v = F.col("v")
        cond = F.col("k") == F.lit(self.key)
        if self.low is not None:
            cond = cond & ((v >= F.lit(self.low)) if self.low_closed else (v > F.lit(self.low)))
        if self.high is not None:
            cond = cond & ((v <= F.lit(self.high)) if self.high_closed else (v < F.lit(self.high)))
        return cond

    def small(self) -> bool:
        return self.rows <= FETCH_LIMIT or (self.distinct is not None
                                            and self.distinct <= FETCH_LIMIT // 2)


def _tag(searches: list[_Search]) -> Column:
    expr = None
    for i, s in enumerate(searches):
        expr = F.when(s.condition(), F.lit(i)) if expr is None else expr.when(s.condition(), F.lit(i))
    return expr


def _fetch(rows_for, searches: list[_Search], result: dict) -> None:
    """Find the ranks of ``searches`` among their fetched values.

    Searches over all values of their keys are told apart by the key alone. Comparing each
    value with every search would take time that grows with the square of the columns.
    """
    whole = [s for s in searches if s.low is None and s.high is None]
    parts = [s for s in searches if s.low is not None or s.high is not None]
    if whole:
        place = {s.key: i for i, s in enumerate(whole)}
        rows = rows_for(sorted(place)).where(F.col("k").isin(list(place)))
        found = rows.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")).collect()
        _pick(whole, [(place[r["k"]], r["v"], r["c"]) for r in found], result)
    if parts:
        rows = rows_for(sorted({s.key for s in parts}))
        found = (rows.withColumn("s", _tag(parts)).where(F.col("s").isNotNull())
                 .groupBy("s", "v").agg(F.count(F.lit(1)).alias("c")).collect())
        _pick(parts, [(r["s"], r["v"], r["c"]) for r in found], result)


def _pick(searches: list[_Search], rows: list[tuple], result: dict) -> None:
    """Add the values at the wanted ranks, given (search, value, multiplicity) rows."""
    per: dict[int, list] = {i: [] for i in range(len(searches))}
    for i, v, c in rows:
        per[i].append((v, c))
    for i, s in enumerate(searches):
        values = sorted(per[i], key=lambda t: t[0])
        for rank in s.ranks:
            target, seen = rank - s.offset, 0
            for v, c in values:
                if target < seen + c:
                    result[(s.key, rank)] = v
                    break
                seen += c
            else:
                raise RuntimeError("rank beyond the fetched values")


def _narrow(rows_for, searches: list[_Search]) -> list[_Search]:
    long_df = rows_for(sorted({s.key for s in searches}))
    tagged = long_df.withColumn("s", _tag(searches)).where(F.col("s").isNotNull())
    shares = {}
    for i, s in enumerate(searches):
        shares[i] = [((r - s.offset) / max(s.rows, 1)) for r in s.ranks]
    probs = sorted({min(1.0, max(0.0, x + d)) for xs in shares.values() for x in xs
                    for d in (-BRACKET, BRACKET)})
    sketch = {r["s"]: dict(zip(probs, r["q"])) for r in
              tagged.groupBy("s").agg(F.percentile_approx("v", probs, SKETCH_ACCURACY)
                                      .alias("q")).collect()}
    spans_by: dict[int, list[list]] = {}
    for i, xs in shares.items():
        spans = sorted([[sketch[i][min(1.0, max(0.0, x - BRACKET))],
                         sketch[i][min(1.0, max(0.0, x + BRACKET))]] for x in xs])
        merged: list[list] = []
        for lo, hi in spans:
            if merged and lo <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], hi)
            else:
                merged.append([lo, hi])
        spans_by[i] = merged

    # Region 2j+1 is bracket j, region 2j the gap below it, 2m the tail.
    region = None
    for i, spans in spans_by.items():
        expr = None
        for j, (lo, hi) in enumerate(spans):
            gap = F.col("v") < F.lit(lo)
            expr = F.when(gap, F.lit(2 * j)) if expr is None else expr.when(gap, F.lit(2 * j))
            expr = expr.when(F.col("v") <= F.lit(hi), F.lit(2 * j + 1))
        expr = expr.otherwise(F.lit(2 * len(spans)))
        region = (F.when(F.col("s") == F.lit(i), expr) if region is None
                  else region.when(F.col("s") == F.lit(i), expr))
    counts = {(r["s"], r["region"]): (r["c"], r["d"]) for r in
              tagged.withColumn("region", region).groupBy("s", "region")
              .agg(F.count(F.lit(1)).alias("c"), F.approx_count_distinct("v", 0.05).alias("d"))
              .collect()}

    out: dict[tuple, _Search] = {}
    for i, s in enumerate(searches):
        spans = spans_by[i]
        running = s.offset
        layout = []
        for rid in range(2 * len(spans) + 1):
            c, d = counts.get((i, rid), (0, 0))
            j = rid // 2
            if rid % 2 == 1:
                rng = (spans[j][0], True, spans[j][1], True)
            else:
                low = (spans[j - 1][1], False) if j > 0 else (s.low, s.low_closed)
                high = (spans[j][0], False) if j < len(spans) else (s.high, s.high_closed)
                rng = (low[0], low[1], high[0], high[1])
            layout.append((rid, rng, running, c, d))
            running += c
        for rank in s.ranks:
            for rid, rng, off, c, d in layout:
                if off <= rank < off + c:
                    break
            else:
                raise RuntimeError("rank outside the counted rows")
            slot = (i, rid)
            if slot not in out:
                out[slot] = _Search(key=s.key, low=rng[0], low_closed=rng[1], high=rng[2],
                                    high_closed=rng[3], offset=off, rows=c, distinct=d)
            out[slot].ranks.append(rank)
    return list(out.values())


def select_ranks(rows, wanted: dict, counts: dict, distinct: dict | None = None) -> dict:
    """Exact values at 0-based ranks of ``v`` per key ``k``.

    ``rows`` is a DataFrame(k, v) or a function that builds one holding only
    the given keys (so each round reads only the keys still searched).
    ``wanted`` maps key -> ranks; ``counts`` maps key -> number of values;
    ``distinct`` may map key -> estimated distinct values, letting keys with
    few distinct values be fetched at once. NULL values must already be
    removed. Returns {(key, rank): value}.
    """
    rows_for = rows if callable(rows) else (lambda keys: rows)
    result: dict = {}
    distinct = distinct or {}
    searches = [_Search(key=k, rows=counts[k], ranks=sorted(set(r)), distinct=distinct.get(k))
                for k, r in wanted.items() if r and counts.get(k, 0) > 0]
    for _ in range(MAX_ROUNDS):
        done = [s for s in searches if s.small()]
        if done:
            _fetch(rows_for, done, result)
        searches = [s for s in searches if not s.small()]
        if not searches:
            return result
        searches = _narrow(rows_for, searches)
    raise RuntimeError("exact rank selection did not converge")


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Lower rank, upper rank and fraction of the interpolated p-quantile of n values."""
    h = p * (n - 1)
    lo = math.floor(h)
    return lo, min(math.ceil(h), n - 1), h - lo


def interpolate(lo_v, hi_v, frac: float) -> float:
    if frac == 0 or lo_v == hi_v:
        return float(lo_v)
    return float(lo_v) + frac * (float(hi_v) - float(lo_v))


def long_values(df: DataFrame, columns: list[str], keys: list[int] | None = None,
                value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` to (k, v), k being the column position; NULL and NaN dropped.

    ``keys`` restricts the output to those positions, so a pass over many
    columns only generates rows for the columns it needs.
    """
    keep = range(len(columns)) if keys is None else keys
    structs = [F.struct(F.lit(i).alias("k"), F.col(columns[i]).cast(value_type).alias("v")) for i in keep]
    out = df.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())
    if value_type == "double":
        out = out.where(~F.isnan("v"))
    return out


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    persist: bool = True) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of several columns in few passes.

    Missing values (NULL, NaN) are ignored. Returns {column: [one value per
    prob]}, with None for a column that has no values. Only the projection
    of ``columns`` is kept between passes (never an unpivoted copy, which
    would multiply the rows by the number of columns).
    """
    names = [f"c{i}" for i in range(len(columns))]
    wide = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)])
    wide = wide.select(*[F.when(~F.isnan(n), F.col(n)).alias(n) for n in names])
    if persist:
        wide = wide.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = []
        for n in names:
            aggs += [F.count(n).alias(f"n_{n}"), F.approx_count_distinct(n, 0.05).alias(f"d_{n}")]
        stats = wide.agg(*aggs).collect()[0]
        by_pos = {i: stats[f"n_{n}"] for i, n in enumerate(names)}
        distinct = {i: stats[f"d_{n}"] for i, n in enumerate(names)}
        wanted = {}
        for i in range(len(columns)):
            n = by_pos.get(i, 0)
            if n:
                ranks: set[int] = set()
                for p in probs:
                    lo, hi, _ = interpolation_ranks(n, p)
                    ranks.update((lo, hi))
                wanted[i] = sorted(ranks)
        picked = select_ranks(lambda keys: long_values(wide, names, keys), wanted, by_pos, distinct)
        out: dict[str, list[float | None]] = {}
        for i, c in enumerate(columns):
            n = by_pos.get(i, 0)
            if not n:
                out[c] = [None] * len(probs)
                continue
            vals = []
            for p in probs:
                lo, hi, frac = interpolation_ranks(n, p)
                vals.append(interpolate(picked[(i, lo)], picked[(i, hi)], frac))
            out[c] = vals
        return out
    finally:
        if persist:
            wide.unpersist()


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    return exact_quantiles(df, [column], [p])[column][0]


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column (the median of 1, 2, 3, 10 is 2.5)."""
    return {c: v[0] for c, v in exact_quantiles(df, columns, [0.5]).items()}
