"""Comparing a Spark result with the same query in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["payments", "shop_orders", "disputes"]


def duck(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(got_rows, cols, exp_rows, got_cols, rel: float = 1e-9) -> None:
    assert got_cols == cols, (got_cols, cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    g, e = normalise(got_rows, 6), normalise(exp_rows, 6)
    g_full = sorted((tuple(_norm(x, 17) for x in r) for r in got_rows),
                    key=lambda r: repr(tuple(_norm(x, 6) for x in r)))
    e_full = sorted((tuple(_norm(x, 17) for x in r) for r in exp_rows),
                    key=lambda r: repr(tuple(_norm(x, 6) for x in r)))
    assert len(g) == len(e)
    for a, b in zip(g_full, e_full):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> None:
    got_rows = spark_df.collect()
    cols, exp_rows = duck(sql, base_dir)
    assert_same_rows(got_rows, cols, exp_rows, spark_df.columns, rel)
