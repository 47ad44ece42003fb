"""Comparison helpers: DuckDB over the same Parquet tables, multiset equality of results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["listing_history", "listing_latest", "latest_deliveries", "listing_current"]


def duck_rows(folder: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return rel.fetchall(), cols


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return round(float(v), 6)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    got = multiset(df.collect())
    exp_rows, exp_cols = duck_rows(folder, sql)
    assert df.columns == exp_cols
    exp = multiset(exp_rows)
    if got != exp:
        extra, missing = got - exp, exp - got
        raise AssertionError(f"{sum(extra.values())} extra rows e.g. {list(extra)[:2]}; "
                             f"{sum(missing.values())} missing rows e.g. {list(missing)[:2]}")
