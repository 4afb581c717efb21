"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ["members", "claims", "call_center", "digital_interactions", "surveys", "pharmacy", "enrollment",
         "disenrollment"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def _pair_up(a: Counter, b: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only by float noise (values rounded to six
    decimals can fall on either side of a boundary)."""
    left, right = list((a - b).elements()), list((b - a).elements())
    unmatched = []
    for row in left:
        hit = next((i for i, other in enumerate(right)
                    if len(other) == len(row) and all(_close(x, y) for x, y in zip(row, other))), None)
        if hit is None:
            unmatched.append(row)
        else:
            right.pop(hit)
    return Counter(unmatched), Counter(right)


def assert_same(spark_df, root: str, sql: str) -> int:
    cols, expected = duck(root, sql)
    assert spark_df.columns == cols, f"columns differ:\n spark {spark_df.columns}\n duck  {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = _pair_up(normalize(got), normalize(expected))
    if a or b:
        only_spark = list(a.elements())[:5]
        only_duck = list(b.elements())[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(expected)} duckdb rows\n only spark: {only_spark}\n only duck: {only_duck}"
        )
    return len(got)
