"""The choice of fixes against a plain greedy one, and a planted effect of failures."""

from __future__ import annotations

import random
from itertools import count

import duckdb
import pytest
from pyspark.sql import functions as F

from memberlens import queries
from memberlens.operators.coverage import greedy_cover, option_sets
from memberlens.plans.causes import calls_caused_by_failures
from memberlens.plans.insights_sql import AVOIDED_BY_FIX
from tests.compare import FEEDS


def plain_greedy(covers: dict, order) -> list[tuple]:
    """(option, all it covers, what it adds) step by step."""
    left, found = {o: set(rows) for o, rows in covers.items()}, []
    while any(left.values()):
        best = min(left, key=lambda o: (-len(left[o]), order(o)))
        new = set(left[best])
        found.append((best, len(covers[best]), new))
        left = {o: rows - new for o, rows in left.items()}
    return found


@pytest.mark.parametrize("at_once", [200, 3])
def test_cover_equals_plain_greedy(spark, at_once):
    pick = random.Random(at_once)
    names = "abcdefghijkl"
    rows = [(i, sorted({pick.choice(names[: pick.randint(1, 12)]) for _ in range(pick.randint(0, 5))})) for i in range(150)]
    sets = option_sets(spark.createDataFrame(rows, "row long, options array<string>"), "options", {"n": F.count(F.lit(1))})
    covers = {name: {i for i, options in rows if name in options} for name in names}
    assert greedy_cover(sets, "options", "n", str, at_once) == [option for option, _, _ in plain_greedy(covers, str)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fixes_never_count_a_call_twice(spark, data_dir, folder):
    root, con = f"{data_dir}/{folder}", duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    covers: dict = {}
    unhappy = set()
    for call, negative, *fix in con.sql(AVOIDED_BY_FIX.replace("__PROCESSED_AT__", "now()")).fetchall():
        covers.setdefault(tuple(fix), set()).add(call)
        if negative:
            unhappy.add(call)
    steps = plain_greedy(covers, lambda fix: [(part is not None, part or "") for part in fix])
    expected = [(i, *fix, alone, len(new), len(new & unhappy), 12.5 * len(new)) for i, (fix, alone, new) in zip(count(1), steps)]
    assert [tuple(r) for r in queries.next_best_fixes(spark, root).orderBy("priority").collect()] == expected
    assert len(expected) > 5


def test_a_planted_effect_is_recovered(spark):
    """Made-up members of whom a fifth phone after any attempt, and two fifths more after a failed one."""
    pick, attempts, calls = random.Random(8), [], []
    for i in range(6_000):
        failed = pick.random() < 0.4
        attempts.append((f"M{i}", "bill_pay", "failure" if failed else "success", failed, "2024-01-05 10:00:00"))
        if pick.random() < (0.6 if failed else 0.2):
            calls.append((f"M{i}", "2024-01-05 12:00:00"))
    at = F.col("at").cast("timestamp")
    digital = spark.createDataFrame(attempts, "member_id string, interaction_type string, outcome string, is_failure boolean, at string").withColumn("interaction_timestamp", at)
    made = spark.createDataFrame(calls, "member_id string, at string").select("member_id", at.alias("call_timestamp"))
    members = digital.select("member_id", F.lit("1-2 years").alias("tenure_bucket"))
    row = calls_caused_by_failures(digital, made, members).first()
    assert row.low_pct < 40 < row.high_pct and row.high_pct - row.low_pct < 6 and row.excess_pct * row.failures / 100 == pytest.approx(row.caused_calls)
