"""The skew-safe operators against plain single-window or brute-force answers on
random rows with a hot key, NULL keys, NULL times and equal times. The rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from memberlens.operators.intervals import count_around, count_near, interval_join, latest_match
from memberlens.operators.sequence import sequence_rows

BASE = dt.datetime(2024, 1, 1)


def _events(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.35 else rnd.choice(["A", "B", "C", None])
        ts = None if rnd.random() < 0.03 else BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20, 7))
        rows.append((key, f"e{i:04d}", ts, rnd.choice(["x", "y", None])))
    return spark.createDataFrame(rows, "k string, id string, ts timestamp, v string")


def test_sequence_rows_matches_single_window(spark):
    df = _events(spark)
    got = sequence_rows(df, ["k"], "ts", ["id"], seq_col="seq", prev=["ts", "v"], carry=["v"])
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.select(
        "id", F.row_number().over(w).alias("seq"), F.lag("ts").over(w).alias("prev_ts"),
        F.lag("v").over(w).alias("prev_v"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_v"),
    )
    cols = ["id", "seq", "prev_ts", "prev_v", "last_v"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def _pairs(spark, seed=11):
    rnd = random.Random(seed)
    later, earlier = [], []
    for i in range(300):
        later.append((rnd.choice(["HOT", "HOT", "A", None]), f"c{i}",
                      BASE + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 900))))
    for i in range(300):
        earlier.append((rnd.choice(["HOT", "A", "B", None]), f"f{i}",
                        BASE + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 900)), rnd.choice(["p", "q"])))
    later = spark.createDataFrame(later, "m string, cid string, cts timestamp")
    earlier = spark.createDataFrame(earlier, "m string, fid string, fts timestamp, kind string")
    return later, earlier


def test_interval_join_matches_brute_force(spark):
    later, earlier = _pairs(spark)
    window = 6 * 3600
    got = interval_join(later, earlier, "m", "cts", "fts", window, "left").select("cid", "fid").collect()
    cond = (later["m"] == earlier["m"]) & (earlier["fts"] < later["cts"]) & (
        later["cts"] <= earlier["fts"] + F.expr("INTERVAL 6 HOURS"))
    want = later.join(earlier, cond, "left").select("cid", "fid").collect()
    assert sorted(got, key=str) == sorted(want, key=str)
    narrow = interval_join(later, earlier, "m", "cts", "fts", window, "inner", slot_seconds=3600)
    assert narrow.count() == later.join(earlier, cond, "inner").count()


def test_latest_match_picks_latest_then_greatest_id(spark):
    later, earlier = _pairs(spark)
    got = {r.cid: r.match and r.match.kind for r in latest_match(
        later, earlier, "m", "cts", "fts", ["fid"], 6 * 3600).collect()}
    cond = (later["m"] == earlier["m"]) & (earlier["fts"] < later["cts"]) & (
        later["cts"] <= earlier["fts"] + F.expr("INTERVAL 6 HOURS"))
    w = Window.partitionBy("cid").orderBy(F.col("fts").desc(), F.col("fid").desc())
    want = later.join(earlier, cond, "left").withColumn("r", F.row_number().over(w)).where("r = 1")
    assert got == {r.cid: r.kind for r in want.collect()}


def test_count_near_matches_pairs(spark):
    later, earlier = _pairs(spark)
    rows, others = later.collect(), earlier.collect()
    for after in (False, True):
        got = {r.cid: (r.n, r.odd) for r in count_near(later, earlier, "m", "cts", "fts", 6 * 3600, {
            "n": F.lit(True), "odd": F.col("kind") == "p"}, after).collect()}
        for r in rows:
            sign = -1 if after else 1
            near = [o for o in others if r.m is not None and o.m == r.m and r.cts is not None and o.fts is not None
                    and 0 < sign * (r.cts - o.fts).total_seconds() <= 6 * 3600]
            assert got[r.cid] == (len(near), sum(o.kind == "p" for o in near))


def test_counts_around_match_pairs_in_one_shuffle(spark):
    later, earlier = _pairs(spark)
    events = later.select("m", F.col("cts").alias("t"), "cid").unionByName(earlier.select("m", F.col("fts").alias("t"), "kind"), allowMissingColumns=True)
    hour, is_later = 3600, F.col("cid").isNotNull()
    counted = count_around(events.where("m IS NOT NULL"), "m", "t", is_later, {
        "before": (~is_later, 48 * hour, 0), "after": (~is_later, 0, 6 * hour), "around": (F.col("kind") == "p", hour, 3 * hour), "own": (is_later, 6 * hour, 0)})
    rows = events.where("m IS NOT NULL").collect()

    def near(row, back, ahead, counts):
        away = [(o.t - row.t).total_seconds() for o in rows if o.m == row.m and counts(o) and o.t is not None and row.t is not None]
        return sum(-back * hour <= s < 0 or 0 < s <= ahead * hour for s in away)

    want = sorted((r.cid, near(r, 48, 0, lambda o: o.cid is None), near(r, 0, 6, lambda o: o.cid is None), near(r, 1, 3, lambda o: o.kind == "p"),
                   near(r, 6, 0, lambda o: o.cid is not None)) for r in rows if r.cid is not None)
    assert sorted((r.cid, r.before, r.after, r.around, r.own) for r in counted.collect()) == want
    assert counted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_banded_rank_matches_single_sort(spark):
    from memberlens.operators.ranking import banded_rank
    rows = [(i, float(i % 17) * (1 if i % 3 else -1) * 10 ** (i % 4) if i % 23 else None, f"g{i % 5}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v double, g string")
    got = {r.id: r.rk for r in banded_rank(df, "v", ["g", "id"], "rk").collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("g").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = {r.id: r.rk for r in df.withColumn("rk", F.row_number().over(w)).collect()}
    assert got == want


def test_sequence_adds_attributes_without_a_second_shuffle(spark):
    # Made-up events; M2 has no attributes, one event no member and one no time.
    events = spark.createDataFrame([("M1", 2, "b"), ("M1", None, "a"), ("M1", 900, "c"), ("M2", 1, "d"), (None, 1, "e")], "k string, day int, id string").select(
        "k", "id", F.timestamp_seconds(F.col("day") * 86_400).alias("at"))
    attributes = spark.createDataFrame([("M1", "HMO"), (None, "PPO")], "k string, plan string")
    out = sequence_rows(events, ["k"], "at", ["id"], prev=["id"], attributes=attributes)
    assert sorted(map(tuple, out.select("id", "k", "plan", "seq", "prev_id").collect())) == [
        ("a", "M1", "HMO", 1, None), ("b", "M1", "HMO", 2, "a"), ("c", "M1", "HMO", 3, "b")]
    alone = sequence_rows(events, ["k"], "at", ["id"], prev=["id"])
    assert sorted((r.id, r.seq) for r in alone.collect()) == [("a", 1), ("b", 2), ("c", 3), ("d", 1), ("e", 1)]
    # Keys that the join had to change would need the rows dealt out anew.
    assert "isnull" not in alone._jdf.queryExecution().optimizedPlan().toString()
