"""The marts that follow each night's rows, against marts built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlens.plans import gold, silver
from memberlens.plans.marts import DEMAND, GROUP, LEAKAGE, MART_FEEDS, MartStore
from memberlens.sources.feeds import read_feeds

NIGHTS = ["2024-10-02", "2024-10-03"]


def _marts(raw):
    members = silver.clean_members(raw["members"])
    calls = silver.clean_calls(raw["call_center"], members, silver.clean_digital(raw["digital_interactions"], members))
    return gold.digital_call_leakage(calls), gold.repeat_calls_analysis(calls)


def _by_group(df):
    """Each group's values, rounded as far as the order of rows changes a mean."""
    grain = gold.LEAKAGE_GRAIN if "cost_rank" in df.columns else gold.DEMAND_GRAIN
    rows = df.toPandas().round(7).astype(object).where(lambda x: x.notna(), None)
    rest = sorted(c for c in rows.columns if c not in (*grain, "cost_rank"))
    return {tuple(r[c] for c in grain): tuple(r[c] for c in rest) for r in rows.to_dict("records")}


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    """Feeds of one summer, with rows added at night: late, corrected and moved ones."""
    day = F.col("ingestion_timestamp").cast("date")
    rows = {f: df.where(F.lit(f == "members") | (day >= "2024-08-20")).cache() for f, df in read_feeds(spark, f"{data_dir}/sf0.01", MART_FEEDS).items()}
    night = F.lit(f"{NIGHTS[0]} 01:00:00").cast("timestamp")
    calls = rows["call_center"].where(day < NIGHTS[0])
    some = F.abs(F.xxhash64("call_id")) % 40
    added = calls.where(some == 0).withColumn("call_topic", F.lit("Moved")).unionByName(calls.where(some == 1)).unionByName(
        calls.where(some == 2).withColumn("member_id", F.lit(None).cast("string"))).unionByName(
        calls.where(some == 3).withColumn("call_date", F.lit(None).cast("date")))
    rows["call_center"] = rows["call_center"].unionByName(added.withColumn("ingestion_timestamp", night))
    people = rows["members"].where((day < NIGHTS[0]) & (F.abs(F.xxhash64("member_id")) % 50 == 0))
    moved = people.withColumn("plan_type", F.lit("")).withColumn("ingestion_timestamp", night)
    rows["members"] = rows["members"].unionByName(moved)
    return rows


def test_marts_equal_a_full_rebuild(spark, feeds, scratch_dir):
    day = F.col("ingestion_timestamp").cast("date")
    store = MartStore(spark, scratch_dir)
    upto = {f: df.where(day < NIGHTS[0]) for f, df in feeds.items()}
    store.rebuild(upto)
    old = [_by_group(m) for m in _marts(upto)]
    assert [_by_group(store.leakage()), _by_group(store.demand())] == old
    for run, night in enumerate(NIGHTS, 1):
        batch = {f: df.where(day == night) for f, df in feeds.items()}
        changes = store.update(upto, batch, run)
        if run == 1:
            changes = store.update(upto, batch, run)  # the same night once more
        upto = {f: df.where(day <= night) for f, df in feeds.items()}
        leakage, demand = _marts(upto)
        new = [_by_group(leakage), _by_group(demand)]
        assert [_by_group(store.leakage()), _by_group(store.demand())] == new
        ranks = {tuple(r[c] for c in gold.LEAKAGE_GRAIN): r["cost_rank"] for r in leakage.collect()}
        assert {tuple(r[c] for c in gold.LEAKAGE_GRAIN): r["cost_rank"] for r in store.leakage().collect()} == ranks
        found = {tuple(row[c] for c in GROUP): row["change"] for row in changes.collect()}
        expected = {}
        for mart, before, after in zip((LEAKAGE, DEMAND), old, new, strict=True):
            for group in before.keys() | after.keys():
                if before.get(group) != after.get(group):
                    key = (mart, *group) if mart == LEAKAGE else (mart, *group, None)
                    expected[key] = "insert" if group not in before else "delete" if group not in after else "update"
        assert found == expected and (run > 1 or set(found.values()) == {"insert", "update", "delete"})
        old = new


def test_rows_sent_again_change_nothing(spark, feeds, scratch_dir):
    day = F.col("ingestion_timestamp").cast("date")
    stored = {f: df.where(day < "2024-09-10") for f, df in feeds.items()}
    store = MartStore(spark, scratch_dir)
    store.rebuild(stored)
    again = {f: silver.current_rows(df, f).withColumn("ingestion_timestamp", F.lit("2024-09-11").cast("timestamp")).where("member_id < 'M00000100'") for f, df in stored.items()}
    assert store.update(stored, again, 1).count() == 0
