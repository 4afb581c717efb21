"""Sketches, sessions, path mining, keyed history and the propensity model, checked
against exact or brute-force answers on the sf0.01 tables, or on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from memberlens import queries
from memberlens.queries import Layers


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return Layers(spark, sf001)


def test_daily_unique_members_within_bounds(spark, sf001, layers):
    got = queries.approx_daily_unique_members(spark, sf001)
    exact = layers.digital.groupBy("interaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("member_id").alias("exact"))
    rows = got.join(exact, got["interaction_date"].eqNullSafe(exact["interaction_date"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.interactions == r.n
        if r.exact < 100:
            assert r.approx_members == r.exact
        else:
            assert abs(r.approx_members - r.exact) <= 0.05 * r.exact


def test_handle_time_quantiles_within_rank_error(spark, sf001, layers):
    got = {r.call_topic: r for r in queries.approx_handle_time_quantiles(spark, sf001).collect()}
    pdf = layers.calls_latest.where("handle_time_minutes IS NOT NULL").select(
        "call_topic", "handle_time_minutes").toPandas()
    for topic, grp in pdf.groupby("call_topic", dropna=False):
        key = None if (isinstance(topic, float) and math.isnan(topic)) else topic
        values = sorted(grp["handle_time_minutes"])
        n = len(values)
        row = got[key]
        assert row.calls == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo_rank = values.index(v) + 1
            hi_rank = n - values[::-1].index(v)
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert hi_rank >= lo and lo_rank <= hi


def test_heavy_members_bounds(spark, sf001, layers):
    got = {r.member_id: r.approx_count for r in queries.approx_heavy_members(spark, sf001).collect()}
    rows = layers.digital.where("member_id IS NOT NULL")
    n = rows.count()
    exact = {r.member_id: r["count"] for r in rows.groupBy("member_id").count().collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - exact[m]) <= 0.001 * n


def test_sessions_match_pandas(spark, sf001, layers):
    got = queries.digital_sessions(spark, sf001).toPandas()
    pdf = layers.digital.where("member_id IS NOT NULL AND interaction_timestamp IS NOT NULL").select(
        "member_id", "interaction_id", "interaction_timestamp", "is_failure").toPandas()
    pdf = pdf.sort_values(["member_id", "interaction_timestamp", "interaction_id"], na_position="first")
    gap = pdf.groupby("member_id")["interaction_timestamp"].diff()
    pdf["sid"] = (gap.isna() | (gap > pd.Timedelta(minutes=30))).cumsum()
    want = pdf.groupby("sid").agg(member_id=("member_id", "first"), interactions=("interaction_id", "size"),
                                  failures=("is_failure", lambda s: int(s.fillna(False).sum())),
                                  ended=("is_failure", lambda s: bool(s.fillna(False).iloc[-1])))
    assert len(got) == len(want)
    assert sorted(zip(got.member_id, got.interactions, got.failures, got.ended_in_failure)) == sorted(
        zip(want.member_id, want.interactions, want.failures, want.ended))


def test_paths_match_brute_force(spark, sf001, layers):
    got = {r.path: (r.length, r.support, r.occurrences)
           for r in queries.journey_path_mining(spark, sf001).collect()}
    tl = layers.timeline.select("member_id", "event_sequence", "event_type", "event_subtype").toPandas()
    tl["token"] = tl.event_type + ":" + tl.event_subtype.fillna("")
    tl = tl.sort_values(["member_id", "event_sequence"])
    occ, sup = {}, {}
    for member, grp in tl.groupby("member_id"):
        tokens = list(grp.token)
        for n in (2, 3, 4):
            for i in range(len(tokens) - n + 1):
                p = " > ".join(tokens[i:i + n])
                occ[p] = occ.get(p, 0) + 1
                sup.setdefault(p, set()).add(member)
    members = tl.member_id.nunique()
    want = {p: (len(p.split(" > ")), len(s), occ[p]) for p, s in sup.items() if len(s) >= 0.01 * members}
    assert got == want


def test_propensity_auc(spark, sf001, layers):
    scored = queries.call_propensity_model(spark, sf001)
    calls = layers.raw["call_center"]
    from memberlens.plans.models import call_propensity_features
    from memberlens.plans.silver import current_rows
    labels = call_propensity_features(layers.digital, layers.members, current_rows(calls, "call_center")).select(
        "interaction_id", "label")
    joined = scored.join(labels, "interaction_id")
    assert joined.count() == scored.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="call_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.72


def test_churn_scores_rank_held_out_departures(spark, data_dir):
    # Departures are rare, so this needs the largest tables; the scored month is not trained on.
    from memberlens.plans.models import churn_scores
    panel, drivers = queries.churn_panel(spark, f"{data_dir}/sf0.1", "2023-10-01", "2024-09-01")
    scored = churn_scores(panel, drivers, "2024-09-01").withColumn("label", F.col("left").cast("double")).persist()
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_risk").evaluate(scored) >= 0.6
    left = {r.risk_tier: r.rate for r in scored.groupBy("risk_tier").agg(F.avg("label").alias("rate")).collect()}
    assert left["High"] > 2 * left["Low"]


def test_paths_across_blocks(spark):
    from memberlens.plans.journeys import journey_paths
    # Made-up timelines: M1 fills several blocks, M2 and M3 one, M4 has a single event.
    steps = {"M1": "ababcabab", "M2": "abc", "M3": "cab", "M4": "a"}
    rows = [(m, i, s, None) for m, events in steps.items() for i, s in enumerate(events, 1)]
    timeline = spark.createDataFrame(rows, "member_id string, event_sequence int, event_type string, event_subtype string")
    runs = [(m, events[i:i + n]) for m, events in steps.items() for n in (2, 3, 4) for i in range(len(events) - n + 1)]
    expected = {(" > ".join(f"{s}:" for s in run), len(run), len({m for m, r in runs if r == run}), sum(r == run for _, r in runs)) for _, run in runs}
    for share in (0.0, 0.5):
        got = journey_paths(timeline, share, block=4).collect()
        assert {tuple(r) for r in got} == {e for e in expected if e[2] >= share * 4} and len(got) == len({r.path for r in got})
