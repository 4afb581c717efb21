"""Boundary cases of the silver, gold and report rules on small hand-built rows.

All ids, members and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberlens.plans import gold, reports, silver
from memberlens.schemas import bronze_schema

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
LOAD = dt.datetime(2024, 3, 2, 1, 0, 0)


def bronze(spark, feed, rows):
    """Rows given as dicts of feed columns; missing columns are NULL, lineage filled in."""
    schema = bronze_schema(feed)
    full = []
    for r in rows:
        r = {"ingestion_timestamp": LOAD, "source_file": f"{feed}.csv", **r}
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def members(spark, ids=("M1", "M2")):
    return silver.clean_members(bronze(spark, "members", [
        {"member_id": m, "plan_type": "PPO", "segment": "New", "tenure_months": 3, "age": 70} for m in ids
    ]))


def digital(spark, rows, mem):
    return silver.clean_digital(bronze(spark, "digital_interactions", rows), mem)


def calls_raw(spark, rows):
    base = {"call_topic": "Billing Question", "handle_time_minutes": 10.0, "sentiment": "neutral",
            "is_repeat_call": False, "resolved": True, "transferred": False}
    return bronze(spark, "call_center", [{**base, **r} for r in rows])


def test_leakage_window_bounds(spark):
    mem = members(spark)
    dig = digital(spark, [{"interaction_id": "D1", "member_id": "M1", "interaction_timestamp": T0,
                           "interaction_type": "bill_pay", "outcome": "failure"}], mem)
    offsets = {"C0": 0, "C1": 1, "C2": 86400, "C3": 86401}
    raw = calls_raw(spark, [{"call_id": c, "member_id": "M1", "call_timestamp": T0 + dt.timedelta(seconds=s)}
                            for c, s in offsets.items()])
    for match in ("all", "latest"):
        got = {r.call_id: r.is_digital_leakage for r in silver.clean_calls(raw, mem, dig, match).collect()}
        assert got == {"C0": False, "C1": True, "C2": True, "C3": False}


def test_two_failures_then_one_call(spark):
    mem = members(spark)
    dig = digital(spark, [
        {"interaction_id": "D1", "member_id": "M1", "interaction_timestamp": T0, "interaction_type": "login",
         "outcome": "failure"},
        {"interaction_id": "D2", "member_id": "M1", "interaction_timestamp": T0 + dt.timedelta(hours=1),
         "interaction_type": "bill_pay", "outcome": "abandoned"},
    ], mem)
    raw = calls_raw(spark, [{"call_id": "C1", "member_id": "M1", "call_timestamp": T0 + dt.timedelta(hours=2)}])
    every = silver.clean_calls(raw, mem, dig, "all").collect()
    assert len(every) == 2 and all(r.estimated_call_cost == 20.0 for r in every)
    latest = silver.clean_calls(raw, mem, dig, "latest").collect()
    assert [(r.is_digital_leakage, r.failed_interaction_type) for r in latest] == [(True, "bill_pay")]


def test_unlinked_calls(spark):
    mem = members(spark)
    dig = digital(spark, [
        {"interaction_id": "D1", "member_id": "M1", "interaction_timestamp": T0, "outcome": "success"},
        {"interaction_id": "D2", "member_id": "M2", "interaction_timestamp": T0, "outcome": "failure"},
        {"interaction_id": "D3", "member_id": None, "interaction_timestamp": T0, "outcome": "failure"},
    ], mem)
    raw = calls_raw(spark, [
        {"call_id": "C1", "member_id": "M1", "call_timestamp": T0 + dt.timedelta(hours=1)},
        {"call_id": "C2", "member_id": None, "call_timestamp": T0 + dt.timedelta(hours=1)},
    ])
    rows = silver.clean_calls(raw, mem, dig).collect()
    assert len(rows) == 2 and not any(r.is_digital_leakage for r in rows)


def test_current_row_rule(spark):
    later = LOAD + dt.timedelta(days=1)
    raw = bronze(spark, "members", [
        {"member_id": "M1", "zip_code": "00001"},
        {"member_id": "M1", "zip_code": "00002", "ingestion_timestamp": later},
        {"member_id": None, "zip_code": "1"},
        {"member_id": None, "zip_code": "2"},
    ])
    rows = {(r.member_id, r.zip_code) for r in silver.clean_members(raw).collect()}
    assert rows == {("M1", "00002"), (None, "2")}


def test_current_row_is_idempotent(spark):
    raw = bronze(spark, "members", [{"member_id": "M1", "age": a} for a in (70, 71, None)])
    once = silver.current_rows(raw, "members")
    assert once.collect() == silver.current_rows(once, "members").collect()
    assert once.first().age == 71


def test_tenure_and_premium_buckets(spark):
    got = [r.tenure_bucket for r in silver.clean_members(bronze(spark, "members", [
        {"member_id": f"M{t}", "tenure_months": t} for t in (5, 6, 35, 36, None)])).orderBy("member_id").collect()]
    assert sorted(got) == sorted(["0-6 months", "6-12 months", "2-3 years", "3+ years", "3+ years"])
    mem = members(spark)
    prem = silver.clean_enrollment(bronze(spark, "enrollment", [
        {"enrollment_id": f"E{i}", "premium_amount": p} for i, p in enumerate((0.0, -1.0, 100.0, 200.0))]), mem)
    assert [r.premium_category for r in prem.orderBy("enrollment_id").collect()] == [
        "Zero Premium", "Low (<$100)", "Medium ($100-$200)", "High (>$200)"]


def test_approval_flags_and_member_check(spark):
    mem = members(spark)
    claims = silver.clean_claims(bronze(spark, "claims", [
        {"claim_id": f"C{i}", "member_id": "M9" if i == 0 else "M1", "approval_time_days": d}
        for i, d in enumerate((2, 3, 14, 15, None))]), mem).orderBy("claim_id").collect()
    assert [(r.is_fast_approval, r.is_delayed_approval) for r in claims] == [
        (True, False), (False, False), (False, False), (False, True), (False, False)]
    assert [r.member_exists for r in claims] == [False, True, True, True, True]


def test_outcome_cleaning(spark):
    dig = digital(spark, [{"interaction_id": "D1", "outcome": " Abandoned "},
                          {"interaction_id": "D2", "outcome": None}], members(spark))
    assert [r.is_failure for r in dig.orderBy("interaction_id").collect()] == [True, None]


def test_twenty_minute_call(spark):
    raw = calls_raw(spark, [{"call_id": "C1", "member_id": "M1", "call_timestamp": T0,
                             "handle_time_minutes": 20.0}])
    r = silver.clean_calls(raw, members(spark), digital(spark, [], members(spark))).first()
    assert (r.handle_time_category, r.is_high_cost_call, r.estimated_call_cost) == ("Very Long (>20 min)", False, 27.5)


def test_survey_three_valued(spark):
    rows = silver.clean_surveys(bronze(spark, "surveys", [
        {"survey_id": "S1", "csat_score": 5, "effort_score": 1},
        {"survey_id": "S2", "csat_score": 1, "effort_score": 1}]), members(spark)).orderBy("survey_id").collect()
    assert [(r.nps_category, r.is_positive_experience) for r in rows] == [("Detractor", None), ("Detractor", False)]


def _silver_calls(spark, rows):
    mem = members(spark)
    dig = digital(spark, [{"interaction_id": "D1", "member_id": "M1", "interaction_timestamp": T0 - dt.timedelta(hours=1),
                           "interaction_type": "bill_pay", "outcome": "failure"}], mem)
    return silver.clean_calls(calls_raw(spark, rows), mem, dig)


def test_resolution_with_null_resolved(spark):
    calls = _silver_calls(spark, [{"call_id": "C1", "member_id": "M1", "call_timestamp": T0, "resolved": None,
                                   "call_date": T0.date()}])
    assert gold.digital_call_leakage(calls).first().resolution_rate == 0.0
    assert gold.repeat_calls_analysis(calls).first().resolution_rate == 100.0


def test_lever_at_exactly_thirty_percent(spark):
    rows = [{"call_id": f"C{i}", "member_id": "M1" if i < 3 else "M2", "call_date": T0.date(),
             "call_timestamp": T0 + dt.timedelta(minutes=i), "is_repeat_call": i >= 7} for i in range(10)]
    board = gold.top_opportunities(_silver_calls(spark, rows)).first()
    assert board.avoidable_calls == 3 and board.primary_lever == "Communications"


def test_topic_trend_windows(spark):
    end = dt.date(2024, 6, 15)
    rows = [{"call_id": f"A{i}", "member_id": "M2", "call_topic": "Flat", "call_date": end - dt.timedelta(days=i),
             "call_timestamp": T0} for i in range(15)]
    rows += [{"call_id": "B1", "member_id": "M2", "call_topic": "Older", "call_date": end - dt.timedelta(days=10),
              "call_timestamp": T0},
             {"call_id": "B2", "member_id": "M2", "call_topic": "Recent", "call_date": end, "call_timestamp": T0}]
    got = {r.call_topic: r.trend_7d for r in gold.topic_trend(_silver_calls(spark, rows)).collect()}
    assert got["Flat"] == pytest.approx(100 / 7) and got["Older"] is None and got["Recent"] == 0.0


def test_moving_average_spans_rows(spark):
    rows = []
    for i in range(8):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=3 * i)
        rows += [{"call_id": f"C{i}_{j}", "member_id": "M2", "call_date": day, "call_timestamp": T0}
                 for j in range(i + 1)]
    calls = _silver_calls(spark, rows)
    kpis = gold.executive_kpis(calls, digital(spark, [], members(spark))).orderBy("call_date").collect()
    assert kpis[0].avg_calls_7day == 1.0 and kpis[-1].avg_calls_7day == 5.0
    assert kpis[0].total_digital_interactions is None


def test_timeline_order_and_orphans(spark):
    mem = members(spark)
    dig = digital(spark, [], mem)
    calls = silver.clean_calls(calls_raw(spark, [
        {"call_id": "C1", "member_id": "M1", "call_timestamp": dt.datetime(2024, 3, 5, 9, 30)},
        {"call_id": "C2", "member_id": "M9", "call_timestamp": dt.datetime(2024, 3, 5, 9, 30)}]), mem, dig)
    claims = silver.clean_claims(bronze(spark, "claims", [
        {"claim_id": "K1", "member_id": "M1", "claim_date": dt.date(2024, 3, 5), "status": "Denied",
         "claim_amount": 8.0}]), mem)
    empty = lambda feed, fn: fn(bronze(spark, feed, []), mem)
    tl = gold.member_journey_timeline(mem, dig, calls, empty("surveys", silver.clean_surveys), claims,
                                      empty("pharmacy", silver.clean_pharmacy)).orderBy("event_sequence").collect()
    assert [(r.event_type, r.event_sequence) for r in tl] == [("claim", 1), ("call", 2)]
    assert tl[1].time_since_last_event_hours == 9.5
    assert tl[0].event_details == "Amount: $8.0" and tl[0].is_negative_event


def test_abandonment_threshold_and_bound(spark):
    rows = []
    for journey, n in (("nine", 9), ("ten", 10)):
        for i in range(n):
            a = dt.datetime(2024, 3, 1, 8, 0) + dt.timedelta(days=i)
            rows.append((f"M{journey}", "digital", a, journey, "abandoned"))
            rows.append((f"M{journey}", "call", a + dt.timedelta(hours=2), "Billing", "neutral"))
    tl = spark.createDataFrame(rows, "member_id string, event_type string, event_timestamp timestamp, "
                                     "event_subtype string, event_outcome string")
    tl = tl.withColumn("event_date", F.to_date("event_timestamp"))
    got = reports.abandonment_to_call(tl, as_of="2024-03-20").collect()
    assert [(r.abandoned_journey, r.occurrence_count, r.avg_time_to_call_minutes) for r in got] == [("ten", 10, 120.0)]


def test_tenure_gap_needs_both_cohorts(spark):
    demand = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "3+ years", 10.0, 20.0, 100.0, 10)],
        "call_date date, tenure_bucket string, repeat_call_rate double, negative_sentiment_pct double, "
        "total_cost double, total_calls bigint")
    assert reports.tenure_gap(demand, as_of="2024-03-10").count() == 0


def test_health_grades(spark):
    kpis = spark.createDataFrame(
        [(dt.date(2024, 1, d), r, 0.0, s) for d, r, s in ((1, 20.0, 69.9), (2, 25.0, 70.0), (3, 25.1, 80.0))],
        "call_date date, repeat_call_pct double, negative_emotion_pct double, digital_success_rate double")
    got = [(r.repeat_status, r.digital_status) for r in reports.health_status(kpis).orderBy("call_date").collect()]
    assert got == [("GOOD", "ALERT"), ("WATCH", "WATCH"), ("ALERT", "GOOD")]


def test_round_and_money(spark):
    from memberlens.functions.columns import money, round1
    df = spark.createDataFrame([(0.25,), (-0.25,), (1.45,), (-0.04,), (12345.5,), (None,)], "x double")
    got = df.select(round1("x").alias("r"), money("x").alias("m")).collect()
    assert [r.r for r in got] == [0.3, -0.3, 1.5, 0.0, 12345.5, None]
    assert got[4].m == "$12,346" and got[5].m is None


def test_optional_null_label_and_equal_windows(spark):
    from memberlens.functions import rules as R
    from memberlens.functions.columns import bucketize
    df = spark.createDataFrame([(5,), (None,)], "t int")
    got = [r.b for r in df.select(bucketize("t", R.TENURE_RULES, R.TENURE_DEFAULT, null_label="Unknown")
                                  .alias("b")).collect()]
    assert got == ["0-6 months", "Unknown"]
    end = dt.date(2024, 6, 15)
    rows = [{"call_id": f"A{i}", "member_id": "M2", "call_topic": "Flat", "call_date": end - dt.timedelta(days=i),
             "call_timestamp": T0} for i in range(15)]
    calls = _silver_calls(spark, rows)
    assert gold.topic_trend(calls, equal_windows=True).first().trend_7d == 0.0


def test_weighted_segment_rates(spark):
    demand = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "New", "PPO", "0-6 months", 1, 1, 0, 100.0, 0.0, 10.0),
         (dt.date(2024, 3, 2), "New", "PPO", "0-6 months", 9, 0, 0, 0.0, 0.0, 90.0)],
        "call_date date, segment string, plan_type string, tenure_bucket string, total_calls bigint, "
        "negative_calls bigint, repeat_calls bigint, negative_sentiment_pct double, repeat_call_rate double, "
        "total_cost double")
    plain = reports.segment_actions(demand, as_of="2024-03-10").first()
    assert plain.avg_negative_pct == 50.0
    assert reports.segment_actions(demand, as_of="2024-03-10", weighted=True).count() == 0
