"""What the plans of common steps read and shuffle. The rows are made up for the tests."""

from __future__ import annotations

from memberlens.operators.intervals import interval_join
from memberlens.plans.causes import attempt_histories
from memberlens.plans.gold import MEMBER_COLUMNS, member_journey_timeline
from memberlens.plans.marts import member_sums
from memberlens.plans.silver import clean_claims, member_exists
from memberlens.schemas import bronze_schema


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_unread_member_check_joins_nothing(spark, capsys):
    rows = spark.range(4).selectExpr("id", "IF(id < 3, CAST(id AS string), NULL) AS member_id")
    checked = member_exists(rows, rows.where("id <> 1"))
    assert {r["id"]: r["member_exists"] for r in checked.collect()} == {0: True, 1: False, 2: True, 3: False}
    assert "Join" not in _plan(checked.select("id"), capsys)


def test_merged_rows_are_not_sorted_out_again(spark, capsys):
    # Made-up claims of a known member, one who joined since, and one nobody knows.
    rows = spark.createDataFrame([("C1", "M1"), ("C2", "M2"), ("C3", "M3"), (None, None)], "claim_id string, member_id string")
    empty = spark.createDataFrame([], bronze_schema("claims"))
    merged = empty.unionByName(rows, allowMissingColumns=True).selectExpr("*", "CASE claim_id WHEN 'C1' THEN true WHEN 'C2' THEN false END AS member_exists")
    members = spark.createDataFrame([("M1",), ("M2",)], "member_id string")
    cleaned = clean_claims(merged, members)
    assert {r["claim_id"]: r["member_exists"] for r in cleaned.collect()} == {"C1": True, "C2": True, "C3": False, None: False}
    assert "Window" not in _plan(cleaned, capsys)


def test_attempts_and_calls_are_dealt_out_once(spark, capsys):
    digital = spark.range(3).selectExpr("'m' AS member_id", "'pay' AS interaction_type", "'failure' AS outcome", "true AS is_failure",
                                        "timestamp_seconds(id * 7200) AS interaction_timestamp")
    calls = spark.range(2).selectExpr("'m' AS member_id", "timestamp_seconds(3600) AS call_timestamp")
    seen = attempt_histories(digital, calls, spark.sql("SELECT 'm' AS member_id, 'new' AS tenure_bucket"))
    assert sorted(r[3:] for r in seen.collect()) == [(False, 0, True), (True, 2, False), (True, 2, False)]
    assert _plan(seen.select("*"), capsys).count("Union") == 1


def test_both_marts_share_one_pass_over_the_calls(spark, capsys):
    calls = spark.range(3).selectExpr(
        "DATE '2024-01-05' AS call_date", "'bill' AS call_topic", "'HMO' AS plan_type", "'a' AS segment", "'new' AS tenure_bucket", "'m' AS member_id",
        "IF(id = 0, 'pay', NULL) AS failed_interaction_type", "id = 0 AS is_digital_leakage", "1.5D AS handle_time_minutes", "12.5D AS estimated_call_cost",
        "'negative' AS sentiment_clean", "true AS is_repeat_call", "true AS transferred", "true AS resolved")
    sums = member_sums(calls)
    assert sorted((r["mart"], r["failed_interaction_type"], r["calls"]) for r in sums.collect()) == [
        ("digital_call_leakage", "pay", 1), ("repeat_calls_analysis", None, 3)]
    assert _plan(sums.select("*"), capsys).count("Range (") == 1


def test_interval_join_reads_only_what_is_asked(spark, capsys):
    calls = spark.range(4).selectExpr("id", "IF(id < 3, CAST(id AS string), NULL) AS k", "timestamp_seconds(id) AS t", "concat('remark', id) AS remark")
    fails = spark.range(4).selectExpr("CAST(id AS string) AS k", "timestamp_seconds(id - 1) AS f")
    pairs = interval_join(calls, fails, "k", "t", "f", 60, how="left")
    assert pairs.where("f IS NOT NULL").count() == 3
    assert "remark" not in _plan(pairs.select("id", "f"), capsys)


def test_timeline_shuffles_each_event_once(spark, capsys):
    feeds = {
        "digital": "'m' AS member_id, timestamp_seconds(id) AS interaction_timestamp, 'pay' AS interaction_type, 'ok' AS outcome, "
                   "false AS is_failure, concat('i', id) AS interaction_id",
        "calls": "'m' AS member_id, timestamp_seconds(id) AS call_timestamp, 'bill' AS call_topic, 'negative' AS sentiment_clean, "
                 "1.5D AS handle_time_minutes, concat('c', id) AS call_id",
        "surveys": "'m' AS member_id, date_from_unix_date(CAST(id AS int)) AS survey_date, 'nps' AS survey_type, 'Promoter' AS nps_category, "
                   "9 AS nps_score, concat('s', id) AS survey_id",
        "claims": "'m' AS member_id, date_from_unix_date(CAST(id AS int)) AS claim_date, 'lab' AS claim_type, 'Paid' AS status, "
                  "2.5D AS claim_amount, concat('l', id) AS claim_id",
        "pharmacy": "'m' AS member_id, date_from_unix_date(CAST(id AS int)) AS fill_date, 'drug' AS drug_name, false AS denied_flag, "
                    "3.5D AS copay_amount, concat('r', id) AS rx_id",
    }
    members = spark.range(1).selectExpr("'m' AS member_id", *[f"'{c}' AS {c}" for c in MEMBER_COLUMNS])
    timeline = member_journey_timeline(members, *[spark.sql(f"SELECT {columns} FROM range(2)") for columns in feeds.values()])
    assert sorted(r["event_sequence"] for r in timeline.collect()) == list(range(1, 11))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan names shared shuffles only after its run
    try:
        assert _plan(timeline.select("*"), capsys).count("Union") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
