"""What failed online tasks really cause, and which fixes save most."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.columns import count_if, midnight
from memberlens.operators.coverage import greedy_cover, option_sets
from memberlens.operators.intervals import count_around, interval_join
from memberlens.plans.silver import attach_members, detect_repeat_calls
from memberlens.settings import DEFAULT, Settings

HOUR, DAY = 3_600, 86_400


def attempt_histories(digital: DataFrame, calls: DataFrame, members: DataFrame, hours: int = 24, days: int = 30) -> DataFrame:
    """Each known member's online attempts: whether a call followed within ``hours``, whether a failure came in the
    ``hours`` before, and how many calls (0, 1, or 2 for more) in the ``days`` before.

    Attempts and calls are dealt out together once, and all three looks are taken there."""
    attempts = attach_members(digital, members, ["tenure_bucket"], "inner").dropna(subset=["interaction_type", "interaction_timestamp", "outcome"])
    events = attempts.select(
        "member_id", F.col("interaction_timestamp").alias("at"), "interaction_type", "tenure_bucket", "is_failure", F.lit(False).alias("is_call"),
    ).unionByName(calls.select("member_id", F.col("call_timestamp").alias("at"), F.lit(True).alias("is_call")).dropna(), allowMissingColumns=True)
    is_call = F.col("is_call")
    seen = count_around(events, "member_id", "at", ~is_call, {
        "calls_after": (is_call, 0, hours * HOUR), "failures": (~is_call & F.col("is_failure"), hours * HOUR, 0), "calls": (is_call, days * DAY, 0)})
    return seen.select("interaction_type", "tenure_bucket", "is_failure", (F.col("failures") > 0).alias("failed_before"),
                       F.least("calls", F.lit(2)).alias("calls_before"), (F.col("calls_after") > 0).alias("called"))


def calls_caused_by_failures(digital: DataFrame, calls: DataFrame, members: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How many more members phone after a failed attempt than after a successful one, by task.

    Failures are compared with other attempts of the same task, member tenure and recent history, so calls that
    such members make anyway don't count. ``low_pct`` and ``high_pct`` bound the excess with 95 % confidence."""
    block = ["interaction_type", "tenure_bucket", "failed_before", "calls_before"]
    other = ~F.col("is_failure")
    blocks = attempt_histories(digital, calls, members).groupBy(*block).agg(
        count_if(F.col("is_failure")).alias("n1"), count_if(F.col("is_failure") & F.col("called")).alias("c1"),
        count_if(other).alias("n0"), count_if(other & F.col("called")).alias("c0"))
    shares = blocks.where("n1 > 0 AND n0 > 0").selectExpr("interaction_type", "n1", "c1", "n0", "c1 / n1 AS p1", "c0 / n0 AS p0")
    found = shares.groupBy("interaction_type").agg(
        F.sum("n1").alias("failures"), F.expr("100 * sum(c1) / sum(n1)").alias("call_pct"), F.expr("100 * sum(n1 * p0) / sum(n1)").alias("expected_pct"),
        F.expr("196 * sqrt(sum(n1 * n1 * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) / sum(n1)").alias("_margin"))
    excess = F.col("call_pct") - F.col("expected_pct")
    caused = F.col("failures") * excess / 100
    return found.select(
        "interaction_type", "failures", "call_pct", "expected_pct", excess.alias("excess_pct"), (excess - F.col("_margin")).alias("low_pct"),
        (excess + F.col("_margin")).alias("high_pct"), caused.alias("caused_calls"), (caused * settings.cost_per_call).alias("caused_cost"))


def avoidable_by_fix(raw_calls: DataFrame, calls: DataFrame, digital: DataFrame, claims: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(call_id, negative, fix) for each fix that would avoid a call. ``calls`` has one row per call; a fix is a JSON
    list of lever, issue and cause.

    * Digital: mend an online task's error that hit the member in the hours before.
    * Operations: settle a topic at the first call, so that it isn't repeated.
    * Communications: explain a denied claim in the week before the member asks.
    """
    def fix(lever: str, issue, cause):
        # JSON keeps NULL apart from any text.
        return F.to_json(F.array(F.lit(lever), issue, cause), {"ignoreNullFields": "false"}).alias("fix")

    timed = calls.select("call_id", "member_id", "call_timestamp", "call_topic", F.coalesce(F.col("sentiment_clean") == "negative", F.lit(False)).alias("negative"))
    failures = digital.where("is_failure").select("member_id", "interaction_timestamp", "interaction_type", F.coalesce("failure_reason", "outcome_clean").alias("reason"))
    failed = interval_join(timed, failures, "member_id", "call_timestamp", "interaction_timestamp", settings.leakage_window_hours * HOUR)
    denied = claims.where("status = 'Denied'").select("member_id", midnight("claim_date").alias("denied_at"), "denial_reason")
    asked = interval_join(timed, denied, "member_id", "call_timestamp", "denied_at", 7 * DAY)
    repeats = detect_repeat_calls(raw_calls).where("is_detected_repeat").select(F.col("call_id").alias("_repeat"))
    repeated = timed.join(repeats, timed["call_id"].eqNullSafe(repeats["_repeat"]), "left_semi")
    call = ["call_id", "negative"]
    return (
        failed.select(*call, fix("Digital", F.col("interaction_type"), F.col("reason")))
        .unionByName(repeated.select(*call, fix("Operations", F.col("call_topic"), F.lit(None).cast("string"))))
        .unionByName(asked.select(*call, fix("Communications", F.lit("Denied claim"), F.col("denial_reason"))))
    )


def next_best_fixes(raw_calls: DataFrame, calls: DataFrame, digital: DataFrame, claims: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fixes in the order to take them on: each adds the most avoided calls to those before it, and no call counts twice."""
    by_call = avoidable_by_fix(raw_calls, calls, digital, claims, settings).groupBy("call_id").agg(F.collect_set("fix").alias("fixes"), F.max("negative").alias("negative"))
    sets = option_sets(by_call, "fixes", {"calls": F.count(F.lit(1)), "negative": count_if(F.col("negative"))})

    def by_name(fix: str) -> list:
        return [(part is not None, part or "") for part in json.loads(fix)]

    order = [(i, fix, *json.loads(fix)) for i, fix in enumerate(greedy_cover(sets, "fixes", "calls", by_name), 1)]
    ranked = sets.sparkSession.createDataFrame(order, "priority int, fix string, lever string, issue string, cause string")
    each = sets.select("fixes", "calls", "negative", F.explode("fixes").alias("fix")).join(ranked, "fix")
    alone = each.groupBy("priority").agg(F.sum("calls").alias("calls_alone"))
    first = each.groupBy("fixes", "calls", "negative").agg(F.min("priority").alias("priority"))
    added = first.groupBy("priority").agg(F.sum("calls").alias("added_calls"), F.sum("negative").alias("negative_calls"))
    return ranked.join(alone, "priority").join(added, "priority").select(
        "priority", "lever", "issue", "cause", "calls_alone", "added_calls", "negative_calls", (F.col("added_calls") * settings.cost_per_call).alias("added_savings"))
