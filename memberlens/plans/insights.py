"""Deeper questions about member experience: what drives calls, cost and departures.

Each function takes cleaned tables (or current rows) and returns one report.
Events are reduced to counts per member and day before they meet other events, so a
busy member adds a bounded number of rows to every join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.columns import call_cost, count_if, exact_sum, midnight, normalize_label, pct, ratio
from memberlens.operators.dedup import latest_order
from memberlens.operators.intervals import interval_join, latest_match
from memberlens.operators.sequence import sequence_rows
from memberlens.settings import DEFAULT, Settings


def leakage_by_failure_reason(digital: DataFrame, calls: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Failed attempts per failure reason, how many a call followed, and what those calls cost.

    ``calls`` holds each call once. A call after several failed attempts counts once for each
    in ``leakage_count`` and ``total_cost``, and once in ``leaked_calls``.
    """
    failed = digital.where("is_failure")
    # Ids sit in structs, because a NULL id is an attempt or a call like any other.
    attempts = failed.select("member_id", "interaction_timestamp", "failure_reason",
                             F.struct("interaction_id").alias("attempt"))
    pairs = interval_join(
        calls.select("member_id", "call_timestamp", F.struct("call_id").alias("call"), "estimated_call_cost"),
        attempts, "member_id", "call_timestamp", "interaction_timestamp", settings.leakage_window_hours * 3600)
    rows = failed.select("failure_reason", F.lit(1).alias("failed")).unionByName(
        pairs.select("failure_reason", "attempt", "call", "estimated_call_cost"), allowMissingColumns=True)
    out = rows.groupBy("failure_reason").agg(
        F.count("failed").alias("failed_attempts"),
        F.count_distinct("attempt").alias("attempts_before_call"),
        F.count("call").alias("leakage_count"),
        F.count_distinct("call").alias("leaked_calls"),
        F.coalesce(exact_sum("estimated_call_cost"), F.lit(0.0)).alias("total_cost"))
    return out.select("failure_reason", "failed_attempts", "attempts_before_call",
                      pct("attempts_before_call", "failed_attempts").alias("call_after_pct"),
                      "leakage_count", "leaked_calls", "total_cost")


def self_service_cost(digital: DataFrame, calls: DataFrame, members: DataFrame, cost_per_interaction: float = 0.25,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Full cost of each online journey by member tenure: the visits and the calls they led to.

    A call belongs to the member's latest interaction in the hours before it, whatever its
    outcome, so no call counts twice.
    """
    by = ["interaction_type", "tenure_bucket"]
    tenure = members.where(F.col("member_id").isNotNull()).select("member_id", "tenure_bucket")
    visits = digital.join(tenure, "member_id", "left").select(
        *by, "member_id", "interaction_timestamp", "interaction_id", "is_failure")
    owned = latest_match(
        calls.select("member_id", "call_timestamp", "estimated_call_cost"), visits.drop("is_failure"), "member_id",
        "call_timestamp", "interaction_timestamp", ["interaction_id"], settings.leakage_window_hours * 3600,
    ).where("match IS NOT NULL")
    called = owned.groupBy(*[F.col(f"match.{c}").alias(c) for c in [*by, "interaction_id"]]).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.col("estimated_call_cost").cast("decimal(24,6)")).alias("cost"))
    rows = visits.select(*by, F.lit(1).alias("visit"), "is_failure").unionByName(
        called.drop("interaction_id"), allowMissingColumns=True)
    out = rows.groupBy(*by).agg(
        F.count("visit").alias("interactions"),
        count_if(F.col("is_failure")).alias("failures"),
        F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
        F.count("calls").alias("with_call"),
        F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("call_cost"))
    digital_cost = F.lit(cost_per_interaction) * F.col("interactions")
    return out.select(
        *by, "interactions", pct("failures", "interactions").alias("failure_pct"), "calls",
        pct(F.col("interactions") - F.col("with_call"), "interactions").alias("contained_pct"), "call_cost",
        digital_cost.alias("digital_cost"),
        ratio(digital_cost + F.col("call_cost"), "interactions").alias("cost_per_interaction"))


def kpi_restatement(raw_calls: DataFrame, ages: Sequence[int] = (1, 7, 30), settings: Settings = DEFAULT) -> DataFrame:
    """Daily call figures as known some days after each date, against the final count.

    Every stored version of a call is the known one from the day it was loaded until the day
    its next version was. One window per call gives that span; a version counts for its own
    call date at each age whose day lies inside it.
    """
    versions = raw_calls.where(F.col("call_id").isNotNull())
    newest_first = Window.partitionBy("call_id").orderBy(*latest_order(versions, ["call_id"]))
    loaded = F.to_date("ingestion_timestamp")
    cost = call_cost("handle_time_minutes", settings.cost_per_call, settings.cost_per_minute)
    spans = versions.select(
        "call_date", loaded.alias("since"), F.lag(loaded).over(newest_first).alias("until"),
        (F.row_number().over(newest_first) == 1).alias("final"),
        (normalize_label("sentiment") == "negative").alias("negative"), cost.alias("cost"),
    ).where(F.col("call_date").isNotNull())
    at_age = spans.withColumn("age", F.explode(F.array(*[F.lit(a) for a in ages])))
    day = F.date_add("call_date", F.col("age"))
    known = (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))
    out = at_age.groupBy("call_date", "age").agg(
        count_if(known).alias("total_calls"),
        count_if(known & F.col("negative")).alias("negative_calls"),
        F.coalesce(exact_sum(F.when(known, F.col("cost"))), F.lit(0.0)).alias("total_cost"),
        count_if(F.col("final")).alias("final_calls"))
    return out.withColumn("restated_pct", pct(F.col("final_calls") - F.col("total_calls"), "total_calls"))


def churn_panel(members: DataFrame, departures: DataFrame, events: dict[str, tuple[DataFrame, str]],
                first: str, last: str, days: int = 90) -> DataFrame:
    """One row per member and month start ``month`` from ``first`` to ``last``, for members who
    had joined and not yet left: ``left`` tells whether they leave in the next ``days``, and a
    column for each entry of ``events`` (rows, date column) counts the member's rows in the
    ``days`` before.

    ``departures`` holds the current requests to leave; the earliest effective one counts.
    """
    months = F.expr(f"sequence(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH)")
    gone = departures.where("status = 'Effective' AND member_id IS NOT NULL").groupBy("member_id").agg(
        F.min("request_date").alias("left_on"))
    panel = (
        members.where(F.col("member_id").isNotNull()).join(gone, "member_id", "left")
        .withColumn("month", F.explode(months))
        .where("join_date < month AND (left_on IS NULL OR left_on >= month)")
        .withColumn("left", F.coalesce(F.col("left_on") < F.date_add("month", days), F.lit(False)))
    )
    counted = None
    for name, (rows, date) in events.items():
        # The few month starts whose look-back holds the event's date.
        seen = rows.where(F.col("member_id").isNotNull()).select(
            "member_id", F.lit(name).alias("driver"),
            F.explode(F.filter(months, lambda m: (m > F.col(date)) & (m <= F.date_add(F.col(date), days)))).alias("month"))
        counted = seen if counted is None else counted.unionByName(seen)
    counts = counted.groupBy("member_id", "month").agg(*[count_if(F.col("driver") == n).alias(n) for n in events])
    return panel.join(counts, ["member_id", "month"], "left").fillna(0, list(events))


def churn_events(digital: DataFrame, calls: DataFrame, claims: DataFrame, pharmacy: DataFrame,
                 surveys: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The experiences held against departures: rows and date column of each."""
    return {
        "failed_digital": (digital.where("is_failure"), "interaction_date"),
        "negative_calls": (calls.where("sentiment_clean = 'negative'"), "call_date"),
        "denied_claims": (claims.where("status = 'Denied'"), "claim_date"),
        "denied_fills": (pharmacy.where("denied_flag"), "fill_date"),
        "detractor_surveys": (surveys.where("nps_score <= 6"), "survey_date"),
    }


def churn_drivers(panel: DataFrame, drivers: Sequence[str], top_level: int = 3) -> DataFrame:
    """Leave rate by how often a member went through each experience; ``top_level`` means that
    many or more. ``lift`` compares with the rate of the whole panel."""
    levels = panel.select("left", F.explode(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.least(F.col(d), F.lit(top_level)).cast("int").alias("level"))
        for d in drivers])).alias("d")).select("d.*", "left")
    out = levels.groupBy("driver", "level").agg(
        F.count(F.lit(1)).alias("member_months"), count_if(F.col("left")).alias("leavers"))
    # A driver's levels add up to the whole panel.
    whole = Window.partitionBy("driver")
    rate = pct("leavers", "member_months")
    everyone = pct(F.sum("leavers").over(whole), F.sum("member_months").over(whole))
    return out.withColumn("leave_rate", rate).withColumn("lift", F.try_divide(rate, everyone))


def plan_change_confusion(enrollment: DataFrame, calls: DataFrame, days: int = 30) -> DataFrame:
    """Calls in the ``days`` after an enrollment event against the ``days`` before, by kind of
    event and by how the premium moved from the member's previous event.

    Events and calls are counted per member and day first. They meet on the member and on
    blocks of ``days`` days, so a busy member's calls spread over many tasks.
    """
    by = ["change_type", "change_reason", "premium_move"]
    events = enrollment.where("member_id IS NOT NULL AND enrollment_date IS NOT NULL").select(
        "member_id", "enrollment_id", "enrollment_date", normalize_label("change_type").alias("change_type"),
        "change_reason", "premium_amount", midnight("enrollment_date").alias("at"))
    events = sequence_rows(events, ["member_id"], "at", ["enrollment_id"], prev=["premium_amount"],
                           slot_seconds=days * 86_400)
    now, before = F.col("premium_amount"), F.col("prev_premium_amount")
    move = F.when(now > before, "up").when(now < before, "down").when(now == before, "same").otherwise("unknown")
    events = events.withColumn("premium_move", move).groupBy("member_id", "enrollment_date", *by).agg(
        F.count(F.lit(1)).alias("events"))

    def block(date: Column) -> Column:
        return F.floor(F.unix_date(date) / days)

    called = calls.where("member_id IS NOT NULL AND call_date IS NOT NULL").groupBy(
        "member_id", "call_date", "call_topic").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "block", block(F.col("call_date")))
    reach = F.sequence(block(F.date_sub("enrollment_date", days)), block(F.date_add("enrollment_date", days - 1)))
    pairs = events.withColumn("block", F.explode(reach)).join(called, ["member_id", "block"]).where(
        (F.col("call_date") >= F.date_sub("enrollment_date", days))
        & (F.col("call_date") < F.date_add("enrollment_date", days)))
    weight, after = F.col("events") * F.col("n"), F.col("call_date") >= F.col("enrollment_date")
    topics = pairs.groupBy(*by, "call_topic").agg(
        F.sum(F.when(~after, weight).otherwise(0)).alias("calls_before"),
        F.sum(F.when(after, weight).otherwise(0)).alias("calls_after"))
    rise = F.col("calls_after") - F.col("calls_before")
    topics = topics.withColumn("rise", F.when((rise > 0) & F.col("call_topic").isNotNull(),
                                              F.struct((-rise).alias("fall"), "call_topic")))
    out = events.select(*by, "events").unionByName(topics.drop("call_topic"), allowMissingColumns=True)
    out = out.groupBy(*by).agg(
        F.sum("events").alias("events"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("calls_before", "calls_after")],
        F.min("rise")["call_topic"].alias("top_topic"))
    return out.select(*by, "events", "calls_before", "calls_after",
                      ratio(F.col("calls_after") - F.col("calls_before"), "events").alias("extra_calls_per_event"),
                      "top_topic")


def feedback_themes(surveys: DataFrame) -> DataFrame:
    """Words and two-word phrases of survey comments, with how much more often detractors use
    them than promoters. A survey counts once per term."""
    text = surveys.where("feedback_text IS NOT NULL AND nps_score IS NOT NULL").select(
        (F.col("nps_score") <= 6).alias("detractor"), (F.col("nps_score") >= 9).alias("promoter"),
        F.regexp_extract_all(F.lower("feedback_text"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0).alias("found"))
    phrases = F.zip_with(F.slice("found", F.lit(1), F.greatest(F.size("found") - 1, F.lit(0))),
                         F.slice("found", F.lit(2), F.size("found")), lambda a, b: F.concat_ws(" ", a, b))
    terms = text.select("detractor", "promoter",
                        F.explode(F.array_distinct(F.concat("found", phrases))).alias("term"))
    totals = text.agg(count_if(F.col("detractor")).alias("_d"), count_if(F.col("promoter")).alias("_p"))
    out = terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("surveys"), count_if(F.col("detractor")).alias("detractors"),
        count_if(F.col("promoter")).alias("promoters")).crossJoin(F.broadcast(totals))  # one row
    return out.select("term", F.when(F.contains("term", F.lit(" ")), 2).otherwise(1).alias("words"),
                      "surveys", "detractors", "promoters",
                      F.try_divide(ratio("detractors", "_d"), ratio("promoters", "_p")).alias("lift"))


LEVELS = ["call_topic", "plan_type", "segment"]


def _daily_levels(rows: DataFrame, day: str, levels: Sequence[str], metrics: dict[str, Column]) -> DataFrame:
    """(metric, day, levels, day_count, first_day): each metric's daily count for every
    combination of levels, NULL standing for all rows."""
    rows = rows.where(F.col(day).isNotNull()).withColumnRenamed(day, "day")
    daily = rows.groupBy("day", *levels).agg(*[count_if(c).alias(m) for m, c in metrics.items()])
    cube = daily.cube("day", *levels).agg(
        *[F.sum(m).alias(m) for m in metrics], *[F.grouping(c).alias(f"_all_{c}") for c in ["day", *levels]])
    cube = cube.where("_all_day = 0")
    for c in levels:  # a row's own NULL belongs to no level but "all"
        cube = cube.where((F.col(f"_all_{c}") == 1) | F.col(c).isNotNull())
    long = cube.select("day", *levels, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("day_count")) for m in metrics])).alias("m"))
    first = rows.agg(F.min("day").alias("first_day"))
    return long.select("m.*", "day", *levels).where("day_count > 0").crossJoin(F.broadcast(first))  # one row


def insight_scout(calls: DataFrame, surveys: DataFrame, baseline_days: int = 28, least: int = 5,
                  deviations: float = 3.0, settings: Settings = DEFAULT) -> DataFrame:
    """Days on which a count of calls or surveys lies more than ``deviations`` standard
    deviations above its mean over the ``baseline_days`` before, at any level of topic, plan
    and segment. Days without rows count as zero."""
    daily = _daily_levels(calls, "call_date", LEVELS, {
        "calls": F.lit(True), "repeat_calls": F.col("is_repeat_call"),
        "negative_calls": F.col("sentiment_clean") == "negative"})
    daily = daily.unionByName(
        _daily_levels(surveys, "survey_date", LEVELS[1:], {"high_effort_surveys": F.col("effort_score") > 4}),
        allowMissingColumns=True)
    before = Window.partitionBy("metric", *LEVELS).orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    n, count = F.lit(float(baseline_days)), F.col("day_count").cast("double")
    judged = daily.withColumn("_sum", F.coalesce(F.sum(count).over(before), F.lit(0.0))).withColumn(
        "_squares", F.coalesce(F.sum(count * count).over(before), F.lit(0.0)))
    # count > mean + k * deviation, times n and squared: whole numbers, so equality is exact.
    above = n * count - F.col("_sum")
    surge = (above > 0) & (above * above > deviations ** 2 * (n * F.col("_squares") - F.col("_sum") * F.col("_sum")))
    mean = F.col("_sum") / n
    found = judged.where((F.col("day_count") >= least) & surge
                         & (F.col("day") >= F.date_add("first_day", baseline_days)))
    excess = F.col("day_count") - mean
    where = F.concat_ws(", ", F.concat(F.lit("topic "), "call_topic"), F.concat(F.lit("plan "), "plan_type"),
                        F.concat(F.lit("segment "), "segment"))
    return found.select(
        "metric", "day", *LEVELS, "day_count", mean.alias("baseline_mean"), excess.alias("excess"),
        F.when(F.col("metric") != "high_effort_surveys", F.lit(settings.cost_per_call) * excess).alias("excess_cost"),
        F.format_string("%s rose to %d on %s for %s, from a usual %.1f a day.",
                        F.initcap(F.replace("metric", F.lit("_"), F.lit(" "))), "day_count", F.col("day").cast("string"),
                        F.when(where == "", "all members").otherwise(where), mean).alias("headline"))
