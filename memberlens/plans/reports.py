"""Executive questions, dashboard series and alerts, built on the gold tables.

Reports return DataFrames and never collect; presentation order is applied
last with ``orderBy`` (a distributed sort, or a top-k when a limit follows).
Rates are averaged without weights over mart rows, as the dashboard reads
them. Rounding and money formatting are applied after filters and sorts,
which always use the unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions import rules as R
from memberlens.functions.columns import exact_sum, money, round1
from memberlens.operators.intervals import interval_join
from memberlens.operators.ranking import label_position, lookback, top_n

SEGMENT_GROUP = ["segment", "plan_type", "tenure_bucket"]


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


# Executive question 1 and the opportunity boards ---------------------------------------------

def top_journeys(opportunities: DataFrame, n: int = 3) -> DataFrame:
    """The top ``n`` call journeys by avoidable cost, formatted for the board."""
    top = opportunities.where(F.col("opportunity_rank") <= n)
    return top.select(
        "opportunity_rank",
        F.col("call_topic").alias("journey"),
        F.col("call_volume").alias("total_calls"),
        "avoidable_calls",
        round1("avoidable_calls_pct").alias("avoidable_pct"),
        money("estimated_savings").alias("estimated_savings"),
        money("total_cost").alias("total_cost"),
        round1("avg_handle_time").alias("avg_handle_time_min"),
        round1("negative_sentiment_pct").alias("negative_sentiment_pct"),
        round1("trend_7d").alias("trend_7d_pct"),
        F.col("primary_lever").alias("recommended_action"),
    ).orderBy("opportunity_rank")


def savings_brief(opportunities: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` savings opportunities with lever, trend direction and their combined savings."""
    top = opportunities.where(F.col("opportunity_rank") <= n)
    label = (
        F.when(F.col("trend_7d") > 0, "up (urgent)").when(F.col("trend_7d") < 0, "down").otherwise("stable")
    )
    return top.select(
        "opportunity_rank", "call_topic", "estimated_savings", "avoidable_calls", "primary_lever", "trend_7d",
        label.alias("trend_label"),
        F.sum("estimated_savings").over(Window.partitionBy(F.lit(0))).alias("combined_savings"),
    ).orderBy("opportunity_rank")


def opportunity_board(opportunities: DataFrame, n: int = 10) -> DataFrame:
    return opportunities.where(F.col("opportunity_rank") <= n).select(
        "opportunity_rank", "call_topic", "call_volume", "avoidable_calls_pct", "estimated_savings",
        "primary_lever",
    ).orderBy("opportunity_rank")


def savings_scenarios(opportunities: DataFrame, calls: DataFrame, reductions=(5, 10)) -> DataFrame:
    """Savings from cutting avoidable calls by each reduction percent, near term and annualized
    over the days the calls span."""
    span = calls.agg((F.datediff(F.max("call_date"), F.min("call_date")) + 1).alias("_days"))
    cuts = opportunities.select(
        "opportunity_rank", "call_topic", "estimated_savings",
        F.explode(F.array(*[F.lit(int(r)) for r in reductions])).alias("reduction_pct"),
    ).crossJoin(F.broadcast(span))
    near = F.col("estimated_savings") * F.col("reduction_pct") / 100.0
    return cuts.select(
        "opportunity_rank", "reduction_pct", "call_topic",
        near.alias("near_term_savings"),
        F.try_divide(near * 365, F.col("_days")).alias("annualized_savings"),
    )


# Executive question 2 and segment views -------------------------------------------------------

def rate_means(weighted: bool = False) -> list:
    """Mean negative share and repeat rate of mart rows: unweighted means of the rows' rates
    (as the dashboard reads them), or with ``weighted`` the shares of all calls."""
    if weighted:
        return [
            F.try_divide(F.lit(100.0) * F.sum("negative_calls"), F.sum("total_calls")).alias("avg_negative_pct"),
            F.try_divide(F.lit(100.0) * F.sum("repeat_calls"), F.sum("total_calls")).alias("avg_repeat_rate"),
        ]
    return [F.avg("negative_sentiment_pct").alias("avg_negative_pct"),
            F.avg("repeat_call_rate").alias("avg_repeat_rate")]


def _segment_summary(demand: DataFrame, as_of, lookback_days: int, weighted: bool = False) -> DataFrame:
    rows = lookback(demand, "call_date", lookback_days, as_of)
    return rows.groupBy(*SEGMENT_GROUP).agg(
        F.sum("total_calls").alias("total_calls"),
        F.sum("negative_calls").alias("negative_calls"),
        *rate_means(weighted),
        exact_sum("total_cost").alias("total_cost"),
    ).where(F.col("avg_negative_pct") > 30)


def negative_segments(demand: DataFrame, as_of=None, lookback_days: int = 30, n: int = 10,
                      weighted: bool = False) -> DataFrame:
    """Member segments with the most negative call experiences in the window."""
    groups = _segment_summary(demand, as_of, lookback_days, weighted)
    order = [F.col("avg_negative_pct").desc(), F.col("total_calls").desc()] + _asc(SEGMENT_GROUP)
    top = top_n(groups, order, n)
    return top.select(
        *SEGMENT_GROUP, "total_calls", "negative_calls",
        round1("avg_negative_pct").alias("avg_negative_pct"),
        round1("avg_repeat_rate").alias("avg_repeat_rate"),
        money("total_cost").alias("total_cost"),
    )


def segment_actions(demand: DataFrame, as_of=None, lookback_days: int = 30, n: int = 5,
                    weighted: bool = False) -> DataFrame:
    """The ``n`` worst negative-sentiment segments, flagged for review and intervention."""
    groups = _segment_summary(demand, as_of, lookback_days, weighted)
    top = top_n(groups, [F.col("avg_negative_pct").desc()] + _asc(SEGMENT_GROUP), n)
    return top.select(
        *SEGMENT_GROUP, "total_calls", "negative_calls", "avg_negative_pct", "avg_repeat_rate", "total_cost",
        (F.col("avg_repeat_rate") > 30).alias("needs_root_cause_review"),
        (F.col("avg_negative_pct") > 40).alias("needs_intervention"),
    )


def segment_health(demand: DataFrame, as_of=None, lookback_days: int = 30) -> DataFrame:
    rows = lookback(demand, "call_date", lookback_days, as_of)
    return rows.groupBy("segment", "plan_type").agg(
        F.sum("total_calls").alias("total_calls"),
        F.avg("repeat_call_rate").alias("avg_repeat_rate"),
        F.avg("negative_sentiment_pct").alias("avg_negative_pct"),
    ).orderBy(F.col("avg_negative_pct").desc_nulls_last(), *_asc(["segment", "plan_type"]))


# Executive question 3 and leakage views -------------------------------------------------------

def _typed_leakage(leakage: DataFrame, as_of, lookback_days: int) -> DataFrame:
    return lookback(leakage, "call_date", lookback_days, as_of).where(F.col("failed_interaction_type").isNotNull())


def leaking_journeys(leakage: DataFrame, as_of=None, lookback_days: int = 30, n: int = 15) -> DataFrame:
    """Which failed digital journeys leak into which call topics, with cost and active months."""
    rows = _typed_leakage(leakage, as_of, lookback_days)
    agg = rows.groupBy(
        F.col("failed_interaction_type").alias("digital_journey"), F.col("call_topic").alias("resulting_call_topic")
    ).agg(
        F.sum("leakage_count").alias("total_leakage_calls"),
        exact_sum("total_cost").alias("_cost"),
        F.avg("avg_handle_time").alias("_aht"),
        F.avg("negative_sentiment_pct").alias("_neg"),
        F.countDistinct("year_month").alias("months_active"),
    )
    order = [F.col("total_leakage_calls").desc()] + _asc(["digital_journey", "resulting_call_topic"])
    return top_n(agg, order, n).select(
        "digital_journey", "resulting_call_topic", "total_leakage_calls",
        money("_cost").alias("total_cost"), round1("_aht").alias("avg_handle_time_min"),
        round1("_neg").alias("avg_negative_pct"), "months_active",
    )


def leakage_summary(leakage: DataFrame, calls: DataFrame, as_of=None, lookback_days: int = 30) -> DataFrame:
    """One row: leaked calls, cost, mean handle time, distinct failure types and topics, and
    the leakage rate over all calls in the window."""
    rows = _typed_leakage(leakage, as_of, lookback_days)
    summary = rows.agg(
        F.sum("leakage_count").alias("total_leakage"),
        exact_sum("total_cost").alias("total_cost"),
        F.avg("avg_handle_time").alias("avg_handle_time"),
        F.countDistinct("failed_interaction_type").alias("unique_failure_types"),
        F.countDistinct("call_topic").alias("unique_call_topics"),
    )
    every = lookback(calls, "call_date", lookback_days, as_of).agg(F.count(F.lit(1)).alias("_calls"))
    return summary.crossJoin(every).select(
        "total_leakage", "total_cost", "avg_handle_time", "unique_failure_types", "unique_call_topics",
        F.try_divide(F.lit(100.0) * F.col("total_leakage"), F.col("_calls")).alias("leakage_rate"),
    )


def top_failure_types(leakage: DataFrame, as_of=None, lookback_days: int = 30, n: int = 5) -> DataFrame:
    rows = _typed_leakage(leakage, as_of, lookback_days)
    agg = rows.groupBy("failed_interaction_type").agg(
        F.sum("leakage_count").alias("leakage_count"), exact_sum("total_cost").alias("total_cost")
    )
    return top_n(agg, [F.col("leakage_count").desc(), F.col("failed_interaction_type").asc()], n)


def leakage_flows(leakage: DataFrame, as_of=None, lookback_days: int = 30, n: int = 10) -> DataFrame:
    rows = _typed_leakage(leakage, as_of, lookback_days)
    agg = rows.groupBy("failed_interaction_type", "call_topic").agg(
        F.sum("leakage_count").alias("leakage_count"), exact_sum("total_cost").alias("total_cost")
    )
    order = [F.col("leakage_count").desc()] + _asc(["failed_interaction_type", "call_topic"])
    return top_n(agg, order, n)


# Executive question 4: abandonment followed by a call -----------------------------------------

def abandonment_pairs(timeline: DataFrame, as_of=None, lookback_days: int = 30, hours: int = 2) -> DataFrame:
    """Every (abandoned digital event, call) pair of one member with the call at most
    ``hours`` after the abandonment, both events in the window."""
    events = lookback(timeline, "event_date", lookback_days, as_of)
    abandoned = events.where((F.col("event_type") == "digital") & (F.col("event_outcome") == "abandoned")).select(
        "member_id", F.col("event_timestamp").alias("a_time"), F.col("event_subtype").alias("abandoned_journey")
    )
    calls = events.where(F.col("event_type") == "call").select(
        "member_id", F.col("event_timestamp").alias("c_time"), F.col("event_subtype").alias("call_topic")
    )
    pairs = interval_join(calls, abandoned, "member_id", "c_time", "a_time", hours * 3600, "inner")
    return pairs.withColumn("gap_minutes", (F.unix_seconds("c_time") - F.unix_seconds("a_time")) / 60.0)


def _abandonment_groups(timeline, as_of, lookback_days, hours, min_count):
    pairs = abandonment_pairs(timeline, as_of, lookback_days, hours)
    return pairs.groupBy("abandoned_journey", "call_topic").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.avg("gap_minutes").alias("_avg_minutes"),
        F.countDistinct("member_id").alias("unique_members"),
    ).where(F.col("occurrence_count") >= min_count)


def abandonment_to_call(timeline: DataFrame, as_of=None, lookback_days: int = 30, hours: int = 2,
                        min_count: int = 10, n: int = 15) -> DataFrame:
    groups = _abandonment_groups(timeline, as_of, lookback_days, hours, min_count)
    order = [F.col("occurrence_count").desc()] + _asc(["abandoned_journey", "call_topic"])
    return top_n(groups, order, n).select(
        "abandoned_journey", "call_topic", "occurrence_count",
        round1("_avg_minutes").alias("avg_time_to_call_minutes"), "unique_members",
    )


def abandonment_hotspots(timeline: DataFrame, as_of=None, lookback_days: int = 30, hours: int = 2,
                         min_count: int = 10, n: int = 10) -> DataFrame:
    groups = _abandonment_groups(timeline, as_of, lookback_days, hours, min_count)
    order = [F.col("occurrence_count").desc()] + _asc(["abandoned_journey", "call_topic"])
    return top_n(groups, order, n).select(
        "abandoned_journey", "call_topic", "occurrence_count", F.col("_avg_minutes").alias("avg_minutes")
    )


def denial_followup_calls(timeline: DataFrame, within_days: int = 7) -> DataFrame:
    """Denied claims followed by a call of the same member within ``within_days``, by claim
    type and call topic."""
    denied = timeline.where((F.col("event_type") == "claim") & (F.col("event_outcome") == "Denied")).select(
        "member_id", F.col("event_timestamp").alias("a_time"), F.col("event_subtype").alias("claim_type")
    )
    calls = timeline.where(F.col("event_type") == "call").select(
        "member_id", F.col("event_timestamp").alias("c_time"), F.col("event_subtype").alias("call_topic")
    )
    pairs = interval_join(calls, denied, "member_id", "c_time", "a_time", within_days * 86400, "inner")
    return pairs.groupBy("claim_type", "call_topic").agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.countDistinct("member_id").alias("unique_members"),
        F.avg((F.unix_seconds("c_time") - F.unix_seconds("a_time")) / 3600.0).alias("avg_hours_to_call"),
    )


# Executive question 5: tenure ----------------------------------------------------------------

def tenure_comparison(demand: DataFrame, as_of=None, lookback_days: int = 30) -> DataFrame:
    """Call experience by tenure bucket in the window, shortest tenure first."""
    rows = lookback(demand, "call_date", lookback_days, as_of)
    agg = rows.groupBy("tenure_bucket").agg(
        F.sum("total_calls").alias("total_calls"),
        F.avg("repeat_call_rate").alias("_repeat"),
        F.avg("negative_sentiment_pct").alias("_negative"),
        F.avg("resolution_rate").alias("_resolution"),
        exact_sum("total_cost").alias("_cost"),
    )
    out = agg.select(
        "tenure_bucket", "total_calls",
        round1("_repeat").alias("avg_repeat_rate"), round1("_negative").alias("avg_negative_pct"),
        round1("_resolution").alias("avg_resolution_rate"), money("_cost").alias("total_cost"),
        label_position("tenure_bucket", R.TENURE_ORDER).alias("sort_order"),
    )
    return out.orderBy(F.col("sort_order").asc_nulls_first(), F.col("tenure_bucket").asc_nulls_first())


def tenure_gap(demand: DataFrame, as_of=None, lookback_days: int = 30) -> DataFrame:
    """Newest (0-6 months) minus longest-tenured (3+ years) members on repeat rate, negative
    share and cost per call, with gap flags; no row when a cohort is missing."""
    rows = lookback(demand, "call_date", lookback_days, as_of)
    new, old = F.col("tenure_bucket") == R.TENURE_ORDER[0], F.col("tenure_bucket") == R.TENURE_ORDER[-1]

    def cohort(cond, prefix):
        return [
            F.avg(F.when(cond, F.col("repeat_call_rate"))).alias(f"{prefix}_repeat_rate"),
            F.avg(F.when(cond, F.col("negative_sentiment_pct"))).alias(f"{prefix}_negative_pct"),
            F.try_divide(exact_sum(F.when(cond, F.col("total_cost"))), F.sum(F.when(cond, F.col("total_calls")))).alias(
                f"{prefix}_cost_per_call"
            ),
            F.count(F.when(cond, F.lit(1))).alias(f"_{prefix}_rows"),
        ]

    agg = rows.agg(*cohort(new, "new"), *cohort(old, "tenured"))
    agg = agg.where((F.col("_new_rows") > 0) & (F.col("_tenured_rows") > 0))
    out = agg.select(
        "new_repeat_rate", "tenured_repeat_rate",
        (F.col("new_repeat_rate") - F.col("tenured_repeat_rate")).alias("repeat_gap"),
        "new_negative_pct", "tenured_negative_pct",
        (F.col("new_negative_pct") - F.col("tenured_negative_pct")).alias("negative_gap"),
        "new_cost_per_call", "tenured_cost_per_call",
        (F.col("new_cost_per_call") - F.col("tenured_cost_per_call")).alias("cost_gap"),
    )
    return out.select(
        "*",
        (F.col("repeat_gap") > 5).alias("repeat_gap_flag"),
        (F.col("negative_gap") > 5).alias("negative_gap_flag"),
        (F.col("cost_gap") > 2).alias("cost_gap_flag"),
    ).withColumn("onboarding_advice", F.col("repeat_gap_flag") | F.col("negative_gap_flag"))


# Daily KPI reports ---------------------------------------------------------------------------

def weekly_kpis(kpis: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    rows = lookback(kpis, "call_date", days, as_of)
    return rows.select(
        "call_date", "total_calls",
        round1("repeat_call_pct").alias("repeat_call_pct"),
        round1("negative_emotion_pct").alias("negative_emotion_pct"),
        round1("digital_success_rate").alias("digital_success_rate"),
        round1("digital_leakage_rate").alias("digital_leakage_rate"),
        round1("avg_handle_time").alias("avg_handle_time_min"),
        money("estimated_daily_call_cost").alias("daily_cost"),
        "top_3_topics",
    ).orderBy(F.col("call_date").desc())


def latest_kpis(kpis: DataFrame) -> DataFrame:
    """The KPI row of the latest call date (a top-1, not a sort of the table)."""
    return kpis.where(F.col("call_date").isNotNull()).orderBy(F.col("call_date").desc()).limit(1)


def _grade(c: str, alert: float, watch: float, higher_is_better: bool = False):
    x = F.col(c)
    if higher_is_better:
        return F.when(x < alert, "ALERT").when(x < watch, "WATCH").otherwise("GOOD")
    return F.when(x > alert, "ALERT").when(x > watch, "WATCH").otherwise("GOOD")


def health_status(kpis: DataFrame) -> DataFrame:
    """ALERT / WATCH / GOOD grades of each day's repeat share, negative share and digital success."""
    return kpis.select(
        "call_date",
        "repeat_call_pct", _grade("repeat_call_pct", *R.REPEAT_GRADES).alias("repeat_status"),
        "negative_emotion_pct", _grade("negative_emotion_pct", *R.NEGATIVE_GRADES).alias("negative_status"),
        "digital_success_rate",
        _grade("digital_success_rate", *R.DIGITAL_SUCCESS_GRADES, higher_is_better=True).alias("digital_status"),
    )


def kpi_trend(kpis: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return lookback(kpis, "call_date", days, as_of).select(
        "call_date", "total_calls", "repeat_call_pct", "negative_emotion_pct", "digital_success_rate",
        "estimated_daily_call_cost",
    )


def kpi_alerts(kpis: DataFrame, handle_time_over: float = 15.0, leakage_over: float = 45.0,
               cost_rise_over: float = 10.0) -> DataFrame:
    """Daily alerts on handle time, leakage rate and a rising seven-row average cost."""
    prev = F.lag("avg_cost_7day").over(Window.orderBy(F.col("call_date").asc_nulls_first()))
    trend = F.when(prev != 0, F.lit(100.0) * (F.col("avg_cost_7day") - prev) / prev)
    out = kpis.select(
        "call_date",
        F.coalesce(F.col("avg_handle_time") > handle_time_over, F.lit(False)).alias("handle_time_alert"),
        F.coalesce(F.col("digital_leakage_rate") > leakage_over, F.lit(False)).alias("leakage_alert"),
        trend.alias("cost_trend_pct"),
    )
    return out.withColumn("cost_alert", F.coalesce(F.col("cost_trend_pct") > cost_rise_over, F.lit(False)))


def calendar_kpi_average(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Moving averages over the last ``days`` calendar days; days without calls are skipped."""
    w = Window.orderBy(F.unix_date("call_date")).rangeBetween(-(days - 1), 0)
    return kpis.where(F.col("call_date").isNotNull()).select(
        "call_date",
        F.avg("total_calls").over(w).alias("avg_calls_7day_calendar"),
        F.avg("estimated_daily_call_cost").over(w).alias("avg_cost_7day_calendar"),
        F.count(F.lit(1)).over(w).alias("days_in_frame"),
    )


# Ad-hoc checks -------------------------------------------------------------------------------

def costliest_topics(calls: DataFrame, n: int = 10) -> DataFrame:
    agg = calls.groupBy("call_topic").agg(
        exact_sum("estimated_call_cost").alias("total_cost"), F.count(F.lit(1)).alias("call_count")
    )
    return top_n(agg, [F.col("total_cost").desc_nulls_last(), F.col("call_topic").asc_nulls_first()], n)


def digital_outcomes(digital: DataFrame) -> DataFrame:
    return digital.groupBy("interaction_type", "outcome").agg(
        F.count(F.lit(1)).alias("interaction_count")
    ).orderBy(F.col("interaction_count").desc(), *_asc(["interaction_type", "outcome"]))


def member_playback(timeline: DataFrame, member_id: str, n: int = 50) -> DataFrame:
    """One member's first ``n`` events across channels."""
    return timeline.where((F.col("member_id") == member_id) & (F.col("event_sequence") <= n)).select(
        "event_sequence", "event_type", "event_timestamp", "event_outcome"
    ).orderBy("event_sequence")


def tenure_distribution(members: DataFrame) -> DataFrame:
    return members.groupBy("tenure_bucket").agg(F.count(F.lit(1)).alias("member_count"))


def member_channel_summary(timeline: DataFrame) -> DataFrame:
    """One row per member of the timeline: events per channel, negative events, first and last time."""
    def of(kind):
        return F.count(F.when(F.col("event_type") == kind, F.lit(1))).alias(f"{kind}_events")

    return timeline.groupBy("member_id").agg(
        of("digital"), of("call"), of("survey"), of("claim"), of("pharmacy"),
        F.count(F.when(F.col("is_negative_event"), F.lit(1))).alias("negative_events"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
    )


def repeat_call_cost(calls: DataFrame, repeats: DataFrame) -> DataFrame:
    """Cost of calls that repeat the same member's call on the same topic within the repeat
    window, by topic and tenure bucket, from detected repeats rather than the source flag.

    ``calls`` holds one row per call (the latest-match silver calls); ``repeats`` is the
    output of repeat detection, joined on call_id (NULL-safe, one row per id on each side).
    """
    flagged = calls.join(repeats.select(F.col("call_id").alias("_rid"), "is_detected_repeat"),
                         calls["call_id"].eqNullSafe(F.col("_rid")), "left")
    repeat = F.coalesce(F.col("is_detected_repeat"), F.lit(False))
    return flagged.groupBy("call_topic", "tenure_bucket").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count(F.when(repeat, 1)).alias("detected_repeat_calls"),
        exact_sum(F.when(repeat, F.col("estimated_call_cost"))).alias("repeat_cost"),
    ).withColumn("repeat_share_pct", F.try_divide(F.lit(100.0) * F.col("detected_repeat_calls"), F.col("total_calls")))
