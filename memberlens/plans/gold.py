"""Gold layer: marts, the cross-channel timeline and the dashboard views.

Marts aggregate silver calls (one row per call and matching failure, so a
call linked to several failures counts several times, as the silver table
defines). Every aggregate is a single ``groupBy`` whose partial aggregation
runs before the shuffle; whole-table ranks and moving averages only run on
aggregates whose size is bounded by their grouping domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.columns import count_if, decimal_text, exact_sum, midnight, pct, ratio, year_month
from memberlens.operators.ranking import banded_rank, lookback, moving_average, rank_rows
from memberlens.operators.sequence import QUARTER, sequence_rows
from memberlens.plans.silver import attach_members
from memberlens.settings import DEFAULT, Settings



def negative():
    """Calls whose cleaned sentiment is negative."""
    return F.col("sentiment_clean") == "negative"

LEAKAGE_GRAIN = ["call_date", "call_topic", "plan_type", "segment", "tenure_bucket", "failed_interaction_type"]
DEMAND_GRAIN = ["call_date", "call_topic", "plan_type", "segment", "tenure_bucket"]


def leakage_by_group(calls: DataFrame) -> DataFrame:
    """Leaked calls by day, topic, member group and failure type (the mart before ranking)."""
    agg = (
        calls.where(F.col("is_digital_leakage"))
        .groupBy(*LEAKAGE_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("leakage_count"),
            F.avg("handle_time_minutes").alias("avg_handle_time"),
            exact_sum("estimated_call_cost").alias("total_cost"),
            F.countDistinct("member_id").alias("unique_members"),
            count_if(negative()).alias("negative_sentiment_count"),
            count_if(F.col("resolved")).alias("resolved_count"),
        )
    )
    return leakage_rates(agg)


def leakage_rates(totals: DataFrame) -> DataFrame:
    """The leakage mart's columns from the totals of its groups."""
    agg = totals.select(
        *LEAKAGE_GRAIN, "leakage_count", "avg_handle_time", "total_cost", "unique_members",
        "negative_sentiment_count", "resolved_count",
        ratio("total_cost", "leakage_count").alias("avg_cost_per_call"),
        pct("negative_sentiment_count", "leakage_count").alias("negative_sentiment_pct"),
        pct("resolved_count", "leakage_count").alias("resolution_rate"),
    )
    return agg.withColumn("year_month", year_month("call_date"))


def digital_call_leakage(calls: DataFrame) -> DataFrame:
    """Leaked calls by day, topic, member group and failure type, ranked by cost."""
    return rank_leakage(leakage_by_group(calls))


def rank_leakage(agg: DataFrame) -> DataFrame:
    """The leakage mart with its groups' rank by cost."""
    ranked = banded_rank(agg, "total_cost", LEAKAGE_GRAIN, "cost_rank")
    cols = [c for c in agg.columns if c != "year_month"]
    return ranked.select(*cols, "cost_rank", "year_month")


def repeat_calls_analysis(calls: DataFrame) -> DataFrame:
    """Call demand by day, topic and member group with repeat, sentiment, transfer and resolution rates."""
    agg = calls.groupBy(*DEMAND_GRAIN).agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_if(F.col("is_repeat_call")).alias("repeat_calls"),
        F.countDistinct("member_id").alias("unique_members"),
        count_if(negative()).alias("negative_calls"),
        count_if(F.col("sentiment_clean") == "positive").alias("positive_calls"),
        F.avg("handle_time_minutes").alias("avg_handle_time"),
        exact_sum("estimated_call_cost").alias("total_cost"),
        count_if(F.col("transferred")).alias("transferred_calls"),
        count_if(~F.col("resolved")).alias("unresolved_calls"),
    )
    return demand_rates(agg)


def demand_rates(totals: DataFrame) -> DataFrame:
    """The repeat-call mart's columns from the totals of its groups."""
    return totals.select(
        "*",
        pct("repeat_calls", "total_calls").alias("repeat_call_rate"),
        pct("negative_calls", "total_calls").alias("negative_sentiment_pct"),
        ratio("total_calls", "unique_members").alias("avg_calls_per_member"),
        pct("transferred_calls", "total_calls").alias("transfer_rate"),
        pct(F.col("total_calls") - F.col("unresolved_calls"), "total_calls").alias("resolution_rate"),
        year_month("call_date").alias("year_month"),
    )


def _trend_counts(calls: DataFrame, days: int = 7, equal_windows: bool = False) -> list:
    """Aggregates giving recent and older volume against the latest call date.

    By default the recent period holds ``days + 1`` dates (the latest and the
    ``days`` before it) and the older one ``days``, so flat volume reads about
    +14%; ``equal_windows`` makes the recent period ``days`` dates long too.
    The latest date comes from a one-row aggregate joined to every row, so the
    whole computation stays one plan with no value pulled to the driver.
    """
    recent_from = F.date_sub("_m", days - 1) if equal_windows else F.date_sub("_m", days)
    return [
        count_if(F.col("call_date") >= recent_from).alias("_recent"),
        count_if((F.col("call_date") >= F.date_sub("_m", 2 * days)) & (F.col("call_date") < F.date_sub("_m", days))).alias("_older"),
    ]


def _with_latest_date(calls: DataFrame) -> DataFrame:
    latest = calls.agg(F.max("call_date").alias("_m"))
    return calls.crossJoin(F.broadcast(latest))


def _trend_columns(recent_cnt: str = "_recent", older_cnt: str = "_older") -> list:
    has_topic = F.col("call_topic").isNotNull()
    recent = F.when(has_topic & (F.col(recent_cnt) > 0), F.col(recent_cnt))
    older = F.when(has_topic & (F.col(older_cnt) > 0), F.col(older_cnt))
    trend = F.when(older > 0, F.lit(100.0) * (recent - older) / older).otherwise(F.lit(0.0))
    return [recent.alias("recent_volume"), older.alias("older_volume"), trend.alias("trend_7d")]


def topic_trend(calls: DataFrame, days: int = 7, equal_windows: bool = False) -> DataFrame:
    """Percent change in volume per topic: the latest ``days + 1`` dates against the ``days`` before.

    Volumes are NULL when a topic has no rows in a period; the trend is 0 when
    the older period is empty and NULL when only the recent one is.
    """
    counts = _with_latest_date(calls).groupBy("call_topic").agg(*_trend_counts(calls, days, equal_windows))
    return counts.select("call_topic", *_trend_columns())


def top_opportunities(calls: DataFrame, n: int = 20, settings: Settings = DEFAULT) -> DataFrame:
    """Topics ranked by avoidable cost, with trend and the lever to pull; ranks up to ``n``."""
    agg = _with_latest_date(calls).groupBy("call_topic").agg(
        F.count(F.lit(1)).alias("call_volume"),
        count_if(F.col("is_digital_leakage")).alias("avoidable_calls"),
        exact_sum("estimated_call_cost").alias("total_cost"),
        F.avg("handle_time_minutes").alias("avg_handle_time"),
        count_if(negative()).alias("_negative"),
        count_if(F.col("is_repeat_call")).alias("_repeat"),
        *_trend_counts(calls),
    )
    trend = _trend_columns()[2]
    avoidable_pct = pct("avoidable_calls", "call_volume")
    lever = (
        F.when(avoidable_pct > 30, "Digital")
        .when(F.col("_repeat") > F.col("call_volume") * 0.3, "Operations")
        .otherwise("Communications")
    )
    board = agg.select(
        "call_topic", "call_volume", "avoidable_calls",
        avoidable_pct.alias("avoidable_calls_pct"),
        (F.col("avoidable_calls") * settings.cost_per_call).alias("estimated_savings"),
        "total_cost", "avg_handle_time",
        pct("_negative", "call_volume").alias("negative_sentiment_pct"),
        trend, lever.alias("primary_lever"),
    )
    order = [F.col("estimated_savings").desc_nulls_last(), F.col("call_topic").asc_nulls_first()]
    ranked = rank_rows(board, order, "opportunity_rank").where(F.col("opportunity_rank") <= n)
    return ranked.select(
        "opportunity_rank", "call_topic", "call_volume", "avoidable_calls", "avoidable_calls_pct",
        "estimated_savings", "total_cost", "avg_handle_time", "negative_sentiment_pct", "trend_7d",
        "primary_lever",
    )


def top_topics_per_day(calls: DataFrame, k: int = 3) -> DataFrame:
    """Each day's ``k`` busiest topics joined by ', ' in rank order (ties by topic,
    NULL first; a NULL topic takes its rank but is left out of the text)."""
    per_topic = calls.groupBy("call_date", "call_topic").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("call_date").orderBy(F.col("_n").desc(), F.col("call_topic").asc_nulls_first())
    ranked = per_topic.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.groupBy("call_date").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_r", "call_topic"))), lambda s: s["call_topic"]),
            ", ",
        ).alias("top_3_topics")
    )


KPI_COLUMNS = [
    "call_date", "total_calls", "repeat_calls", "negative_emotion_calls", "avg_handle_time",
    "estimated_daily_call_cost", "digital_leakage_calls", "unique_calling_members",
    "total_digital_interactions", "successful_digital", "failed_digital", "repeat_call_pct",
    "negative_emotion_pct", "digital_success_rate", "digital_leakage_rate", "top_3_topics",
    "year_month", "day_of_week", "avg_calls_7day", "avg_cost_7day",
]


def executive_kpis(calls: DataFrame, digital: DataFrame) -> DataFrame:
    """One KPI row per call date: volume, shares, cost, leakage, digital success,
    top topics and seven-row moving averages."""
    daily = calls.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_if(F.col("is_repeat_call")).alias("repeat_calls"),
        count_if(negative()).alias("negative_emotion_calls"),
        F.avg("handle_time_minutes").alias("avg_handle_time"),
        exact_sum("estimated_call_cost").alias("estimated_daily_call_cost"),
        count_if(F.col("is_digital_leakage")).alias("digital_leakage_calls"),
        F.countDistinct("member_id").alias("unique_calling_members"),
    )
    web = digital.groupBy(F.col("interaction_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("total_digital_interactions"),
        count_if(F.col("outcome_clean") == "success").alias("successful_digital"),
        count_if(F.col("is_failure")).alias("failed_digital"),
    )
    kpis = daily.join(web, daily["call_date"] == web["_d"], "left").drop("_d")
    tops = top_topics_per_day(calls).withColumnRenamed("call_date", "_t")
    kpis = kpis.join(tops, kpis["call_date"].eqNullSafe(tops["_t"]), "left").drop("_t")
    kpis = kpis.select(
        "*",
        pct("repeat_calls", "total_calls").alias("repeat_call_pct"),
        pct("negative_emotion_calls", "total_calls").alias("negative_emotion_pct"),
        pct("successful_digital", "total_digital_interactions").alias("digital_success_rate"),
        pct("digital_leakage_calls", "total_calls").alias("digital_leakage_rate"),
        year_month("call_date").alias("year_month"),
        F.date_format("call_date", "EEEE").alias("day_of_week"),
    )
    kpis = moving_average(kpis, {"avg_calls_7day": "total_calls", "avg_cost_7day": "estimated_daily_call_cost"},
                          "call_date")
    return kpis.select(*KPI_COLUMNS)


EVENT_COLUMNS = ["member_id", "event_type", "event_timestamp", "event_subtype", "event_outcome",
                 "is_negative_event", "event_details"]


def unify_events(digital: DataFrame, calls: DataFrame, surveys: DataFrame, claims: DataFrame,
                 pharmacy: DataFrame) -> DataFrame:
    """Five silver feeds projected to one event shape and stacked, duplicates kept.

    ``_source_id`` carries each row's own id as a tie-breaker for ordering.
    """
    def details(prefix: str, number, suffix: str = ""):
        return F.concat(F.lit(prefix), number, F.lit(suffix))

    parts = [
        digital.select(
            "member_id", F.lit("digital").alias("event_type"),
            F.col("interaction_timestamp").alias("event_timestamp"),
            F.col("interaction_type").alias("event_subtype"), F.col("outcome").alias("event_outcome"),
            F.col("is_failure").alias("is_negative_event"), F.lit(None).cast("string").alias("event_details"),
            F.col("interaction_id").alias("_source_id"),
        ),
        calls.select(
            "member_id", F.lit("call").alias("event_type"), F.col("call_timestamp").alias("event_timestamp"),
            F.col("call_topic").alias("event_subtype"), F.col("sentiment_clean").alias("event_outcome"),
            F.coalesce(F.col("sentiment_clean") == "negative", F.lit(False)).alias("is_negative_event"),
            details("Handle Time: ", decimal_text("handle_time_minutes"), " min").alias("event_details"),
            F.col("call_id").alias("_source_id"),
        ),
        surveys.select(
            "member_id", F.lit("survey").alias("event_type"), midnight("survey_date").alias("event_timestamp"),
            F.col("survey_type").alias("event_subtype"), F.col("nps_category").alias("event_outcome"),
            F.coalesce(F.col("nps_category") == "Detractor", F.lit(False)).alias("is_negative_event"),
            details("NPS: ", F.col("nps_score").cast("string")).alias("event_details"),
            F.col("survey_id").alias("_source_id"),
        ),
        claims.select(
            "member_id", F.lit("claim").alias("event_type"), midnight("claim_date").alias("event_timestamp"),
            F.col("claim_type").alias("event_subtype"), F.col("status").alias("event_outcome"),
            F.coalesce(F.col("status") == "Denied", F.lit(False)).alias("is_negative_event"),
            details("Amount: $", decimal_text("claim_amount")).alias("event_details"),
            F.col("claim_id").alias("_source_id"),
        ),
        pharmacy.select(
            "member_id", F.lit("pharmacy").alias("event_type"), midnight("fill_date").alias("event_timestamp"),
            F.col("drug_name").alias("event_subtype"),
            F.when(F.col("denied_flag"), "Denied").otherwise("Filled").alias("event_outcome"),
            F.col("denied_flag").alias("is_negative_event"),
            details("Copay: $", decimal_text("copay_amount")).alias("event_details"),
            F.col("rx_id").alias("_source_id"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Member attributes that each event carries.
MEMBER_COLUMNS = ["plan_type", "segment", "tenure_bucket", "age_group", "state"]
TIMELINE_COLUMNS = EVENT_COLUMNS + MEMBER_COLUMNS + ["event_sequence", "time_since_last_event_hours", "event_date"]


def known_events(members: DataFrame, digital: DataFrame, calls: DataFrame, surveys: DataFrame,
                 claims: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """The timeline's events before numbering: five feeds in one shape, only known
    members, with their attributes.

    Reports that pair or count events read this directly; a filter on
    ``event_type`` then prunes the feeds it excludes from the plan.
    """
    events = unify_events(digital, calls, surveys, claims, pharmacy)
    known = attach_members(events, members, MEMBER_COLUMNS, "inner")
    return known.withColumn("event_date", F.to_date("event_timestamp"))


def member_journey_timeline(members: DataFrame, digital: DataFrame, calls: DataFrame, surveys: DataFrame,
                            claims: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Each known member's events in one ordered sequence with the gap to the previous event.

    Order per member: time (NULL first), then event type, then the event's own
    id. Numbering runs on :func:`sequence_rows`, split by (member, quarter), so a
    member with a huge share of the traffic does not land in one task. It also adds the
    members' attributes, so the events need no shuffle by member for them.
    """
    events = unify_events(digital, calls, surveys, claims, pharmacy).where("member_id IS NOT NULL")
    # Naming every column here changes no order, as ids are unique. The numbering reads the events twice, and only if it
    # needs the same columns both times do they share one shuffle.
    ties = ["event_type", "_source_id", "event_subtype", "event_outcome", "is_negative_event", "event_details"]
    seq = sequence_rows(events, ["member_id"], "event_timestamp", ties,
                        seq_col="event_sequence", prev=["event_timestamp"], slot_seconds=QUARTER,
                        attributes=members.select("member_id", *MEMBER_COLUMNS))
    gap = (F.unix_seconds("event_timestamp") - F.unix_seconds("prev_event_timestamp")) / 3600.0
    return seq.select(
        *EVENT_COLUMNS, *MEMBER_COLUMNS, "event_sequence",
        gap.alias("time_since_last_event_hours"), F.to_date("event_timestamp").alias("event_date"),
    )


def current_week_leakage(leakage: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Leakage volume and cost by topic and plan over the last ``days`` days."""
    recent = lookback(leakage, "call_date", days, as_of)
    return recent.groupBy("call_topic", "plan_type").agg(
        F.sum("leakage_count").alias("total_leakage"),
        exact_sum("total_cost").alias("total_cost"),
        F.avg("avg_handle_time").alias("avg_handle_time"),
    ).orderBy(F.col("total_cost").desc_nulls_last(), "call_topic", "plan_type")


def trending_up_opportunities(opportunities: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Opportunity topics whose volume trend exceeds ``threshold`` percent."""
    return opportunities.where(F.col("trend_7d") > threshold).orderBy(
        F.col("trend_7d").desc(), F.col("estimated_savings").desc(), "opportunity_rank"
    )


def high_risk_segments(demand: DataFrame, repeat_over: float = 30.0, negative_over: float = 40.0) -> DataFrame:
    """Plan and segment pairs whose mean repeat or negative rate is high across all dates.

    Means are unweighted over mart rows and ``call_count`` counts mart rows.
    """
    agg = demand.groupBy("plan_type", "segment").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.avg("repeat_call_rate").alias("avg_repeat_rate"),
        F.avg("negative_sentiment_pct").alias("avg_negative_pct"),
        exact_sum("total_cost").alias("total_cost"),
    )
    return agg.where((F.col("avg_repeat_rate") > repeat_over) | (F.col("avg_negative_pct") > negative_over)).orderBy(
        F.col("total_cost").desc_nulls_last(), "plan_type", "segment"
    )
