"""The executive briefing: the five questions answered as short text lines.

Every line is formatted by Spark from the report DataFrames and the result is
one small DataFrame (question, item, text), ready to print or to send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.plans import reports

QUESTIONS = {
    1: "Which journeys drive the most avoidable cost?",
    2: "Which member segments have the most negative call experiences?",
    3: "Which failed digital journeys leak into calls?",
    4: "Which abandoned journeys are followed by a call within two hours?",
    5: "How does call experience differ by tenure?",
}


def _lines(df: DataFrame, question: int, order, text) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.lit(question).alias("question"), F.row_number().over(w).alias("item"), text.alias("text"))


def executive_briefing(opportunities: DataFrame, demand: DataFrame, leakage: DataFrame, events: DataFrame,
                       kpis: DataFrame, as_of=None, lookback_days: int = 30) -> DataFrame:
    """Answers to the five executive questions plus a summary line of the latest KPIs."""
    q1 = _lines(reports.top_journeys(opportunities), 1, ["opportunity_rank"], F.format_string(
        "#%d %s: %d avoidable of %d calls (%.1f%%), savings %s, trend %.1f%%, lever %s",
        "opportunity_rank", "journey", "avoidable_calls", "total_calls", "avoidable_pct", "estimated_savings",
        F.coalesce("trend_7d_pct", F.lit(0.0)), "recommended_action"))
    q2 = _lines(reports.negative_segments(demand, as_of, lookback_days), 2,
                [F.col("avg_negative_pct").desc(), F.col("total_calls").desc()], F.format_string(
                    "%s / %s / %s: %.1f%% negative over %d calls, cost %s",
                    F.coalesce("segment", F.lit("?")), F.coalesce("plan_type", F.lit("?")),
                    F.coalesce("tenure_bucket", F.lit("?")), "avg_negative_pct", "total_calls", "total_cost"))
    q3 = _lines(reports.leaking_journeys(leakage, as_of, lookback_days), 3, [F.col("total_leakage_calls").desc()],
                F.format_string("%s -> %s: %d calls, cost %s", "digital_journey",
                                F.coalesce("resulting_call_topic", F.lit("?")), "total_leakage_calls", "total_cost"))
    q4 = _lines(reports.abandonment_to_call(events, as_of, lookback_days), 4, [F.col("occurrence_count").desc()],
                F.format_string("%s -> %s: %d times, %.1f minutes to call", F.coalesce("abandoned_journey", F.lit("?")),
                                F.coalesce("call_topic", F.lit("?")), "occurrence_count", "avg_time_to_call_minutes"))
    q5 = _lines(reports.tenure_comparison(demand, as_of, lookback_days), 5, [F.col("sort_order").asc_nulls_first()],
                F.format_string("%s: %d calls, repeat %.1f%%, negative %.1f%%, cost %s",
                                F.coalesce("tenure_bucket", F.lit("?")), "total_calls", "avg_repeat_rate",
                                "avg_negative_pct", "total_cost"))
    latest = reports.latest_kpis(kpis)
    summary = latest.select(F.lit(0).alias("question"), F.lit(1).alias("item"), F.format_string(
        "Latest day %s: %d calls, repeat %.1f%%, negative %.1f%%, digital success %s, cost %s",
        F.col("call_date").cast("string"), "total_calls", "repeat_call_pct", "negative_emotion_pct",
        F.coalesce(F.format_number("digital_success_rate", 1), F.lit("n/a")),
        F.concat(F.lit("$"), F.format_number("estimated_daily_call_cost", 0))).alias("text"))
    return summary.unionByName(q1).unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)
