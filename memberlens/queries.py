"""Named queries over a folder of bronze feed tables.

Each function takes a ``SparkSession`` and the folder holding the seven feeds
(``<root>/<feed>.parquet``) and returns a lazy DataFrame; nothing is
collected. Silver and gold inputs are derived on the fly from the bronze
rows through the same functions the refresh jobs write to tables, so every
query's work grows with the feeds it reads.

``as_of`` defaults to today, as the dashboard runs it; pass a date to report
on an earlier point in time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.dedup import dedup_latest
from memberlens.plans import briefing, causes, effects, gold, insights, journeys, models, quality, reports, silver, sketches, steps, volumes
from memberlens.schemas import FACT_FEEDS
from memberlens.settings import DEFAULT, Settings
from memberlens.sources.feeds import read_feeds


class Layers:
    """Silver and gold DataFrames of one feed folder, built lazily and shared by a query."""

    def __init__(self, spark: SparkSession, root: str, processed_at=None, settings: Settings = DEFAULT):
        self.spark = spark
        self.raw = read_feeds(spark, root)
        self.processed_at = processed_at
        self.settings = settings

    # silver
    @cached_property
    def members(self) -> DataFrame:
        return silver.clean_members(self.raw["members"], self.processed_at, self.settings)

    @cached_property
    def claims(self) -> DataFrame:
        return silver.clean_claims(self.raw["claims"], self.members, self.processed_at)

    @cached_property
    def digital(self) -> DataFrame:
        return silver.clean_digital(self.raw["digital_interactions"], self.members, self.processed_at)

    @cached_property
    def visits(self) -> DataFrame:
        """Digital interactions whose members are not looked up."""
        return silver.clean_digital(self.raw["digital_interactions"], None, self.processed_at)

    @cached_property
    def calls(self) -> DataFrame:
        return silver.clean_calls(self.raw["call_center"], self.members, self.digital, "all",
                                  self.processed_at, self.settings)

    @cached_property
    def calls_latest(self) -> DataFrame:
        return silver.clean_calls(self.raw["call_center"], self.members, self.digital, "latest",
                                  self.processed_at, self.settings)

    @cached_property
    def surveys(self) -> DataFrame:
        return silver.clean_surveys(self.raw["surveys"], self.members, self.processed_at)

    @cached_property
    def pharmacy(self) -> DataFrame:
        return silver.clean_pharmacy(self.raw["pharmacy"], self.members, self.processed_at)

    @cached_property
    def enrollment(self) -> DataFrame:
        return silver.clean_enrollment(self.raw["enrollment"], self.members, self.processed_at)

    # gold
    @cached_property
    def leakage(self) -> DataFrame:
        """The leakage mart without its cost rank, for reports that do not show it."""
        return gold.leakage_by_group(self.calls)

    @cached_property
    def demand(self) -> DataFrame:
        return gold.repeat_calls_analysis(self.calls)

    @cached_property
    def opportunities(self) -> DataFrame:
        return gold.top_opportunities(self.calls, settings=self.settings)

    @cached_property
    def kpis(self) -> DataFrame:
        return gold.executive_kpis(self.calls, self.digital)

    @cached_property
    def events(self) -> DataFrame:
        """Timeline events of known members, not yet numbered."""
        return gold.known_events(self.members, self.digital, self.calls, self.surveys, self.claims, self.pharmacy)

    @cached_property
    def timeline(self) -> DataFrame:
        return gold.member_journey_timeline(self.members, self.digital, self.calls, self.surveys,
                                            self.claims, self.pharmacy)


# Silver ----------------------------------------------------------------------------------------

def clean_members(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).members


def clean_claims(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).claims


def clean_digital(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).digital


def clean_calls(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).calls


def clean_calls_latest(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).calls_latest


def clean_surveys(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).surveys


def clean_pharmacy(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).pharmacy


def clean_enrollment(spark, root, processed_at=None):
    return Layers(spark, root, processed_at).enrollment


def detect_repeat_calls(spark, root, days: int = 7):
    return silver.detect_repeat_calls(read_feeds(spark, root, ["call_center"])["call_center"], days)


def call_sequence(spark, root):
    return silver.call_sequence(read_feeds(spark, root, ["call_center"])["call_center"])


# Gold ------------------------------------------------------------------------------------------

def digital_call_leakage(spark, root):
    return gold.digital_call_leakage(Layers(spark, root).calls)


def repeat_calls_analysis(spark, root):
    return Layers(spark, root).demand


def topic_trend(spark, root):
    return gold.topic_trend(Layers(spark, root).calls)


def top_opportunities(spark, root):
    return Layers(spark, root).opportunities


def executive_kpis(spark, root):
    return Layers(spark, root).kpis


def member_journey_timeline(spark, root):
    return Layers(spark, root).timeline


def current_week_leakage(spark, root, as_of=None):
    return gold.current_week_leakage(Layers(spark, root).leakage, as_of)


def trending_up_opportunities(spark, root):
    return gold.trending_up_opportunities(Layers(spark, root).opportunities)


def high_risk_segments(spark, root):
    return gold.high_risk_segments(Layers(spark, root).demand)


# Executive questions and dashboard -------------------------------------------------------------

def top_journeys(spark, root, n: int = 3):
    return reports.top_journeys(Layers(spark, root).opportunities, n)


def avoidable_cost_top_journeys(spark, root):
    """From raw members, digital interactions and calls: the three call journeys with the most
    avoidable cost (the end-to-end slice of the pipeline)."""
    return reports.top_journeys(Layers(spark, root).opportunities, 3)


def savings_brief(spark, root, n: int = 3):
    return reports.savings_brief(Layers(spark, root).opportunities, n)


def opportunity_board(spark, root, n: int = 10):
    return reports.opportunity_board(Layers(spark, root).opportunities, n)


def savings_scenarios(spark, root):
    layers = Layers(spark, root)
    return reports.savings_scenarios(layers.opportunities, layers.calls)


def negative_segments(spark, root, as_of=None):
    return reports.negative_segments(Layers(spark, root).demand, as_of)


def segment_actions(spark, root, as_of=None):
    return reports.segment_actions(Layers(spark, root).demand, as_of)


def segment_health(spark, root, as_of=None):
    return reports.segment_health(Layers(spark, root).demand, as_of)


def leaking_journeys(spark, root, as_of=None):
    return reports.leaking_journeys(Layers(spark, root).leakage, as_of)


def leakage_summary(spark, root, as_of=None):
    layers = Layers(spark, root)
    return reports.leakage_summary(layers.leakage, layers.calls, as_of)


def top_failure_types(spark, root, as_of=None):
    return reports.top_failure_types(Layers(spark, root).leakage, as_of)


def leakage_flows(spark, root, as_of=None):
    return reports.leakage_flows(Layers(spark, root).leakage, as_of)


def abandonment_to_call(spark, root, as_of=None, lookback_days: int = 30, min_count: int = 10):
    return reports.abandonment_to_call(Layers(spark, root).events, as_of, lookback_days, min_count=min_count)


def abandonment_hotspots(spark, root, as_of=None, lookback_days: int = 30, min_count: int = 10):
    return reports.abandonment_hotspots(Layers(spark, root).events, as_of, lookback_days, min_count=min_count)


def denial_followup_calls(spark, root):
    return reports.denial_followup_calls(Layers(spark, root).events)


def tenure_comparison(spark, root, as_of=None):
    return reports.tenure_comparison(Layers(spark, root).demand, as_of)


def tenure_gap(spark, root, as_of=None):
    return reports.tenure_gap(Layers(spark, root).demand, as_of)


def weekly_kpis(spark, root, as_of=None):
    return reports.weekly_kpis(Layers(spark, root).kpis, as_of)


def latest_kpis(spark, root):
    return reports.latest_kpis(Layers(spark, root).kpis)


def health_status(spark, root):
    return reports.health_status(Layers(spark, root).kpis)


def kpi_trend(spark, root, as_of=None):
    return reports.kpi_trend(Layers(spark, root).kpis, as_of)


def kpi_alerts(spark, root):
    return reports.kpi_alerts(Layers(spark, root).kpis)


def calendar_kpi_average(spark, root):
    return reports.calendar_kpi_average(Layers(spark, root).kpis)


def repeat_call_cost(spark, root, days: int = 7):
    """Cost of detected repeat calls (same member and topic within ``days``) by topic and tenure."""
    layers = Layers(spark, root)
    return reports.repeat_call_cost(layers.calls_latest, silver.detect_repeat_calls(layers.raw["call_center"], days))


def costliest_topics(spark, root):
    return reports.costliest_topics(Layers(spark, root).calls)


def digital_outcomes(spark, root):
    return reports.digital_outcomes(Layers(spark, root).visits)


def member_playback(spark, root, member_id: str = "M00000001", n: int = 50):
    layers = Layers(spark, root)
    # Only this member's events are read on and numbered.
    one = layers.members.where(F.col("member_id") == member_id)
    timeline = gold.member_journey_timeline(one, layers.digital, layers.calls, layers.surveys, layers.claims,
                                            layers.pharmacy)
    return reports.member_playback(timeline, member_id, n)


def tenure_distribution(spark, root):
    return reports.tenure_distribution(Layers(spark, root).members)


def member_channel_summary(spark, root):
    return reports.member_channel_summary(Layers(spark, root).events)


# Data quality ----------------------------------------------------------------------------------

def ingestion_stats(spark, root):
    return quality.ingestion_stats(read_feeds(spark, root))


def row_counts(spark, root):
    return quality.row_counts(read_feeds(spark, root))


def null_profile(spark, root):
    return quality.null_profile(read_feeds(spark, root))


def leakage_check(spark, root):
    return quality.leakage_check(Layers(spark, root).calls)


def member_reference_check(spark, root):
    raw = read_feeds(spark, root)
    return quality.member_reference_check(raw["members"], {f: raw[f] for f in FACT_FEEDS})


def feed_validation(spark, root):
    layers = Layers(spark, root)
    return quality.feed_validation(layers.raw["call_center"], layers.members)



# Keyed history -------------------------------------------------------------------------------

def _load_window(rows: DataFrame, t1, t2):
    """Bounds as columns: ``t2`` defaults to the latest load and ``t1`` to 30 days before it."""
    bounds = rows.agg(F.max("ingestion_timestamp").alias("_last"))
    hi = F.col("_last") if t2 is None else F.lit(t2).cast("timestamp")
    lo = hi - F.expr("INTERVAL 30 DAYS") if t1 is None else F.lit(t1).cast("timestamp")
    return rows.crossJoin(F.broadcast(bounds)), lo, hi


# Sketches, journeys and models ---------------------------------------------------------------

def approx_daily_unique_members(spark, root):
    return sketches.daily_unique_members(Layers(spark, root).visits)


def approx_handle_time_quantiles(spark, root):
    return sketches.handle_time_quantiles(Layers(spark, root).calls_latest)


def approx_heavy_members(spark, root):
    return sketches.heavy_members(Layers(spark, root).visits)


def digital_sessions(spark, root, gap_minutes: int = 30):
    return journeys.digital_sessions(Layers(spark, root).visits, gap_minutes)


def repeated_failures(spark, root, hours: int = 24):
    rows = read_feeds(spark, root, ["digital_interactions"])["digital_interactions"]
    return journeys.repeated_failures(silver.current_rows(rows, "digital_interactions"), hours)


def journey_path_mining(spark, root, min_support: float = 0.01):
    return journeys.journey_paths(Layers(spark, root).timeline, min_support)


def call_propensity_model(spark, root):
    layers = Layers(spark, root)
    calls = silver.current_rows(layers.raw["call_center"], "call_center")
    return models.call_propensity(layers.digital, layers.members, calls)


def executive_briefing(spark, root, as_of=None):
    layers = Layers(spark, root)
    return briefing.executive_briefing(layers.opportunities, layers.demand, layers.leakage, layers.events,
                                       layers.kpis, as_of)


# Causes of calls, cost and departures -----------------------------------------------------------

def _calls_once(layers: Layers) -> DataFrame:
    """Current calls with member attributes and cost, one row each."""
    return silver.enrich_calls(layers.raw["call_center"], layers.members, layers.processed_at, layers.settings)


def leakage_by_failure_reason(spark, root):
    layers = Layers(spark, root)
    return insights.leakage_by_failure_reason(layers.digital, _calls_once(layers))


def self_service_cost(spark, root):
    layers = Layers(spark, root)
    return insights.self_service_cost(layers.digital, _calls_once(layers), layers.members)


def kpi_restatement(spark, root):
    raw = read_feeds(spark, root, ["call_center"])["call_center"].select(*silver.raw_columns("call_center"))
    return insights.kpi_restatement(raw)


def _departures(spark, root) -> DataFrame:
    """Current requests to leave the plan."""
    return dedup_latest(read_feeds(spark, root, ["disenrollment"])["disenrollment"], "disenrollment_id")


def churn_panel(spark, root, first: str, last: str) -> tuple[DataFrame, list[str]]:
    """Members month by month with what they went through, and the names of those columns."""
    layers = Layers(spark, root)
    events = insights.churn_events(layers.digital, _calls_once(layers), layers.claims, layers.pharmacy, layers.surveys)
    return insights.churn_panel(layers.members, _departures(spark, root), events, first, last), list(events)


def calls_caused_by_failures(spark, root):
    layers = Layers(spark, root)
    calls = silver.current_rows(layers.raw["call_center"], "call_center")
    return causes.calls_caused_by_failures(layers.digital, calls, layers.members)


def topic_shifts(spark, root):
    return volumes.topic_shifts(silver.current_rows(Layers(spark, root).raw["call_center"], "call_center"))


def call_volume_forecast(spark, root, first: str = "2024-10-01"):
    """Forecast from the calls that were loaded before the first day."""
    rows = Layers(spark, root).raw["call_center"].where(F.col("ingestion_timestamp") < F.lit(first).cast("timestamp"))
    return volumes.call_volume_forecast(silver.current_rows(rows, "call_center"), first)


def journey_step_effects(spark, root):
    return steps.journey_step_effects(Layers(spark, root).events)


def time_to_call_curves(spark, root):
    layers = Layers(spark, root)
    return steps.time_to_call_curves(layers.visits, silver.current_rows(layers.raw["call_center"], "call_center"))


def survey_touchpoints(spark, root):
    layers = Layers(spark, root)
    return effects.survey_touchpoints(silver.clean_surveys(layers.raw["surveys"], None), _calls_once(layers), layers.visits)


def call_handling_effects(spark, root):
    layers = Layers(spark, root)
    return effects.call_handling_effects(layers.calls_latest, silver.detect_repeat_calls(layers.raw["call_center"]))


def fix_rollout_impact(spark, root, go_live: str = "2024-07-01", plan: str = "MAPD", days: int = 90):
    layers = Layers(spark, root)
    calls = silver.current_rows(layers.raw["call_center"], "call_center")
    return effects.fix_rollout_impact(layers.visits, calls, layers.members, go_live, plan, days)


def next_best_fixes(spark, root):
    layers = Layers(spark, root)
    return causes.next_best_fixes(layers.raw["call_center"], _calls_once(layers), layers.digital, layers.claims)


def churn_drivers(spark, root, first: str = "2023-04-01", last: str = "2024-09-01"):
    return insights.churn_drivers(*churn_panel(spark, root, first, last))


def churn_risk_model(spark, root, first: str = "2023-04-01", score_month: str = "2025-01-01"):
    """Each current member's risk of leaving in the 90 days from ``score_month`` on."""
    panel, drivers = churn_panel(spark, root, first, score_month)
    return models.churn_scores(panel, drivers, score_month).drop("left")


def plan_change_confusion(spark, root):
    layers = Layers(spark, root)
    return insights.plan_change_confusion(layers.enrollment, _calls_once(layers))


def feedback_themes(spark, root):
    return insights.feedback_themes(silver.clean_surveys(Layers(spark, root).raw["surveys"], None))


def insight_scout(spark, root):
    layers = Layers(spark, root)
    surveys = silver.attach_members(layers.surveys, layers.members, ["plan_type", "segment"])
    return insights.insight_scout(_calls_once(layers), surveys)
