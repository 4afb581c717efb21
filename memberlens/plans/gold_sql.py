"""Reference SQL (DuckDB dialect) for the gold marts, timeline and views, over the
bronze feeds registered as views under their feed names.

Each statement rebuilds silver inline from the bronze rows, so it stands alone.
``__AS_OF__`` is the report date (``CURRENT_DATE`` unless a test fixes it).
"""

from __future__ import annotations

from memberlens.plans.silver_sql import CALLS_CLEAN, CLEAN_PHARMACY_SQL, CLEAN_SURVEYS_SQL, CLEAN_CLAIMS_SQL

SILVER = CALLS_CLEAN.replace("__PROCESSED_AT__", "current_timestamp")

LEAKAGE_MART = """,
leak_agg AS (
  SELECT call_date, call_topic, plan_type, segment, tenure_bucket, failed_interaction_type,
    count(*) AS leakage_count,
    avg(handle_time_minutes) AS avg_handle_time,
    CAST(sum(CAST(estimated_call_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost,
    count(DISTINCT member_id) AS unique_members,
    count(*) FILTER (WHERE sentiment_clean = 'negative') AS negative_sentiment_count,
    count(*) FILTER (WHERE resolved) AS resolved_count
  FROM calls_clean WHERE is_digital_leakage
  GROUP BY call_date, call_topic, plan_type, segment, tenure_bucket, failed_interaction_type),
leakage AS (
  SELECT *,
    total_cost / leakage_count AS avg_cost_per_call,
    CAST(100 AS DOUBLE) * negative_sentiment_count / leakage_count AS negative_sentiment_pct,
    CAST(100 AS DOUBLE) * resolved_count / leakage_count AS resolution_rate,
    CAST(row_number() OVER (ORDER BY total_cost DESC NULLS LAST, call_date ASC NULLS FIRST,
      call_topic ASC NULLS FIRST, plan_type ASC NULLS FIRST, segment ASC NULLS FIRST,
      tenure_bucket ASC NULLS FIRST, failed_interaction_type ASC NULLS FIRST) AS INTEGER) AS cost_rank,
    strftime(call_date, '%Y-%m') AS year_month
  FROM leak_agg)"""

DEMAND_MART = """,
demand_agg AS (
  SELECT call_date, call_topic, plan_type, segment, tenure_bucket,
    count(*) AS total_calls,
    count(*) FILTER (WHERE is_repeat_call) AS repeat_calls,
    count(DISTINCT member_id) AS unique_members,
    count(*) FILTER (WHERE sentiment_clean = 'negative') AS negative_calls,
    count(*) FILTER (WHERE sentiment_clean = 'positive') AS positive_calls,
    avg(handle_time_minutes) AS avg_handle_time,
    CAST(sum(CAST(estimated_call_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost,
    count(*) FILTER (WHERE transferred) AS transferred_calls,
    count(*) FILTER (WHERE NOT resolved) AS unresolved_calls
  FROM calls_clean GROUP BY call_date, call_topic, plan_type, segment, tenure_bucket),
demand AS (
  SELECT *,
    CAST(100 AS DOUBLE) * repeat_calls / total_calls AS repeat_call_rate,
    CAST(100 AS DOUBLE) * negative_calls / total_calls AS negative_sentiment_pct,
    total_calls / NULLIF(unique_members, 0) AS avg_calls_per_member,
    CAST(100 AS DOUBLE) * transferred_calls / total_calls AS transfer_rate,
    CAST(100 AS DOUBLE) * (total_calls - unresolved_calls) / total_calls AS resolution_rate,
    strftime(call_date, '%Y-%m') AS year_month
  FROM demand_agg)"""

TREND = """,
latest_date AS (SELECT max(call_date) AS m FROM calls_clean),
trend_counts AS (
  SELECT call_topic,
    count(*) FILTER (WHERE call_date >= m - 7) AS r,
    count(*) FILTER (WHERE call_date >= m - 14 AND call_date < m - 7) AS o
  FROM calls_clean, latest_date GROUP BY call_topic),
trend AS (
  SELECT call_topic,
    CASE WHEN call_topic IS NOT NULL AND r > 0 THEN r END AS recent_volume,
    CASE WHEN call_topic IS NOT NULL AND o > 0 THEN o END AS older_volume
  FROM trend_counts),
topic_trend AS (
  SELECT *, CASE WHEN older_volume > 0
                 THEN CAST(100 AS DOUBLE) * (recent_volume - older_volume) / older_volume
                 ELSE 0.0 END AS trend_7d
  FROM trend)"""

OPPORTUNITIES = TREND + """,
opp_agg AS (
  SELECT call_topic,
    count(*) AS call_volume,
    count(*) FILTER (WHERE is_digital_leakage) AS avoidable_calls,
    CAST(sum(CAST(estimated_call_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost,
    avg(handle_time_minutes) AS avg_handle_time,
    count(*) FILTER (WHERE sentiment_clean = 'negative') AS negative,
    count(*) FILTER (WHERE is_repeat_call) AS repeats
  FROM calls_clean GROUP BY call_topic),
opp_board AS (
  SELECT a.call_topic, a.call_volume, a.avoidable_calls,
    CAST(100 AS DOUBLE) * a.avoidable_calls / a.call_volume AS avoidable_calls_pct,
    a.avoidable_calls * CAST(12.5 AS DOUBLE) AS estimated_savings,
    a.total_cost, a.avg_handle_time,
    CAST(100 AS DOUBLE) * a.negative / a.call_volume AS negative_sentiment_pct,
    t.trend_7d,
    CASE WHEN CAST(100 AS DOUBLE) * a.avoidable_calls / a.call_volume > 30 THEN 'Digital'
         WHEN a.repeats > a.call_volume * 0.3 THEN 'Operations'
         ELSE 'Communications' END AS primary_lever
  FROM opp_agg a LEFT JOIN topic_trend t ON a.call_topic IS NOT DISTINCT FROM t.call_topic),
opportunities AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY estimated_savings DESC NULLS LAST, call_topic ASC NULLS FIRST)
                AS INTEGER) AS opportunity_rank, *
    FROM opp_board) WHERE opportunity_rank <= 20)"""

KPIS = """,
daily AS (
  SELECT call_date,
    count(*) AS total_calls,
    count(*) FILTER (WHERE is_repeat_call) AS repeat_calls,
    count(*) FILTER (WHERE sentiment_clean = 'negative') AS negative_emotion_calls,
    avg(handle_time_minutes) AS avg_handle_time,
    CAST(sum(CAST(estimated_call_cost AS DECIMAL(24,6))) AS DOUBLE) AS estimated_daily_call_cost,
    count(*) FILTER (WHERE is_digital_leakage) AS digital_leakage_calls,
    count(DISTINCT member_id) AS unique_calling_members
  FROM calls_clean GROUP BY call_date),
web AS (
  SELECT interaction_date,
    count(*) AS total_digital_interactions,
    count(*) FILTER (WHERE outcome_clean = 'success') AS successful_digital,
    count(*) FILTER (WHERE is_failure) AS failed_digital
  FROM digital_clean GROUP BY interaction_date),
topic_counts AS (SELECT call_date, call_topic, count(*) AS n FROM calls_clean GROUP BY call_date, call_topic),
topic_ranks AS (
  SELECT call_date, call_topic,
    row_number() OVER (PARTITION BY call_date ORDER BY n DESC, call_topic ASC NULLS FIRST) AS r
  FROM topic_counts),
tops AS (
  SELECT call_date, coalesce(string_agg(call_topic, ', ' ORDER BY r), '') AS top_3_topics
  FROM topic_ranks WHERE r <= 3 GROUP BY call_date),
kpis AS (
  SELECT d.call_date, d.total_calls, d.repeat_calls, d.negative_emotion_calls, d.avg_handle_time,
    d.estimated_daily_call_cost, d.digital_leakage_calls, d.unique_calling_members,
    w.total_digital_interactions, w.successful_digital, w.failed_digital,
    CAST(100 AS DOUBLE) * d.repeat_calls / d.total_calls AS repeat_call_pct,
    CAST(100 AS DOUBLE) * d.negative_emotion_calls / d.total_calls AS negative_emotion_pct,
    CAST(100 AS DOUBLE) * w.successful_digital / w.total_digital_interactions AS digital_success_rate,
    CAST(100 AS DOUBLE) * d.digital_leakage_calls / d.total_calls AS digital_leakage_rate,
    t.top_3_topics,
    strftime(d.call_date, '%Y-%m') AS year_month,
    dayname(d.call_date) AS day_of_week,
    avg(d.total_calls) OVER seven AS avg_calls_7day,
    avg(d.estimated_daily_call_cost) OVER seven AS avg_cost_7day
  FROM daily d
  LEFT JOIN web w ON d.call_date = w.interaction_date
  LEFT JOIN tops t ON d.call_date IS NOT DISTINCT FROM t.call_date
  WINDOW seven AS (ORDER BY d.call_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""


# Events of the silver feeds of known members, numbered per member.
_SURVEYS = CLEAN_SURVEYS_SQL.split("WITH ", 1)[1].replace("__PROCESSED_AT__", "current_timestamp")
_CLAIMS = CLEAN_CLAIMS_SQL.split("WITH ", 1)[1].replace("__PROCESSED_AT__", "current_timestamp")
_PHARMACY = CLEAN_PHARMACY_SQL.split("WITH ", 1)[1].replace("__PROCESSED_AT__", "current_timestamp")


def _as_cte(standalone: str, name: str) -> str:
    """``<ctes> SELECT ...`` (after WITH) -> ``<extra ctes>, name AS (SELECT ...)`` minus the
    shared members CTEs, which the timeline defines once."""
    head, select = standalone.rsplit("\nSELECT ", 1)
    extra = head.split("known_members AS (SELECT member_id FROM members_clean WHERE member_id IS NOT NULL)", 1)[1]
    return extra + f",\n{name} AS (SELECT " + select + ")"


TIMELINE = (
    _as_cte(_SURVEYS, "surveys_clean")
    + _as_cte(_CLAIMS, "claims_clean")
    + _as_cte(_PHARMACY, "pharmacy_clean")
    + """,
events AS (
  SELECT member_id, 'digital' AS event_type, interaction_timestamp AS event_timestamp,
    interaction_type AS event_subtype, outcome AS event_outcome, is_failure AS is_negative_event,
    CAST(NULL AS VARCHAR) AS event_details, interaction_id AS source_id
  FROM digital_clean
  UNION ALL
  SELECT member_id, 'call', call_timestamp, call_topic, sentiment_clean,
    coalesce(sentiment_clean = 'negative', false),
    'Handle Time: ' || CAST(handle_time_minutes AS VARCHAR) || ' min', call_id
  FROM calls_clean
  UNION ALL
  SELECT member_id, 'survey', timezone('UTC', CAST(survey_date AS TIMESTAMP)), survey_type, nps_category,
    coalesce(nps_category = 'Detractor', false), 'NPS: ' || CAST(nps_score AS VARCHAR), survey_id
  FROM surveys_clean
  UNION ALL
  SELECT member_id, 'claim', timezone('UTC', CAST(claim_date AS TIMESTAMP)), claim_type, status,
    coalesce(status = 'Denied', false), 'Amount: $' || CAST(claim_amount AS VARCHAR), claim_id
  FROM claims_clean
  UNION ALL
  SELECT member_id, 'pharmacy', timezone('UTC', CAST(fill_date AS TIMESTAMP)), drug_name,
    CASE WHEN denied_flag THEN 'Denied' ELSE 'Filled' END, denied_flag,
    'Copay: $' || CAST(copay_amount AS VARCHAR), rx_id
  FROM pharmacy_clean),
known_events AS (
  SELECT e.*, m.plan_type, m.segment, m.tenure_bucket, m.age_group, m.state
  FROM events e JOIN members_clean m ON e.member_id = m.member_id),
timeline AS (
  SELECT member_id, event_type, event_timestamp, event_subtype, event_outcome, is_negative_event,
    event_details, plan_type, segment, tenure_bucket, age_group, state,
    CAST(row_number() OVER w AS INTEGER) AS event_sequence,
    (epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w)) / 3600.0 AS time_since_last_event_hours,
    CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
  FROM known_events
  WINDOW w AS (PARTITION BY member_id
               ORDER BY event_timestamp ASC NULLS FIRST, event_type ASC, source_id ASC NULLS FIRST))"""
)

DIGITAL_CALL_LEAKAGE_SQL = "WITH " + SILVER + LEAKAGE_MART + "\nSELECT * FROM leakage"

REPEAT_CALLS_ANALYSIS_SQL = "WITH " + SILVER + DEMAND_MART + "\nSELECT * FROM demand"

TOPIC_TREND_SQL = "WITH " + SILVER + TREND + "\nSELECT call_topic, recent_volume, older_volume, trend_7d FROM topic_trend"

TOP_OPPORTUNITIES_SQL = "WITH " + SILVER + OPPORTUNITIES + """
SELECT opportunity_rank, call_topic, call_volume, avoidable_calls, avoidable_calls_pct, estimated_savings,
  total_cost, avg_handle_time, negative_sentiment_pct, trend_7d, primary_lever
FROM opportunities"""

EXECUTIVE_KPIS_SQL = "WITH " + SILVER + KPIS + "\nSELECT * FROM kpis"

MEMBER_JOURNEY_TIMELINE_SQL = "WITH " + SILVER + TIMELINE + "\nSELECT * FROM timeline"

CURRENT_WEEK_LEAKAGE_SQL = "WITH " + SILVER + LEAKAGE_MART + """
SELECT call_topic, plan_type, sum(leakage_count) AS total_leakage, CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost,
  avg(avg_handle_time) AS avg_handle_time
FROM leakage WHERE call_date >= __AS_OF__ - 7
GROUP BY call_topic, plan_type"""

TRENDING_UP_OPPORTUNITIES_SQL = "WITH " + SILVER + OPPORTUNITIES + """
SELECT opportunity_rank, call_topic, call_volume, avoidable_calls, avoidable_calls_pct, estimated_savings,
  total_cost, avg_handle_time, negative_sentiment_pct, trend_7d, primary_lever
FROM opportunities WHERE trend_7d > 10"""

HIGH_RISK_SEGMENTS_SQL = "WITH " + SILVER + DEMAND_MART + """
SELECT plan_type, segment, count(*) AS call_count, avg(repeat_call_rate) AS avg_repeat_rate,
  avg(negative_sentiment_pct) AS avg_negative_pct, CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost
FROM demand GROUP BY plan_type, segment
HAVING avg(repeat_call_rate) > 30 OR avg(negative_sentiment_pct) > 40"""
