"""Reference SQL (DuckDB dialect) for the executive questions, dashboard series and
checks built on the gold layer, over the bronze feeds registered as views.

``__AS_OF__`` is the report date (``CURRENT_DATE`` unless a test fixes it).
round1 is written as floor arithmetic and money as ``format('{:,.0f}')`` so
both engines agree digit for digit.
"""

from __future__ import annotations

from memberlens.plans.gold_sql import DEMAND_MART, KPIS, LEAKAGE_MART, OPPORTUNITIES, SILVER, TIMELINE
from memberlens.plans.silver_sql import CLEAN_CALLS_LATEST_SQL


def round1(x: str) -> str:
    """Round to one decimal, halves away from zero."""
    return (f"(CASE WHEN ({x}) < 0 THEN -CAST(floor(-({x}) * 10 + 0.5 + 1e-9) AS BIGINT) "
            f"ELSE CAST(floor(({x}) * 10 + 0.5 + 1e-9) AS BIGINT) END / 10)")


def money(x: str) -> str:
    return f"('$' || format('{{:,.0f}}', {x}))"


IN_WINDOW = "call_date >= __AS_OF__ - 30"

TOP_JOURNEYS_SQL = "WITH " + SILVER + OPPORTUNITIES + f"""
SELECT opportunity_rank, call_topic AS journey, call_volume AS total_calls, avoidable_calls,
  {round1('avoidable_calls_pct')} AS avoidable_pct,
  {money('estimated_savings')} AS estimated_savings,
  {money('total_cost')} AS total_cost,
  {round1('avg_handle_time')} AS avg_handle_time_min,
  {round1('negative_sentiment_pct')} AS negative_sentiment_pct,
  {round1('trend_7d')} AS trend_7d_pct,
  primary_lever AS recommended_action
FROM opportunities WHERE opportunity_rank <= 3"""

AVOIDABLE_COST_TOP_JOURNEYS_SQL = TOP_JOURNEYS_SQL

SAVINGS_BRIEF_SQL = "WITH " + SILVER + OPPORTUNITIES + """
SELECT opportunity_rank, call_topic, estimated_savings, avoidable_calls, primary_lever, trend_7d,
  CASE WHEN trend_7d > 0 THEN 'up (urgent)' WHEN trend_7d < 0 THEN 'down' ELSE 'stable' END AS trend_label,
  sum(estimated_savings) OVER () AS combined_savings
FROM opportunities WHERE opportunity_rank <= 3"""

OPPORTUNITY_BOARD_SQL = "WITH " + SILVER + OPPORTUNITIES + """
SELECT opportunity_rank, call_topic, call_volume, avoidable_calls_pct, estimated_savings, primary_lever
FROM opportunities WHERE opportunity_rank <= 10"""

SAVINGS_SCENARIOS_SQL = "WITH " + SILVER + OPPORTUNITIES + """,
span AS (SELECT max(call_date) - min(call_date) + 1 AS days FROM calls_clean),
cuts AS (SELECT unnest([5, 10]) AS reduction_pct)
SELECT o.opportunity_rank, CAST(c.reduction_pct AS INTEGER) AS reduction_pct, o.call_topic,
  o.estimated_savings * c.reduction_pct / 100.0 AS near_term_savings,
  o.estimated_savings * c.reduction_pct / 100.0 * 365 / NULLIF(s.days, 0) AS annualized_savings
FROM opportunities o, cuts c, span s"""

SEGMENT_SUMMARY = f""",
segments AS (
  SELECT segment, plan_type, tenure_bucket,
    CAST(sum(total_calls) AS BIGINT) AS total_calls, CAST(sum(negative_calls) AS BIGINT) AS negative_calls,
    avg(negative_sentiment_pct) AS avg_negative_pct, avg(repeat_call_rate) AS avg_repeat_rate,
    CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost
  FROM demand WHERE {IN_WINDOW}
  GROUP BY segment, plan_type, tenure_bucket
  HAVING avg(negative_sentiment_pct) > 30)"""

NEGATIVE_SEGMENTS_SQL = "WITH " + SILVER + DEMAND_MART + SEGMENT_SUMMARY + f"""
SELECT segment, plan_type, tenure_bucket, total_calls, negative_calls,
  {round1('avg_negative_pct')} AS avg_negative_pct, {round1('avg_repeat_rate')} AS avg_repeat_rate,
  {money('total_cost')} AS total_cost
FROM segments
ORDER BY avg_negative_pct DESC, total_calls DESC, segment ASC NULLS FIRST, plan_type ASC NULLS FIRST,
  tenure_bucket ASC NULLS FIRST
LIMIT 10"""

SEGMENT_ACTIONS_SQL = "WITH " + SILVER + DEMAND_MART + SEGMENT_SUMMARY + """
SELECT segment, plan_type, tenure_bucket, total_calls, negative_calls, avg_negative_pct, avg_repeat_rate,
  total_cost, avg_repeat_rate > 30 AS needs_root_cause_review, avg_negative_pct > 40 AS needs_intervention
FROM segments
ORDER BY avg_negative_pct DESC, segment ASC NULLS FIRST, plan_type ASC NULLS FIRST, tenure_bucket ASC NULLS FIRST
LIMIT 5"""

SEGMENT_HEALTH_SQL = "WITH " + SILVER + DEMAND_MART + f"""
SELECT segment, plan_type, CAST(sum(total_calls) AS BIGINT) AS total_calls,
  avg(repeat_call_rate) AS avg_repeat_rate, avg(negative_sentiment_pct) AS avg_negative_pct
FROM demand WHERE {IN_WINDOW}
GROUP BY segment, plan_type"""

TYPED_LEAKAGE = f"(SELECT * FROM leakage WHERE {IN_WINDOW} AND failed_interaction_type IS NOT NULL)"

LEAKING_JOURNEYS_SQL = "WITH " + SILVER + LEAKAGE_MART + f"""
SELECT digital_journey, resulting_call_topic, total_leakage_calls, {money('cost')} AS total_cost,
  {round1('aht')} AS avg_handle_time_min, {round1('neg')} AS avg_negative_pct, months_active
FROM (
  SELECT failed_interaction_type AS digital_journey, call_topic AS resulting_call_topic,
    CAST(sum(leakage_count) AS BIGINT) AS total_leakage_calls, CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS cost,
    avg(avg_handle_time) AS aht, avg(negative_sentiment_pct) AS neg,
    count(DISTINCT year_month) AS months_active
  FROM {TYPED_LEAKAGE} GROUP BY failed_interaction_type, call_topic)
ORDER BY total_leakage_calls DESC, digital_journey ASC NULLS FIRST, resulting_call_topic ASC NULLS FIRST
LIMIT 15"""

LEAKAGE_SUMMARY_SQL = "WITH " + SILVER + LEAKAGE_MART + KPIS + f""",
summary AS (
  SELECT CAST(sum(leakage_count) AS BIGINT) AS total_leakage, CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost,
    avg(avg_handle_time) AS avg_handle_time,
    count(DISTINCT failed_interaction_type) AS unique_failure_types,
    count(DISTINCT call_topic) AS unique_call_topics
  FROM {TYPED_LEAKAGE}),
window_calls AS (SELECT sum(total_calls) AS calls FROM kpis WHERE {IN_WINDOW})
SELECT total_leakage, total_cost, avg_handle_time, unique_failure_types, unique_call_topics,
  CAST(100 AS DOUBLE) * total_leakage / NULLIF(calls, 0) AS leakage_rate
FROM summary, window_calls"""

TOP_FAILURE_TYPES_SQL = "WITH " + SILVER + LEAKAGE_MART + f"""
SELECT failed_interaction_type, CAST(sum(leakage_count) AS BIGINT) AS leakage_count, CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost
FROM {TYPED_LEAKAGE} GROUP BY failed_interaction_type
ORDER BY leakage_count DESC, failed_interaction_type ASC
LIMIT 5"""

LEAKAGE_FLOWS_SQL = "WITH " + SILVER + LEAKAGE_MART + f"""
SELECT failed_interaction_type, call_topic, CAST(sum(leakage_count) AS BIGINT) AS leakage_count,
  CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost
FROM {TYPED_LEAKAGE} GROUP BY failed_interaction_type, call_topic
ORDER BY leakage_count DESC, failed_interaction_type ASC NULLS FIRST, call_topic ASC NULLS FIRST
LIMIT 10"""

ABANDONMENT_GROUPS = """,
win AS (SELECT * FROM timeline WHERE event_date >= __AS_OF__ - __LOOKBACK__),
pairs AS (
  SELECT a.member_id, a.event_subtype AS abandoned_journey, c.event_subtype AS call_topic,
    (epoch(c.event_timestamp) - epoch(a.event_timestamp)) / 60.0 AS gap_minutes
  FROM win a JOIN win c
    ON a.member_id = c.member_id
   AND a.event_type = 'digital' AND a.event_outcome = 'abandoned' AND c.event_type = 'call'
   AND a.event_timestamp < c.event_timestamp
   AND c.event_timestamp <= a.event_timestamp + INTERVAL 2 HOUR),
groups AS (
  SELECT abandoned_journey, call_topic, count(*) AS occurrence_count, avg(gap_minutes) AS avg_minutes,
    count(DISTINCT member_id) AS unique_members
  FROM pairs GROUP BY abandoned_journey, call_topic HAVING count(*) >= 10)"""

ABANDONMENT_TO_CALL_SQL = "WITH " + SILVER + TIMELINE + ABANDONMENT_GROUPS + f"""
SELECT abandoned_journey, call_topic, occurrence_count, {round1('avg_minutes')} AS avg_time_to_call_minutes,
  unique_members
FROM groups
ORDER BY occurrence_count DESC, abandoned_journey ASC NULLS FIRST, call_topic ASC NULLS FIRST
LIMIT 15"""

ABANDONMENT_HOTSPOTS_SQL = "WITH " + SILVER + TIMELINE + ABANDONMENT_GROUPS + """
SELECT abandoned_journey, call_topic, occurrence_count, avg_minutes
FROM groups
ORDER BY occurrence_count DESC, abandoned_journey ASC NULLS FIRST, call_topic ASC NULLS FIRST
LIMIT 10"""

DENIAL_FOLLOWUP_CALLS_SQL = "WITH " + SILVER + TIMELINE + """
SELECT a.event_subtype AS claim_type, c.event_subtype AS call_topic, count(*) AS occurrence_count,
  count(DISTINCT a.member_id) AS unique_members,
  avg((epoch(c.event_timestamp) - epoch(a.event_timestamp)) / 3600.0) AS avg_hours_to_call
FROM timeline a JOIN timeline c
  ON a.member_id = c.member_id
 AND a.event_type = 'claim' AND a.event_outcome = 'Denied' AND c.event_type = 'call'
 AND a.event_timestamp < c.event_timestamp
 AND c.event_timestamp <= a.event_timestamp + INTERVAL 7 DAY
GROUP BY a.event_subtype, c.event_subtype"""

TENURE_COMPARISON_SQL = "WITH " + SILVER + DEMAND_MART + f"""
SELECT tenure_bucket, CAST(sum(total_calls) AS BIGINT) AS total_calls,
  {round1('avg(repeat_call_rate)')} AS avg_repeat_rate,
  {round1('avg(negative_sentiment_pct)')} AS avg_negative_pct,
  {round1('avg(resolution_rate)')} AS avg_resolution_rate,
  {money('CAST(sum(CAST(total_cost AS DECIMAL(24,6))) AS DOUBLE)')} AS total_cost,
  CAST(CASE tenure_bucket WHEN '0-6 months' THEN 1 WHEN '6-12 months' THEN 2 WHEN '1-2 years' THEN 3
       WHEN '2-3 years' THEN 4 WHEN '3+ years' THEN 5 END AS INTEGER) AS sort_order
FROM demand WHERE {IN_WINDOW}
GROUP BY tenure_bucket"""

TENURE_GAP_SQL = "WITH " + SILVER + DEMAND_MART + f""",
w AS (SELECT * FROM demand WHERE {IN_WINDOW}),
c AS (
  SELECT
    avg(repeat_call_rate) FILTER (WHERE tenure_bucket = '0-6 months') AS new_repeat_rate,
    avg(repeat_call_rate) FILTER (WHERE tenure_bucket = '3+ years') AS tenured_repeat_rate,
    avg(negative_sentiment_pct) FILTER (WHERE tenure_bucket = '0-6 months') AS new_negative_pct,
    avg(negative_sentiment_pct) FILTER (WHERE tenure_bucket = '3+ years') AS tenured_negative_pct,
    CAST(sum(CAST(total_cost AS DECIMAL(24,6))) FILTER (WHERE tenure_bucket = '0-6 months') AS DOUBLE)
      / NULLIF(sum(total_calls) FILTER (WHERE tenure_bucket = '0-6 months'), 0) AS new_cost_per_call,
    CAST(sum(CAST(total_cost AS DECIMAL(24,6))) FILTER (WHERE tenure_bucket = '3+ years') AS DOUBLE)
      / NULLIF(sum(total_calls) FILTER (WHERE tenure_bucket = '3+ years'), 0) AS tenured_cost_per_call,
    count(*) FILTER (WHERE tenure_bucket = '0-6 months') AS n_new,
    count(*) FILTER (WHERE tenure_bucket = '3+ years') AS n_old
  FROM w)
SELECT new_repeat_rate, tenured_repeat_rate, new_repeat_rate - tenured_repeat_rate AS repeat_gap,
  new_negative_pct, tenured_negative_pct, new_negative_pct - tenured_negative_pct AS negative_gap,
  new_cost_per_call, tenured_cost_per_call, new_cost_per_call - tenured_cost_per_call AS cost_gap,
  new_repeat_rate - tenured_repeat_rate > 5 AS repeat_gap_flag,
  new_negative_pct - tenured_negative_pct > 5 AS negative_gap_flag,
  new_cost_per_call - tenured_cost_per_call > 2 AS cost_gap_flag,
  (new_repeat_rate - tenured_repeat_rate > 5) OR (new_negative_pct - tenured_negative_pct > 5) AS onboarding_advice
FROM c WHERE n_new > 0 AND n_old > 0"""

WEEKLY_KPIS_SQL = "WITH " + SILVER + KPIS + f"""
SELECT call_date, total_calls, {round1('repeat_call_pct')} AS repeat_call_pct,
  {round1('negative_emotion_pct')} AS negative_emotion_pct,
  {round1('digital_success_rate')} AS digital_success_rate,
  {round1('digital_leakage_rate')} AS digital_leakage_rate,
  {round1('avg_handle_time')} AS avg_handle_time_min,
  {money('estimated_daily_call_cost')} AS daily_cost, top_3_topics
FROM kpis WHERE call_date >= __AS_OF__ - 7"""

LATEST_KPIS_SQL = "WITH " + SILVER + KPIS + """
SELECT * FROM kpis WHERE call_date = (SELECT max(call_date) FROM kpis)"""

HEALTH_STATUS_SQL = "WITH " + SILVER + KPIS + """
SELECT call_date,
  repeat_call_pct,
  CASE WHEN repeat_call_pct > 25 THEN 'ALERT' WHEN repeat_call_pct > 20 THEN 'WATCH' ELSE 'GOOD' END AS repeat_status,
  negative_emotion_pct,
  CASE WHEN negative_emotion_pct > 35 THEN 'ALERT' WHEN negative_emotion_pct > 25 THEN 'WATCH' ELSE 'GOOD' END
    AS negative_status,
  digital_success_rate,
  CASE WHEN digital_success_rate < 70 THEN 'ALERT' WHEN digital_success_rate < 80 THEN 'WATCH' ELSE 'GOOD' END
    AS digital_status
FROM kpis"""

KPI_TREND_SQL = "WITH " + SILVER + KPIS + """
SELECT call_date, total_calls, repeat_call_pct, negative_emotion_pct, digital_success_rate, estimated_daily_call_cost
FROM kpis WHERE call_date >= __AS_OF__ - 30"""

KPI_ALERTS_SQL = "WITH " + SILVER + KPIS + """,
prev AS (SELECT *, lag(avg_cost_7day) OVER (ORDER BY call_date ASC NULLS FIRST) AS p FROM kpis)
SELECT call_date,
  coalesce(avg_handle_time > 15, false) AS handle_time_alert,
  coalesce(digital_leakage_rate > 45, false) AS leakage_alert,
  CASE WHEN p <> 0 THEN CAST(100 AS DOUBLE) * (avg_cost_7day - p) / p END AS cost_trend_pct,
  coalesce(CASE WHEN p <> 0 THEN CAST(100 AS DOUBLE) * (avg_cost_7day - p) / p END > 10, false) AS cost_alert
FROM prev"""

CALENDAR_KPI_AVERAGE_SQL = "WITH " + SILVER + KPIS + """
SELECT call_date,
  avg(total_calls) OVER w AS avg_calls_7day_calendar,
  avg(estimated_daily_call_cost) OVER w AS avg_cost_7day_calendar,
  count(*) OVER w AS days_in_frame
FROM kpis WHERE call_date IS NOT NULL
WINDOW w AS (ORDER BY call_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

COSTLIEST_TOPICS_SQL = "WITH " + SILVER + """
SELECT call_topic, CAST(sum(CAST(estimated_call_cost AS DECIMAL(24,6))) AS DOUBLE) AS total_cost, count(*) AS call_count
FROM calls_clean GROUP BY call_topic
ORDER BY total_cost DESC NULLS LAST, call_topic ASC NULLS FIRST
LIMIT 10"""

DIGITAL_OUTCOMES_SQL = "WITH " + SILVER + """
SELECT interaction_type, outcome, count(*) AS interaction_count
FROM digital_clean GROUP BY interaction_type, outcome"""

MEMBER_PLAYBACK_SQL = "WITH " + SILVER + TIMELINE + """
SELECT event_sequence, event_type, event_timestamp, event_outcome
FROM timeline WHERE member_id = 'M00000001' AND event_sequence <= 50"""

TENURE_DISTRIBUTION_SQL = "WITH " + SILVER + """
SELECT tenure_bucket, count(*) AS member_count FROM members_clean GROUP BY tenure_bucket"""

MEMBER_CHANNEL_SUMMARY_SQL = "WITH " + SILVER + TIMELINE + """
SELECT member_id,
  count(*) FILTER (WHERE event_type = 'digital') AS digital_events,
  count(*) FILTER (WHERE event_type = 'call') AS call_events,
  count(*) FILTER (WHERE event_type = 'survey') AS survey_events,
  count(*) FILTER (WHERE event_type = 'claim') AS claim_events,
  count(*) FILTER (WHERE event_type = 'pharmacy') AS pharmacy_events,
  count(*) FILTER (WHERE is_negative_event) AS negative_events,
  min(event_timestamp) AS first_event_time,
  max(event_timestamp) AS last_event_time
FROM timeline GROUP BY member_id"""

REPEAT_CALL_COST_SQL = (
    "WITH latest_calls AS (" + CLEAN_CALLS_LATEST_SQL.replace("__PROCESSED_AT__", "current_timestamp") + """),
ordered AS (
  SELECT call_id, member_id, call_topic, call_timestamp,
    row_number() OVER w AS seq, lag(call_timestamp) OVER w AS prev_ts
  FROM latest_calls
  WINDOW w AS (PARTITION BY member_id, call_topic ORDER BY call_timestamp ASC NULLS FIRST, call_id ASC NULLS FIRST)),
flags AS (
  SELECT call_id, coalesce(member_id IS NOT NULL AND call_topic IS NOT NULL AND seq > 1
    AND (epoch_us(call_timestamp) - epoch_us(prev_ts)) / 3.6e9 <= 7 * 24.0, false) AS rep
  FROM ordered)
SELECT c.call_topic, c.tenure_bucket, count(*) AS total_calls,
  count(*) FILTER (WHERE f.rep) AS detected_repeat_calls,
  CAST(sum(CAST(CASE WHEN f.rep THEN c.estimated_call_cost END AS DECIMAL(24,6))) AS DOUBLE) AS repeat_cost,
  CAST(100 AS DOUBLE) * count(*) FILTER (WHERE f.rep) / count(*) AS repeat_share_pct
FROM latest_calls c JOIN flags f ON c.call_id IS NOT DISTINCT FROM f.call_id
GROUP BY c.call_topic, c.tenure_bucket""")
