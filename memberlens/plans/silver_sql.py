"""Reference SQL (DuckDB dialect) for the silver queries, over the bronze feeds
registered as views under their feed names.

The tests run these next to the Spark queries and compare the results.
``__PROCESSED_AT__`` stands for the processing time of the run; the tests
replace it with the same fixed value they pass to the Spark query.
"""

from __future__ import annotations

def current_cte(name: str, table: str, key: str, others: list[str]) -> str:
    """CTE ``name``: the current row per ``key`` of ``table`` (latest load, ties to the
    greatest other columns left to right, NULL lowest; NULL keys form one key)."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return (f"\n{name} AS (\n  SELECT * EXCLUDE (_rn) FROM (\n    SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY ingestion_timestamp DESC NULLS LAST, {order}, source_file DESC NULLS LAST) AS _rn\n"
            f"    FROM {table}) WHERE _rn = 1)")


MEMBERS_CURRENT = current_cte("members_cur", "members", "member_id", [
    "age", "gender", "plan_type", "tenure_months", "segment", "state", "zip_code", "join_date"])
CLAIMS_CURRENT = current_cte("claims_cur", "claims", "claim_id", [
    "member_id", "claim_date", "claim_type", "claim_amount", "status", "approval_time_days", "denial_reason"])
CALLS_CURRENT = current_cte("calls_cur", "call_center", "call_id", [
    "member_id", "call_date", "call_timestamp", "call_topic", "handle_time_minutes", "sentiment",
    "is_repeat_call", "prior_digital_attempt", "transferred", "resolved"])
DIGITAL_CURRENT = current_cte("digital_cur", "digital_interactions", "interaction_id", [
    "member_id", "interaction_date", "interaction_timestamp", "interaction_type", "outcome", "failure_reason",
    "session_duration_seconds"])
SURVEYS_CURRENT = current_cte("surveys_cur", "surveys", "survey_id", [
    "member_id", "survey_date", "nps_score", "csat_score", "effort_score", "feedback_text", "survey_type"])
PHARMACY_CURRENT = current_cte("pharmacy_cur", "pharmacy", "rx_id", [
    "member_id", "fill_date", "drug_name", "copay_amount", "days_supply", "pharmacy_type", "denied_flag",
    "denied_reason"])
ENROLLMENT_CURRENT = current_cte("enrollment_cur", "enrollment", "enrollment_id", [
    "member_id", "enrollment_date", "plan_type", "premium_amount", "change_type", "change_reason"])

MEMBERS_CLEAN = MEMBERS_CURRENT + """,
members_clean AS (
  SELECT *, __PROCESSED_AT__ AS silver_processed_timestamp,
    CASE WHEN tenure_months < 6 THEN '0-6 months' WHEN tenure_months < 12 THEN '6-12 months'
         WHEN tenure_months < 24 THEN '1-2 years' WHEN tenure_months < 36 THEN '2-3 years'
         ELSE '3+ years' END AS tenure_bucket,
    CASE WHEN age < 65 THEN 'Under 65' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84'
         ELSE '85+' END AS age_group,
    (age IS NOT NULL AND gender IS NOT NULL AND plan_type IS NOT NULL AND state IS NOT NULL)
      AS is_complete_profile,
    join_date AS member_since_date
  FROM members_cur),
known_members AS (SELECT member_id FROM members_clean WHERE member_id IS NOT NULL)"""

MEMBER_EXISTS = "(member_id IS NOT NULL AND member_id IN (SELECT member_id FROM known_members)) AS member_exists"

DIGITAL_CLEAN = """,""" + DIGITAL_CURRENT + """,
digital_clean AS (
  SELECT *, __PROCESSED_AT__ AS silver_processed_timestamp,
    """ + MEMBER_EXISTS + """,
    lower(trim(outcome)) AS outcome_clean,
    lower(trim(outcome)) IN ('failure', 'abandoned') AS is_failure,
    CASE WHEN session_duration_seconds < 60 THEN 'Quick (<1 min)'
         WHEN session_duration_seconds < 300 THEN 'Normal (1-5 min)'
         WHEN session_duration_seconds < 600 THEN 'Long (5-10 min)'
         ELSE 'Very Long (>10 min)' END AS session_category,
    interaction_type IN ('bill_pay', 'id_card_download', 'claims_check') AS is_high_value_interaction,
    CAST(hour(timezone('UTC', interaction_timestamp)) AS INTEGER) AS interaction_hour,
    CAST(dayofweek(timezone('UTC', interaction_timestamp)) + 1 AS INTEGER) AS interaction_day_of_week
  FROM digital_cur)"""

CALLS_ENRICHED = """,""" + CALLS_CURRENT + """,
calls_enriched AS (
  SELECT c.*, __PROCESSED_AT__ AS silver_processed_timestamp, m.plan_type, m.segment, m.tenure_bucket,
    lower(trim(c.sentiment)) AS sentiment_clean,
    CASE WHEN c.handle_time_minutes < 5 THEN 'Quick (<5 min)'
         WHEN c.handle_time_minutes < 10 THEN 'Normal (5-10 min)'
         WHEN c.handle_time_minutes < 20 THEN 'Long (10-20 min)'
         ELSE 'Very Long (>20 min)' END AS handle_time_category,
    (c.handle_time_minutes > 20 OR lower(trim(c.sentiment)) = 'negative' OR c.is_repeat_call) AS is_high_cost_call,
    CAST(hour(timezone('UTC', c.call_timestamp)) AS INTEGER) AS call_hour,
    CAST(dayofweek(timezone('UTC', c.call_timestamp)) + 1 AS INTEGER) AS call_day_of_week,
    12.5 + 0.75 * c.handle_time_minutes AS estimated_call_cost
  FROM calls_cur c LEFT JOIN (SELECT * FROM members_clean WHERE member_id IS NOT NULL) m
    ON c.member_id = m.member_id),
failures AS (
  SELECT member_id, interaction_timestamp, interaction_id, interaction_type
  FROM digital_clean WHERE is_failure AND member_id IS NOT NULL)"""

# One row per call and matching failure.
CALLS_CLEAN = MEMBERS_CLEAN + DIGITAL_CLEAN + CALLS_ENRICHED + """,
calls_clean AS (
  SELECT c.* EXCLUDE (estimated_call_cost),
    (f.member_id IS NOT NULL) AS is_digital_leakage,
    f.interaction_type AS failed_interaction_type,
    c.estimated_call_cost
  FROM calls_enriched c LEFT JOIN failures f
    ON c.member_id = f.member_id
   AND f.interaction_timestamp < c.call_timestamp
   AND c.call_timestamp <= f.interaction_timestamp + INTERVAL 24 HOUR)"""

CLEAN_MEMBERS_SQL = "WITH " + MEMBERS_CLEAN + "\nSELECT * FROM members_clean"

CLEAN_DIGITAL_SQL = "WITH " + MEMBERS_CLEAN + DIGITAL_CLEAN + "\nSELECT * FROM digital_clean"

CLEAN_CALLS_SQL = "WITH " + CALLS_CLEAN + "\nSELECT * FROM calls_clean"

CLEAN_CALLS_LATEST_SQL = "WITH " + MEMBERS_CLEAN + DIGITAL_CLEAN + CALLS_ENRICHED + """,
best AS (
  SELECT call_id, interaction_type, true AS hit FROM (
    SELECT c.call_id, f.interaction_type,
      row_number() OVER (PARTITION BY c.call_id
                         ORDER BY f.interaction_timestamp DESC, f.interaction_id DESC NULLS LAST) AS rn
    FROM calls_enriched c JOIN failures f
      ON c.member_id = f.member_id
     AND f.interaction_timestamp < c.call_timestamp
     AND c.call_timestamp <= f.interaction_timestamp + INTERVAL 24 HOUR) WHERE rn = 1)
SELECT c.* EXCLUDE (estimated_call_cost),
  coalesce(b.hit, false) AS is_digital_leakage,
  b.interaction_type AS failed_interaction_type,
  c.estimated_call_cost
FROM calls_enriched c LEFT JOIN best b ON c.call_id IS NOT DISTINCT FROM b.call_id"""

CLEAN_CLAIMS_SQL = "WITH " + MEMBERS_CLEAN + """,""" + CLAIMS_CURRENT + """
SELECT *, __PROCESSED_AT__ AS silver_processed_timestamp,
  """ + MEMBER_EXISTS + """,
  CASE WHEN claim_amount < 100 THEN 'Low (<$100)' WHEN claim_amount < 1000 THEN 'Medium ($100-$1K)'
       WHEN claim_amount < 10000 THEN 'High ($1K-$10K)' ELSE 'Very High (>$10K)' END AS claim_amount_category,
  coalesce(approval_time_days <= 2, false) AS is_fast_approval,
  coalesce(approval_time_days > 14, false) AS is_delayed_approval,
  strftime(claim_date, '%Y-%m') AS claim_year_month
FROM claims_cur"""

CLEAN_SURVEYS_SQL = "WITH " + MEMBERS_CLEAN + """,""" + SURVEYS_CURRENT + """
SELECT *, __PROCESSED_AT__ AS silver_processed_timestamp,
  """ + MEMBER_EXISTS + """,
  CASE WHEN nps_score >= 9 THEN 'Promoter' WHEN nps_score >= 7 THEN 'Passive' ELSE 'Detractor' END AS nps_category,
  CASE WHEN csat_score >= 4 THEN 'Satisfied' WHEN csat_score >= 3 THEN 'Neutral' ELSE 'Dissatisfied' END AS csat_category,
  CASE WHEN effort_score <= 2 THEN 'Low Effort' WHEN effort_score <= 4 THEN 'Medium Effort'
       ELSE 'High Effort' END AS effort_category,
  (nps_score >= 7 AND csat_score >= 3 AND effort_score <= 4) AS is_positive_experience
FROM surveys_cur"""

CLEAN_PHARMACY_SQL = "WITH " + MEMBERS_CLEAN + """,""" + PHARMACY_CURRENT + """
SELECT *, __PROCESSED_AT__ AS silver_processed_timestamp,
  """ + MEMBER_EXISTS + """,
  CASE WHEN copay_amount < 10 THEN 'Low (<$10)' WHEN copay_amount < 25 THEN 'Medium ($10-$25)'
       WHEN copay_amount < 50 THEN 'High ($25-$50)' ELSE 'Very High (>$50)' END AS copay_category,
  CASE WHEN days_supply = 30 THEN '30-day' WHEN days_supply = 60 THEN '60-day'
       WHEN days_supply = 90 THEN '90-day' ELSE 'Other' END AS supply_category,
  copay_amount > 50 AS is_high_value_drug,
  pharmacy_type = 'specialty' AS is_specialty
FROM pharmacy_cur"""

CLEAN_ENROLLMENT_SQL = "WITH " + MEMBERS_CLEAN + """,""" + ENROLLMENT_CURRENT + """
SELECT *, __PROCESSED_AT__ AS silver_processed_timestamp,
  """ + MEMBER_EXISTS + """,
  CASE WHEN premium_amount = 0 THEN 'Zero Premium' WHEN premium_amount < 100 THEN 'Low (<$100)'
       WHEN premium_amount < 200 THEN 'Medium ($100-$200)' ELSE 'High (>$200)' END AS premium_category,
  change_type = 'change' AS is_plan_change,
  strftime(enrollment_date, '%Y-%m') AS enrollment_year_month
FROM enrollment_cur"""

CALLS_CURRENT_ONLY = CALLS_CURRENT

CALL_SEQUENCE_SQL = "WITH " + CALLS_CURRENT_ONLY + """
SELECT call_id, member_id, call_topic, call_timestamp,
  CAST(row_number() OVER (PARTITION BY member_id, call_topic
                          ORDER BY call_timestamp ASC NULLS FIRST, call_id ASC NULLS FIRST) AS INTEGER) AS call_sequence
FROM calls_cur"""

DETECT_REPEAT_CALLS_SQL = "WITH " + CALLS_CURRENT_ONLY + """,
ordered AS (
  SELECT call_id, member_id, call_topic, call_timestamp,
    row_number() OVER w AS seq,
    lag(call_id) OVER w AS prev_id,
    lag(call_timestamp) OVER w AS prev_ts
  FROM calls_cur
  WINDOW w AS (PARTITION BY member_id, call_topic ORDER BY call_timestamp ASC NULLS FIRST, call_id ASC NULLS FIRST))
SELECT call_id,
  CASE WHEN member_id IS NOT NULL AND call_topic IS NOT NULL AND seq > 1 THEN prev_id END AS previous_call_id,
  CASE WHEN member_id IS NOT NULL AND call_topic IS NOT NULL AND seq > 1
       THEN (epoch_us(call_timestamp) - epoch_us(prev_ts)) / 3.6e9 END AS hours_since_previous,
  coalesce(member_id IS NOT NULL AND call_topic IS NOT NULL AND seq > 1
           AND (epoch_us(call_timestamp) - epoch_us(prev_ts)) / 3.6e9 <= 7 * 24.0, false) AS is_detected_repeat
FROM ordered"""
