"""Reference SQL (DuckDB dialect) for the data-quality checks, over the bronze feeds
registered as views under their feed names."""

from __future__ import annotations

from memberlens.plans.gold_sql import SILVER
from memberlens.plans import silver_sql as S
from memberlens.plans.silver_sql import MEMBERS_CLEAN

FEEDS = ["members", "claims", "call_center", "digital_interactions", "surveys", "pharmacy", "enrollment"]
FEED_COLUMNS = {
    "members": ["member_id", "age", "gender", "plan_type", "tenure_months", "segment", "state", "zip_code",
                "join_date"],
    "claims": ["claim_id", "member_id", "claim_date", "claim_type", "claim_amount", "status",
               "approval_time_days", "denial_reason"],
    "call_center": ["call_id", "member_id", "call_date", "call_timestamp", "call_topic", "handle_time_minutes",
                    "sentiment", "is_repeat_call", "prior_digital_attempt", "transferred", "resolved"],
    "digital_interactions": ["interaction_id", "member_id", "interaction_date", "interaction_timestamp",
                             "interaction_type", "outcome", "failure_reason", "session_duration_seconds"],
    "surveys": ["survey_id", "member_id", "survey_date", "nps_score", "csat_score", "effort_score",
                "feedback_text", "survey_type"],
    "pharmacy": ["rx_id", "member_id", "fill_date", "drug_name", "copay_amount", "days_supply", "pharmacy_type",
                 "denied_flag", "denied_reason"],
    "enrollment": ["enrollment_id", "member_id", "enrollment_date", "plan_type", "premium_amount", "change_type",
                   "change_reason"],
}
FEED_COLUMNS = {t: cols + ["ingestion_timestamp", "source_file"] for t, cols in FEED_COLUMNS.items()}

INGESTION_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, count(*) AS total_records, count(DISTINCT ingestion_timestamp) AS ingestion_batches, "
    f"count(DISTINCT source_file) AS source_files FROM {t}"
    for t in FEEDS
)

ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in FEEDS)

def _null_counts(table: str) -> str:
    cols = FEED_COLUMNS[table]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) AS total_rows FROM {table}"
        for c in cols
    )


NULL_PROFILE_SQL = (
    "SELECT table_name, column_name, null_count, total_rows, CAST(100 AS DOUBLE) * null_count / total_rows AS null_pct\n"
    "FROM (\n" + "\nUNION ALL\n".join(_null_counts(t) for t in FEEDS) + ")\nWHERE null_count > 0"
)

LEAKAGE_CHECK_SQL = "WITH " + SILVER + """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE is_digital_leakage) AS leaked_rows,
  (SELECT count(*) FROM (SELECT DISTINCT call_id FROM calls_clean WHERE is_digital_leakage)) AS leaked_calls,
  (SELECT count(*) FROM (SELECT DISTINCT call_id FROM calls_clean)) AS total_calls
FROM calls_clean"""


def _fact_check(feed: str, cte: str) -> str:
    return f"""
SELECT '{feed}' AS feed, count(*) AS current_rows,
  count(*) FILTER (WHERE member_id IS NULL) AS null_member_rows,
  count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM known_members))
    AS orphan_rows,
  count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL
                                    AND member_id NOT IN (SELECT member_id FROM known_members)) AS orphan_members
FROM {cte}"""


_FACT_CTES = {
    "claims": (S.CLAIMS_CURRENT, "claims_cur"),
    "call_center": (S.CALLS_CURRENT, "calls_cur"),
    "digital_interactions": (S.DIGITAL_CURRENT, "digital_cur"),
    "surveys": (S.SURVEYS_CURRENT, "surveys_cur"),
    "pharmacy": (S.PHARMACY_CURRENT, "pharmacy_cur"),
    "enrollment": (S.ENROLLMENT_CURRENT, "enrollment_cur"),
}

MEMBER_REFERENCE_CHECK_SQL = (
    "WITH " + MEMBERS_CLEAN.replace("__PROCESSED_AT__", "current_timestamp")
    + "".join("," + cte for cte, _ in _FACT_CTES.values())
    + "\n" + "\nUNION ALL".join(_fact_check(f, name) for f, (_, name) in _FACT_CTES.items())
)

FEED_VALIDATION_SQL = "WITH " + MEMBERS_CLEAN.replace("__PROCESSED_AT__", "current_timestamp") + """,
checked AS (
  SELECT call_id, source_file, ingestion_timestamp,
    list_filter([
      CASE WHEN call_id IS NULL THEN 'null_key' END,
      CASE WHEN member_id IS NULL THEN 'null_member' END,
      CASE WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM known_members)
           THEN 'unknown_member' END,
      CASE WHEN call_timestamp IS NULL THEN 'null_time' END,
      CASE WHEN sentiment IS NOT NULL AND lower(trim(sentiment)) NOT IN ('positive', 'neutral', 'negative')
           THEN 'bad_sentiment' END], lambda x: x IS NOT NULL) AS reasons
  FROM call_center)
SELECT * FROM checked WHERE len(reasons) > 0"""
