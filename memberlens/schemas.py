"""The seven source feeds: fixed column order, types and business keys.

Feeds land as headed CSV files whose columns bind by position to these
schemas. Bronze tables add the two lineage columns at the end.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, D, B = StringType(), IntegerType(), DoubleType(), BooleanType()
DT, TS = DateType(), TimestampType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


FEED_SCHEMAS: dict[str, StructType] = {
    "members": _schema(
        ("member_id", S), ("age", I), ("gender", S), ("plan_type", S),
        ("tenure_months", I), ("segment", S), ("state", S), ("zip_code", S),
        ("join_date", DT),
    ),
    "claims": _schema(
        ("claim_id", S), ("member_id", S), ("claim_date", DT), ("claim_type", S),
        ("claim_amount", D), ("status", S), ("approval_time_days", I),
        ("denial_reason", S),
    ),
    "call_center": _schema(
        ("call_id", S), ("member_id", S), ("call_date", DT), ("call_timestamp", TS),
        ("call_topic", S), ("handle_time_minutes", D), ("sentiment", S),
        ("is_repeat_call", B), ("prior_digital_attempt", B), ("transferred", B),
        ("resolved", B),
    ),
    "digital_interactions": _schema(
        ("interaction_id", S), ("member_id", S), ("interaction_date", DT),
        ("interaction_timestamp", TS), ("interaction_type", S), ("outcome", S),
        ("failure_reason", S), ("session_duration_seconds", I),
    ),
    "surveys": _schema(
        ("survey_id", S), ("member_id", S), ("survey_date", DT), ("nps_score", I),
        ("csat_score", I), ("effort_score", I), ("feedback_text", S),
        ("survey_type", S),
    ),
    "pharmacy": _schema(
        ("rx_id", S), ("member_id", S), ("fill_date", DT), ("drug_name", S),
        ("copay_amount", D), ("days_supply", I), ("pharmacy_type", S),
        ("denied_flag", B), ("denied_reason", S),
    ),
    "enrollment": _schema(
        ("enrollment_id", S), ("member_id", S), ("enrollment_date", DT),
        ("plan_type", S), ("premium_amount", D), ("change_type", S),
        ("change_reason", S),
    ),
}

# Business key of each feed: one current row per key value in silver.
FEED_KEYS: dict[str, str] = {
    "members": "member_id",
    "claims": "claim_id",
    "call_center": "call_id",
    "digital_interactions": "interaction_id",
    "surveys": "survey_id",
    "pharmacy": "rx_id",
    "enrollment": "enrollment_id",
}

# Main event time of each feed, used for partitioning and clustering.
FEED_DATES: dict[str, str] = {
    "members": "join_date",
    "claims": "claim_date",
    "call_center": "call_date",
    "digital_interactions": "interaction_date",
    "surveys": "survey_date",
    "pharmacy": "fill_date",
    "enrollment": "enrollment_date",
}

FEEDS: tuple[str, ...] = tuple(FEED_SCHEMAS)
FACT_FEEDS: tuple[str, ...] = tuple(f for f in FEEDS if f != "members")

LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file")
PROCESSED_COLUMN = "silver_processed_timestamp"


def bronze_schema(feed: str) -> StructType:
    """Feed columns followed by the two lineage columns."""
    fields = list(FEED_SCHEMAS[feed].fields)
    fields += [StructField("ingestion_timestamp", TS, True), StructField("source_file", S, True)]
    return StructType(fields)


# Silver table name of each feed.
SILVER_TABLES: dict[str, str] = {feed: f"{feed}_clean" for feed in FEEDS}
BRONZE_TABLES: dict[str, str] = {feed: f"{feed}_raw" for feed in FEEDS}
