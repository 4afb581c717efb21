"""Silver layer: one current, cleaned and enriched row per business key.

Every ``clean_*`` function maps bronze DataFrames to a silver DataFrame. The
current row of a key is chosen by :func:`dedup_latest`; raw and lineage
columns pass through unchanged and derived columns follow them.

Joins to members read a one-row-per-member dimension. Spark broadcasts it
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
(and AQE re-checks the real size at run time); above that it falls back to a
shuffle join, with AQE splitting skewed partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions import rules as R
from memberlens.functions.columns import bucketize, call_cost, normalize_label, year_month
from memberlens.operators.dedup import dedup_latest
from memberlens.operators.intervals import interval_join, latest_match
from memberlens.plans.history import upsert
from memberlens.schemas import FEED_KEYS, FEED_SCHEMAS, LINEAGE_COLUMNS, PROCESSED_COLUMN
from memberlens.settings import DEFAULT, Settings


def processed_stamp(at: datetime | str | None = None) -> Column:
    """Processing time of a run: ``at`` when given, otherwise the query's start time."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def raw_columns(feed: str) -> list[str]:
    return [f.name for f in FEED_SCHEMAS[feed].fields] + list(LINEAGE_COLUMNS)


def current_rows(raw: DataFrame, feed: str) -> DataFrame:
    """The current row of each key of a bronze feed."""
    return dedup_latest(raw.select(*raw_columns(feed)), FEED_KEYS[feed])


def attach_members(fact: DataFrame, members_clean: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Add member attributes by member_id: ``left`` keeps every fact row (NULL when the
    member is unknown), ``inner`` keeps only known members. Members are one row per id,
    so no fact row is repeated."""
    # Grouping changes no row, but tells Spark that it can leave out a left join whose columns nobody reads.
    # (After dropDuplicates(), Spark fails to plan an exceptAll() of the result.)
    known = members_clean.where(F.col("member_id").isNotNull())
    attrs = known.groupBy(F.col("member_id").alias("_m_id")).agg(*[F.first(c).alias(c) for c in cols])
    return fact.join(attrs, fact["member_id"] == attrs["_m_id"], how).drop("_m_id")


def member_exists(fact: DataFrame, members_clean: DataFrame | None) -> DataFrame:
    """Add ``member_exists``: the fact's member_id is non-NULL and a current member. Without
    ``members_clean`` it is NULL, for reports that don't ask.

    Member ids are unique in silver, so the left join adds no rows.
    """
    if members_clean is None:
        return fact.withColumn("member_exists", F.lit(None).cast("boolean"))
    # distinct() changes no row, but tells Spark that it can leave out the join where nobody reads the column.
    # It must see nothing but the id: with a second column, ids would not count as unique.
    known = members_clean.where(F.col("member_id").isNotNull()).select(F.col("member_id").alias("_known_id")).distinct()
    joined = fact.join(known, fact["member_id"] == known["_known_id"], "left")
    return joined.withColumn("member_exists", F.col("_known_id").isNotNull()).drop("_known_id")


def checked_rows(raw: DataFrame, feed: str, members_clean: DataFrame | None) -> DataFrame:
    """The current rows of a feed with ``member_exists``.

    Rows that have this column already were merged into silver's own: each key is there once. Members never leave
    silver, so only rows whose member wasn't known (or not looked up yet) are compared with them."""
    if "member_exists" not in raw.columns:
        return member_exists(current_rows(raw, feed), members_clean)
    known = F.coalesce("member_exists", F.lit(False))
    return raw.where(known).unionByName(member_exists(raw.where(~known).drop("member_exists"), members_clean))


def clean_members(raw: DataFrame, processed_at=None, settings: Settings = DEFAULT) -> DataFrame:
    cur = current_rows(raw, "members")
    return cur.select(
        *raw_columns("members"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        bucketize("tenure_months", R.TENURE_RULES, R.TENURE_DEFAULT).alias("tenure_bucket"),
        bucketize("age", R.AGE_RULES, R.AGE_DEFAULT).alias("age_group"),
        (
            F.col("age").isNotNull()
            & F.col("gender").isNotNull()
            & F.col("plan_type").isNotNull()
            & F.col("state").isNotNull()
        ).alias("is_complete_profile"),
        F.col("join_date").alias("member_since_date"),
    )


def clean_claims(raw: DataFrame, members_clean: DataFrame, processed_at=None) -> DataFrame:
    cur = checked_rows(raw, "claims", members_clean)
    days = F.col("approval_time_days")
    return cur.select(
        *raw_columns("claims"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        "member_exists",
        bucketize("claim_amount", R.CLAIM_AMOUNT_RULES, R.CLAIM_AMOUNT_DEFAULT).alias("claim_amount_category"),
        F.coalesce(days <= 2, F.lit(False)).alias("is_fast_approval"),
        F.coalesce(days > 14, F.lit(False)).alias("is_delayed_approval"),
        year_month("claim_date").alias("claim_year_month"),
    )


def clean_digital(raw: DataFrame, members_clean: DataFrame | None, processed_at=None) -> DataFrame:
    cur = checked_rows(raw, "digital_interactions", members_clean)
    outcome = normalize_label("outcome")
    return cur.select(
        *raw_columns("digital_interactions"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        "member_exists",
        outcome.alias("outcome_clean"),
        outcome.isin(*R.FAILED_OUTCOMES).alias("is_failure"),
        bucketize("session_duration_seconds", R.SESSION_RULES, R.SESSION_DEFAULT).alias("session_category"),
        F.col("interaction_type").isin(*R.HIGH_VALUE_INTERACTIONS).alias("is_high_value_interaction"),
        F.hour("interaction_timestamp").alias("interaction_hour"),
        F.dayofweek("interaction_timestamp").alias("interaction_day_of_week"),
    )


def failed_attempts(digital_clean: DataFrame) -> DataFrame:
    """Failed or abandoned digital attempts that can link to a later call."""
    return digital_clean.where(
        F.col("is_failure") & F.col("member_id").isNotNull() & F.col("interaction_timestamp").isNotNull()
    ).select("member_id", "interaction_timestamp", "interaction_id", "interaction_type")


CALL_COLUMNS = raw_columns("call_center") + [
    PROCESSED_COLUMN, "plan_type", "segment", "tenure_bucket", "sentiment_clean",
    "handle_time_category", "is_high_cost_call", "call_hour", "call_day_of_week",
    "is_digital_leakage", "failed_interaction_type", "estimated_call_cost",
]


def enrich_calls(raw: DataFrame, members_clean: DataFrame, processed_at=None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Current calls with member attributes and the per-call derived columns."""
    calls = attach_members(current_rows(raw, "call_center"), members_clean, ["plan_type", "segment", "tenure_bucket"])
    sentiment = normalize_label("sentiment")
    return calls.select(
        *raw_columns("call_center"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        "plan_type", "segment", "tenure_bucket",
        sentiment.alias("sentiment_clean"),
        bucketize("handle_time_minutes", R.HANDLE_TIME_RULES, R.HANDLE_TIME_DEFAULT).alias("handle_time_category"),
        (
            (F.col("handle_time_minutes") > settings.high_handle_time_minutes)
            | (sentiment == "negative")
            | F.col("is_repeat_call")
        ).alias("is_high_cost_call"),
        F.hour("call_timestamp").alias("call_hour"),
        F.dayofweek("call_timestamp").alias("call_day_of_week"),
        call_cost("handle_time_minutes", settings.cost_per_call, settings.cost_per_minute).alias("estimated_call_cost"),
    )


def clean_calls(raw: DataFrame, members_clean: DataFrame, digital_clean: DataFrame,
                match: str = "all", processed_at=None, settings: Settings = DEFAULT) -> DataFrame:
    """Silver calls linked to failed digital attempts of the same member in the
    ``leakage_window_hours`` before the call.

    ``match="all"`` gives one row per call and matching failure (a call with n
    matches becomes n rows); ``match="latest"`` gives one row per call, linked to
    its latest match (ties to the greatest interaction_id).
    """
    calls = enrich_calls(raw, members_clean, processed_at, settings)
    failures = failed_attempts(digital_clean)
    window = settings.leakage_window_hours * 3600

    if match == "all":
        failures = failures.select(
            "member_id", "interaction_timestamp", "interaction_type", F.lit(True).alias("_hit")
        )
        linked = interval_join(calls, failures, "member_id", "call_timestamp",
                               "interaction_timestamp", window, how="left")
        linked = linked.withColumn("is_digital_leakage", F.coalesce(F.col("_hit"), F.lit(False))).withColumn(
            "failed_interaction_type", F.col("interaction_type")
        )
    elif match == "latest":
        linked = latest_match(calls, failures, "member_id", "call_timestamp", "interaction_timestamp",
                              ["interaction_id"], window)
        linked = linked.withColumn("is_digital_leakage", F.col("match").isNotNull()).withColumn(
            "failed_interaction_type", F.col("match.interaction_type"))
    else:
        raise ValueError("match must be 'all' or 'latest'")
    return linked.select(*CALL_COLUMNS)


def relink_calls(stored: DataFrame, batch: DataFrame, touched: DataFrame, members_clean: DataFrame, digital_clean: DataFrame,
                 processed_at=None, settings: Settings = DEFAULT) -> DataFrame:
    """Silver calls after a batch, from those ``stored`` before. Only the calls of ``touched`` members are linked anew:
    the members that a batch row names, or named in an earlier version."""
    theirs, members, digital = (df.join(touched, "member_id", "left_semi") for df in (stored, members_clean, digital_clean))
    merged = upsert(theirs.select(*raw_columns("call_center")), batch, "call_id")
    linked = clean_calls(merged, members, digital, "all", processed_at, settings)
    others = stored.join(touched, "member_id", "left_anti")
    others = others.join(batch.select(F.col("call_id").alias("_new")), F.col("call_id").eqNullSafe(F.col("_new")), "left_anti")
    return others.withColumn(PROCESSED_COLUMN, processed_stamp(processed_at)).select(*CALL_COLUMNS).unionByName(linked)


def clean_surveys(raw: DataFrame, members_clean: DataFrame | None, processed_at=None) -> DataFrame:
    cur = checked_rows(raw, "surveys", members_clean)
    return cur.select(
        *raw_columns("surveys"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        "member_exists",
        bucketize("nps_score", R.NPS_RULES, R.NPS_DEFAULT).alias("nps_category"),
        bucketize("csat_score", R.CSAT_RULES, R.CSAT_DEFAULT).alias("csat_category"),
        bucketize("effort_score", R.EFFORT_RULES, R.EFFORT_DEFAULT).alias("effort_category"),
        ((F.col("nps_score") >= 7) & (F.col("csat_score") >= 3) & (F.col("effort_score") <= 4)).alias(
            "is_positive_experience"
        ),
    )


def clean_pharmacy(raw: DataFrame, members_clean: DataFrame, processed_at=None) -> DataFrame:
    cur = checked_rows(raw, "pharmacy", members_clean)
    return cur.select(
        *raw_columns("pharmacy"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        "member_exists",
        bucketize("copay_amount", R.COPAY_RULES, R.COPAY_DEFAULT).alias("copay_category"),
        bucketize("days_supply", R.SUPPLY_RULES, R.SUPPLY_DEFAULT).alias("supply_category"),
        (F.col("copay_amount") > 50).alias("is_high_value_drug"),
        (F.col("pharmacy_type") == "specialty").alias("is_specialty"),
    )


def clean_enrollment(raw: DataFrame, members_clean: DataFrame, processed_at=None) -> DataFrame:
    cur = checked_rows(raw, "enrollment", members_clean)
    return cur.select(
        *raw_columns("enrollment"),
        processed_stamp(processed_at).alias(PROCESSED_COLUMN),
        "member_exists",
        bucketize("premium_amount", R.PREMIUM_RULES, R.PREMIUM_DEFAULT).alias("premium_category"),
        (F.col("change_type") == "change").alias("is_plan_change"),
        year_month("enrollment_date").alias("enrollment_year_month"),
    )


def detect_repeat_calls(raw_calls: DataFrame, days: int = 7) -> DataFrame:
    """Flag calls that repeat the same member's call on the same topic within ``days``.

    Order per (member, topic) is call time then call_id; the look-back runs on
    :func:`sequence_rows`, so a heavy caller is split by day.
    """
    from memberlens.operators.sequence import sequence_rows

    cur = current_rows(raw_calls, "call_center").select("call_id", "member_id", "call_topic", "call_timestamp")
    seq = sequence_rows(cur, ["member_id", "call_topic"], "call_timestamp", ["call_id"],
                        seq_col="call_sequence", prev=["call_id", "call_timestamp"])
    has_prev = F.col("member_id").isNotNull() & F.col("call_topic").isNotNull() & (F.col("call_sequence") > 1)
    gap = F.when(has_prev, (F.unix_micros("call_timestamp") - F.unix_micros("prev_call_timestamp")) / 3.6e9)
    return seq.select(
        "call_id",
        F.when(has_prev, F.col("prev_call_id")).alias("previous_call_id"),
        gap.alias("hours_since_previous"),
        F.coalesce(has_prev & (gap <= days * 24.0), F.lit(False)).alias("is_detected_repeat"),
    )


def call_sequence(raw_calls: DataFrame) -> DataFrame:
    """Number each member's calls on each topic in time order (ties by call_id)."""
    from memberlens.operators.sequence import sequence_rows

    cur = current_rows(raw_calls, "call_center").select("call_id", "member_id", "call_topic", "call_timestamp")
    return sequence_rows(cur, ["member_id", "call_topic"], "call_timestamp", ["call_id"], seq_col="call_sequence")
