"""Data-quality checks: counts, NULL profiles, referential checks and row validation.

Each check is one aggregate per table (never one job per column), and
results for several tables are stacked with ``unionByName`` into one small
DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.columns import count_if, normalize_label
from memberlens.functions import rules as R
from memberlens.plans.silver import current_rows


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingestion_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, load batches and source files of each bronze table."""
    return _stack([
        df.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.countDistinct("ingestion_timestamp").alias("ingestion_batches"),
            F.countDistinct("source_file").alias("source_files"),
        ).select(F.lit(name).alias("feed"), "total_records", "ingestion_batches", "source_files")
        for name, df in tables.items()
    ])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column that has a NULL, one aggregate per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        long = counts.unpivot("_total", df.columns, "column_name", "null_count")
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "null_count", F.col("_total").alias("total_rows"),
        ))
    out = _stack(frames).where(F.col("null_count") > 0)
    return out.withColumn("null_pct", F.lit(100.0) * F.col("null_count") / F.col("total_rows"))


def leakage_check(calls: DataFrame) -> DataFrame:
    """Rows and distinct calls of silver calls, overall and linked to a failed attempt.

    Distinct call ids come from a per-call pre-aggregate, so NULL ids count as one call.
    """
    per_call = calls.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("_rows"), count_if(F.col("is_digital_leakage")).alias("_leaked")
    )
    return per_call.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum("_leaked").alias("leaked_rows"),
        F.count(F.when(F.col("_leaked") > 0, F.lit(1))).alias("leaked_calls"),
        F.count(F.lit(1)).alias("total_calls"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("leaked_rows", F.lit(0)).cast("bigint").alias("leaked_rows"),
        "leaked_calls", "total_calls",
    )


def member_reference_check(members_raw: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact feed: current rows, rows with no member id and rows naming an unknown member."""
    known = current_rows(members_raw, "members").where(F.col("member_id").isNotNull()).select(
        F.col("member_id").alias("_known_id"), F.lit(True).alias("_known")
    )
    frames = []
    for feed, raw in facts.items():
        cur = current_rows(raw, feed).select("member_id")
        joined = cur.join(known, cur["member_id"] == known["_known_id"], "left")
        orphan = F.col("member_id").isNotNull() & F.col("_known").isNull()
        frames.append(joined.agg(
            F.count(F.lit(1)).alias("current_rows"),
            count_if(F.col("member_id").isNull()).alias("null_member_rows"),
            count_if(orphan).alias("orphan_rows"),
            F.countDistinct(F.when(orphan, F.col("member_id"))).alias("orphan_members"),
        ).select(F.lit(feed).alias("feed"), "*"))
    return _stack(frames)


CALL_RULES = ["null_key", "null_member", "unknown_member", "null_time", "bad_sentiment"]


def validate_calls(raw_calls: DataFrame, members_clean: DataFrame) -> DataFrame:
    """Every bronze call row with ``reasons``: the names of the rules it breaks, in rule order
    (an empty array when it breaks none)."""
    known = members_clean.where(F.col("member_id").isNotNull()).select(
        F.col("member_id").alias("_known_id"), F.lit(True).alias("_known")
    )
    rows = raw_calls.join(known, raw_calls["member_id"] == known["_known_id"], "left")
    checks = {
        "null_key": F.col("call_id").isNull(),
        "null_member": F.col("member_id").isNull(),
        "unknown_member": F.col("member_id").isNotNull() & F.col("_known").isNull(),
        "null_time": F.col("call_timestamp").isNull(),
        "bad_sentiment": F.col("sentiment").isNotNull() & ~normalize_label("sentiment").isin(*R.SENTIMENTS),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in CALL_RULES]), lambda x: x.isNotNull()
    )
    return rows.withColumn("reasons", reasons).drop("_known_id", "_known")


def feed_validation(raw_calls: DataFrame, members_clean: DataFrame) -> DataFrame:
    """Bronze call rows that break a rule, with their reasons (repeated rows repeated)."""
    checked = validate_calls(raw_calls, members_clean)
    return checked.where(F.size("reasons") > 0).select("call_id", "source_file", "ingestion_timestamp", "reasons")


def quarantine_calls(lake, raw_calls: DataFrame, members_clean: DataFrame, table: str = "call_center_quarantine"
                     ) -> DataFrame:
    """Write bronze call rows that break a rule, with their reasons, to a quarantine table
    (replacing it) and return the rows that break none, ready for silver."""
    checked = validate_calls(raw_calls, members_clean).checkpoint(eager=True)
    failing = checked.where(F.size("reasons") > 0)
    lake.replace(failing.select("call_id", "source_file", "ingestion_timestamp", "reasons"), "bronze", table)
    return checked.where(F.size("reasons") == 0).drop("reasons")
