"""Layer refresh jobs: bronze -> silver -> gold, in full or one nightly batch at a time.

Each stage checks its inputs first (one error naming every missing table),
writes each table as a new version and switches to it, and reads written
tables back for the next step, which cuts lineage the way a checkpoint
would. Row counts come from ``Observation`` metrics gathered during the write,
so no plan runs twice just to be counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from memberlens.operators.dedup import dedup_latest
from memberlens.plans import gold, history, silver
from memberlens.plans.timeline import with_keys
from memberlens.schemas import BRONZE_TABLES, FEED_KEYS, FEEDS, SILVER_TABLES
from memberlens.settings import DEFAULT, Settings
from memberlens.sources.csv import ingest_feeds
from memberlens.sources.lakehouse import Lakehouse
from memberlens.sources.stored import written

GOLD_TABLES = ["digital_call_leakage", "repeat_calls_analysis", "top_opportunities", "executive_kpis",
               "member_journey_timeline"]
GOLD_VIEWS = ["current_week_leakage", "trending_up_opportunities", "high_risk_segments"]


def _write_counted(lake: Lakehouse, df: DataFrame, layer: str, table: str) -> int:
    seen = Observation(f"{layer}_{table}")
    lake.replace(df.observe(seen, F.count(F.lit(1)).alias("n")), layer, table)
    return int(seen.get["n"])


def _write_all(lake: Lakehouse, layer: str, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write tables that don't need each other side by side: while one's files are being listed or moved into place,
    the cluster works on the others."""
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        written = {name: pool.submit(_write_counted, lake, df, layer, name) for name, df in tables.items()}
    return {name: rows.result() for name, rows in written.items()}


def build_silver(lake: Lakehouse, bronze: Mapping[str, DataFrame], processed_at=None,
                 settings: Settings = DEFAULT, touched: DataFrame | None = None) -> dict[str, int]:
    """Write the seven silver tables from bronze DataFrames; returns rows per table.

    Members first, then digital interactions, then calls (which link to the
    written digital table) and the remaining facts. With ``touched``, the calls given are
    a batch, and of the stored ones only those of the ``touched`` members are linked anew.
    """
    t = SILVER_TABLES
    counts = _write_all(lake, "silver", {t["members"]: silver.clean_members(bronze["members"], processed_at, settings)})
    members = lake.read("silver", t["members"])
    counts |= _write_all(lake, "silver", {
        t["digital_interactions"]: silver.clean_digital(bronze["digital_interactions"], members, processed_at)})
    digital = lake.read("silver", t["digital_interactions"])
    facts = {"claims": silver.clean_claims, "surveys": silver.clean_surveys, "pharmacy": silver.clean_pharmacy, "enrollment": silver.clean_enrollment}
    if touched is None:
        calls = silver.clean_calls(bronze["call_center"], members, digital, "all", processed_at, settings)
    else:
        stored = lake.read("silver", t["call_center"])
        calls = silver.relink_calls(stored, bronze["call_center"], touched, members, digital, processed_at, settings)
    return counts | _write_all(lake, "silver", {t["call_center"]: calls} | {t[feed]: clean(bronze[feed], members, processed_at) for feed, clean in facts.items()})


def silver_refresh(lake: Lakehouse, processed_at=None, settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild the seven silver tables from the bronze tables; one row count per table."""
    lake.require("bronze", BRONZE_TABLES.values())
    bronze = {feed: lake.read("bronze", BRONZE_TABLES[feed]) for feed in FEEDS}
    counts = build_silver(lake, bronze, processed_at, settings)
    return lake.spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def build_gold(lake: Lakehouse, settings: Settings = DEFAULT) -> dict[str, int]:
    """Write the five gold tables from the silver tables; returns rows per table."""
    lake.require("silver", SILVER_TABLES.values())
    s = {feed: lake.read("silver", SILVER_TABLES[feed]) for feed in FEEDS}
    calls, digital = s["call_center"], s["digital_interactions"]
    built = {
        "digital_call_leakage": gold.digital_call_leakage(calls),
        "repeat_calls_analysis": gold.repeat_calls_analysis(calls),
        "top_opportunities": gold.top_opportunities(calls, settings=settings),
        "executive_kpis": gold.executive_kpis(calls, digital),
        "member_journey_timeline": gold.member_journey_timeline(
            s["members"], digital, calls, s["surveys"], s["claims"], s["pharmacy"]),
    }
    return _write_all(lake, "gold", built)


def gold_refresh(lake: Lakehouse, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild the five gold tables and register the three views; one row per object."""
    rows = [(name, "table", n) for name, n in build_gold(lake, settings).items()]
    views = {
        "current_week_leakage": gold.current_week_leakage(lake.read("gold", "digital_call_leakage"), as_of),
        "trending_up_opportunities": gold.trending_up_opportunities(lake.read("gold", "top_opportunities")),
        "high_risk_segments": gold.high_risk_segments(lake.read("gold", "repeat_calls_analysis")),
    }
    for name, df in views.items():
        lake.view(df, "gold", name)
        rows.append((name, "view", lake.spark.table(f"{lake.prefix}gold_{name}").count()))
    return lake.spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")


def full_refresh(lake: Lakehouse, files: Mapping[str, Sequence[str]], at: datetime | str, as_of=None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """First full run: CSV feeds to bronze, then silver, then gold; stops at the first
    failed stage. One row per written table: layer, table_name, row_count."""
    status = ingest_feeds(lake, files, at).collect()
    failed = [r["feed"] for r in status if r["status"] != "success"]
    if failed:
        raise RuntimeError("bronze load failed for: " + ", ".join(failed))
    rows = [("bronze", BRONZE_TABLES[r["feed"]], r["total_rows"]) for r in status]
    rows += [("silver", r["table_name"], r["row_count"]) for r in silver_refresh(lake, at, settings).collect()]
    rows += [("gold", r["object_name"], r["row_count"]) for r in gold_refresh(lake, as_of, settings).collect()]
    return lake.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def missing_rows(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``batch`` that ``table`` has yet to get from the same files, each as often as it lacks them."""
    files = batch.select("source_file").distinct()
    return batch.exceptAll(table.select(*batch.columns).join(files, "source_file", "left_semi").select(*batch.columns))


def daily_incremental_load(lake: Lakehouse, batch: Mapping[str, DataFrame], processed_at=None,
                           as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Nightly run: append one batch to bronze, merge it into silver by key (batch wins),
    rebuild gold. Safe to rerun after a stop at any point.

    * Bronze gains only those rows of the batch files (``source_file``) that it does not hold yet,
      so a file of which a stopped run wrote a part is completed.
    * Silver: the current rows of every feed are merged with the batch by key. What depends on other
      feeds is looked up again where the batch can change it: for members not known before, and for the calls of members
      that the batch names or named in an earlier version. Only these rows are shuffled.
    * Gold is rebuilt from silver.
    """
    lake.require("bronze", BRONZE_TABLES.values())
    lake.require("silver", SILVER_TABLES.values())
    spark = lake.spark
    report = []
    merged: dict[str, DataFrame] = {}
    named = []
    for feed in FEEDS:
        # Stored, so that Spark knows how small the batch is and takes it to the tables' rows, not these to the batch.
        rows = written(batch[feed].select(*silver.raw_columns(feed)))
        key, bronze_name = FEED_KEYS[feed], BRONZE_TABLES[feed]
        lake.append(missing_rows(rows, lake.read("bronze", bronze_name)), "bronze", bronze_name)
        versions = lake.read("bronze", bronze_name)

        current = lake.read("silver", SILVER_TABLES[feed])
        counts = history.merge_counts(current, rows, key).first()
        if feed in ("members", "digital_interactions", "call_center"):
            # All versions count, not just silver's: a run that stopped may have replaced those already.
            named.append(with_keys(versions, rows, key).select("member_id"))
        if feed == "call_center":
            merged[feed] = rows
        else:
            # Each silver table is read for the last time while its own successor is written.
            checked = [] if feed == "members" else ["member_exists"]
            current = current.select(*silver.raw_columns(feed), *checked)
            merged[feed] = history.upsert(current, rows.withColumns({c: F.lit(None).cast("boolean") for c in checked}), key)
        report.append((feed, counts["inserted"], counts["updated"], versions.count()))

    touched = written(reduce(DataFrame.unionByName, named).dropna().distinct())
    build_silver(lake, merged, processed_at, settings, touched)
    gold_refresh(lake, as_of, settings)
    return spark.createDataFrame(report, "feed string, inserted bigint, updated bigint, bronze_rows bigint")


def upsert_table(lake: Lakehouse, layer: str, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge a batch into a stored table by key (batch wins): the merged rows are written
    as a new version and the table switches to it; rerunning the same batch changes nothing."""
    current = lake.read(layer, table)
    lake.replace(history.upsert(current, batch.select(*current.columns), key), layer, table)
    return lake.read(layer, table)
