"""The leakage and repeat-call marts, kept up to date from each night's rows.

A night's rows change the calls of the members they name, or named before a correction, and no
others. What those calls added to the marts before is taken back, and what they add now is added.
For this the store keeps, beside the marts, sums for each group and member, so that the number of
distinct members stays exact when a member's last call leaves a group.

Both are logs with one partition for each run: changes to the sums, and the new state of each group
that changed. Nothing stored is rewritten, and a run that is repeated replaces its own partitions.
``rebuild`` starts anew once old runs have piled up.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.plans import gold, silver
from memberlens.plans.timeline import moved_keys, touched_members, versions_of, with_keys
from memberlens.schemas import FEED_KEYS
from memberlens.settings import DEFAULT, Settings
from memberlens.sources.stored import written

MART_FEEDS = ("members", "digital_interactions", "call_center")
LEAKAGE, DEMAND = "digital_call_leakage", "repeat_calls_analysis"
GROUP = ["mart", *gold.LEAKAGE_GRAIN]

#: What a group's calls add up to. Minutes and money are decimals, so that taking back cancels exactly.
SUMS = {
    "calls": "count(*)",
    "minutes": "CAST(coalesce(sum(CAST(handle_time_minutes AS DECIMAL(28, 10))), 0) AS DECIMAL(38, 10))",
    "timed": "count(handle_time_minutes)",
    "cost": "CAST(coalesce(sum(CAST(estimated_call_cost AS DECIMAL(24, 6))), 0) AS DECIMAL(38, 6))",
    "costed": "count(estimated_call_cost)",
    "negative": "count_if(sentiment_clean = 'negative')",
    "positive": "count_if(sentiment_clean = 'positive')",
    "repeats": "count_if(is_repeat_call)",
    "transferred": "count_if(transferred)",
    "resolved": "count_if(resolved)",
    "unresolved": "count_if(NOT resolved)",
}
#: Sums that a mart shows in no column don't count as its changes.
UNSEEN = {LEAKAGE: ["positive", "repeats", "transferred", "unresolved"], DEMAND: ["resolved"]}
COUNTS = ["calls", "unique_members", "negative", "positive", "repeats", "transferred", "resolved", "unresolved"]
MEANS = ["avg_handle_time", "total_cost"]


def member_sums(calls: DataFrame) -> DataFrame:
    """Sums of both marts by group and member, from silver calls (one row per call and matching failure)."""
    # A leaked call counts in both marts. It is doubled here, so that what gives the calls runs once.
    marts = F.when(F.col("is_digital_leakage"), F.array(F.lit(LEAKAGE), F.lit(DEMAND))).otherwise(F.array(F.lit(DEMAND)))
    failure = F.when(F.col("mart") == LEAKAGE, F.col("failed_interaction_type"))
    counted = calls.withColumn("mart", F.explode(marts)).withColumn("failed_interaction_type", failure)
    summed = counted.groupBy(*GROUP, "member_id").agg(*[F.expr(total).alias(name) for name, total in SUMS.items()])
    for mart, names in UNSEEN.items():
        summed = summed.withColumns({name: F.when(F.col("mart") != mart, F.col(name)).otherwise(0) for name in names})
    return summed


def _added(sums: DataFrame) -> DataFrame:
    """One row per group and member, those that add up to nothing left out."""
    total = sums.groupBy(*GROUP, "member_id").agg(*[F.sum(c).cast(dict(sums.dtypes)[c]).alias(c) for c in SUMS])
    return total.where(reduce(Column.__or__, [F.col(c) != 0 for c in SUMS]))


def group_totals(sums: DataFrame) -> DataFrame:
    """What the marts show for each group, from sums by member."""
    totals = sums.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS], F.count("member_id").alias("unique_members"))
    return totals.select(
        *GROUP, *COUNTS, F.when(F.col("timed") > 0, F.col("minutes").cast("double") / F.col("timed")).alias("avg_handle_time"),
        F.when(F.col("costed") > 0, F.col("cost").cast("double")).alias("total_cost"))


def _same(group: DataFrame, other: DataFrame) -> Column:
    return reduce(Column.__and__, [group[c].eqNullSafe(other[c]) for c in GROUP])


def _differs(old: Column, new: Column) -> Column:
    counts = [old[c] != new[c] for c in COUNTS]
    # Floats that agree to nine digits are equal.
    means = [F.coalesce(F.abs(old[c] - new[c]) > 1e-9 * F.greatest(F.abs(old[c]), F.abs(new[c])), old[c].isNull() != new[c].isNull()) for c in MEANS]
    return reduce(Column.__or__, counts + means)


class MartStore:
    """Both marts under ``path``."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULT):
        self.spark, self.settings = spark, settings
        self.sums, self.groups = f"{path}/sums", f"{path}/groups"

    def _write(self, rows: DataFrame, path: str, run: int) -> None:
        """Rows of a run in the order of their dates, so that a read of few dates skips most of them."""
        (rows.withColumn("run", F.lit(run).cast("long")).repartitionByRange("call_date").sortWithinPartitions("call_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))

    def _calls(self, raw: Mapping[str, DataFrame]) -> DataFrame:
        members = silver.clean_members(raw["members"], settings=self.settings)
        digital = silver.clean_digital(raw["digital_interactions"], members)
        return silver.clean_calls(raw["call_center"], members, digital, "all", settings=self.settings)

    def rebuild(self, raw: Mapping[str, DataFrame], run: int = 0) -> None:
        """Store both marts of ``raw`` in a new folder."""
        self._write(member_sums(self._calls(raw)), self.sums, run)
        totals = group_totals(self.spark.read.parquet(self.sums).where(F.col("run") == run))
        self._write(totals.withColumn("change", F.lit("insert")), self.groups, run)

    def _touched(self, rows: Mapping[str, DataFrame], members: DataFrame, calls: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
        """Sums of the calls that ``members`` made, and of those without a member among ``calls``. ``keys`` has those of
        each feed that :func:`versions_of` needs."""
        needed = {feed: versions_of(rows[feed], members, keys[feed], FEED_KEYS[feed]) for feed in MART_FEEDS}
        found = self._calls(needed)
        nobody = with_keys(found.where("member_id IS NULL"), calls, "call_id")
        return member_sums(found.join(members, "member_id", "left_semi").select(found.columns).unionByName(nobody))

    def update(self, stored: Mapping[str, DataFrame], batch: Mapping[str, DataFrame], run: int) -> DataFrame:
        """Bring both marts up to date with ``batch``, given the bronze rows stored before. ``run`` must exceed
        earlier ones. Returns the groups that changed, as :meth:`changes` does."""
        # Stored, so that Spark knows how few they are and takes them to the tables' rows.
        batch = {feed: written(batch[feed]) for feed in MART_FEEDS}
        members = written(touched_members(stored, batch, MART_FEEDS))
        every = {feed: stored[feed].unionByName(batch[feed]) for feed in MART_FEEDS}
        keys = {feed: moved_keys(every[feed], FEED_KEYS[feed]) for feed in MART_FEEDS}
        keys["call_center"] = keys["call_center"].unionByName(batch["call_center"].select("call_id"))
        before, after = (self._touched(rows, members, batch["call_center"], keys) for rows in (stored, every))
        taken_back = before.withColumns({c: (-F.col(c)).cast(kind) for c, kind in before.dtypes if c in SUMS})
        self._write(_added(after.unionByName(taken_back)), self.sums, run)

        log = self.spark.read.parquet(self.sums).where(F.col("run") <= run)
        touched = written(log.where(F.col("run") == run).select(*GROUP).distinct())
        sums = log.join(touched, _same(log, touched), "left_semi")
        new = group_totals(_added(sums))
        old = self._stored(run - 1, touched)
        values = F.struct(*COUNTS, *MEANS)
        sides = new.select(*GROUP, values.alias("new")).unionByName(old.select(*GROUP, values.alias("old")), allowMissingColumns=True)
        both = sides.groupBy(*GROUP).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(_differs(F.col("old"), F.col("new")), "update")
        changed = both.withColumn("change", change).where("change IS NOT NULL")
        self._write(changed.select(*GROUP, F.coalesce("new", "old").alias("value"), "change").select(*GROUP, "value.*", "change"), self.groups, run)
        return self.changes(run)

    def _stored(self, run: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The groups as they stand after ``run``, or now; all, or those ``among`` the given ones."""
        rows = self.spark.read.parquet(self.groups)
        rows = rows if among is None else rows.join(among, _same(rows, among), "left_semi")
        rows = rows if run is None else rows.where(F.col("run") <= run)
        newest = Window.partitionBy(*GROUP).orderBy(F.col("run").desc())
        return rows.withColumn("_age", F.row_number().over(newest)).where("_age = 1 AND change != 'delete'").drop("_age", "run", "change")

    def changes(self, run: int) -> DataFrame:
        """The groups that a run changed: 'insert', 'update' or 'delete', with their new values (after a delete the old ones)."""
        rows = self.spark.read.parquet(self.groups).where(F.col("run") == run)
        return rows.select(*GROUP, "change", "calls", "unique_members", "total_cost")

    def leakage(self) -> DataFrame:
        """The leakage mart as it stands. Ranks compare all groups, so they are worked out on reading."""
        names = {"calls": "leakage_count", "negative": "negative_sentiment_count", "resolved": "resolved_count"}
        rows = self._stored().where(F.col("mart") == LEAKAGE).withColumnsRenamed(names)
        return gold.rank_leakage(gold.leakage_rates(rows))

    def demand(self) -> DataFrame:
        """The repeat-call mart as it stands."""
        names = {"calls": "total_calls", "repeats": "repeat_calls", "negative": "negative_calls", "positive": "positive_calls",
                 "transferred": "transferred_calls", "unresolved": "unresolved_calls"}
        rows = self._stored().where(F.col("mart") == DEMAND).withColumnsRenamed(names)
        return gold.demand_rates(rows.drop("mart", "failed_interaction_type", "resolved"))
