"""Member journeys: digital sessions and the cross-channel paths members share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions import rules as R
from memberlens.functions.columns import normalize_label
from memberlens.operators.sequence import sequence_rows
from memberlens.sources.stored import written


def digital_sessions(digital: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each member's digital interactions grouped into sessions: a gap longer than
    ``gap_minutes`` starts a new one.

    Interactions without a member are left out; a member's interactions without a
    time form one session of their own, with NULL start and end. Both passes over the per-member order run on
    :func:`sequence_rows` (split by member and day), and the per-session
    aggregate is partial before the shuffle, so one always-on shared login
    neither lands in a single task nor collects its rows anywhere.
    """
    known = digital.where(F.col("member_id").isNotNull()).select(
        "member_id", "interaction_id", "interaction_timestamp", "is_failure"
    )
    rows = known.where(F.col("interaction_timestamp").isNotNull())
    untimed = known.where(F.col("interaction_timestamp").isNull()).withColumn("last__start", F.col("interaction_timestamp"))
    order = ["interaction_id"]
    with_prev = sequence_rows(rows, ["member_id"], "interaction_timestamp", order, prev=["interaction_timestamp"])
    gap = F.unix_seconds("interaction_timestamp") - F.unix_seconds("prev_interaction_timestamp")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("prev_interaction_timestamp").isNull() | (gap > gap_minutes * 60),
                         F.col("interaction_timestamp"))
    ).drop("seq", "prev_interaction_timestamp")
    tagged = sequence_rows(starts, ["member_id"], "interaction_timestamp", order, carry=["_start"])
    last_key = F.struct("interaction_timestamp", "interaction_id")
    tagged = tagged.select("member_id", "interaction_id", "interaction_timestamp", "is_failure", "last__start").unionByName(untimed)
    return tagged.groupBy("member_id", F.col("last__start").alias("session_start")).agg(
        F.max("interaction_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("interactions"),
        F.count(F.when(F.col("is_failure"), 1)).alias("failures"),
        F.max_by(F.coalesce(F.col("is_failure"), F.lit(False)), last_key).alias("ended_in_failure"),
    )


def journey_paths(timeline: DataFrame, min_support: float = 0.01, min_length: int = 2,
                  max_length: int = 4, block: int = 1000) -> DataFrame:
    """Runs of consecutive events (in event_sequence order) that many members share.

    An event's token is ``event_type:event_subtype``. A member's events are dealt out in blocks of
    ``block``, each with the first events of the next, so every run lies whole in the block
    where it starts. Support is the number of distinct members with the path, kept when at least
    ``min_support`` of the timeline's members have it. Members of one block, nearly all, are
    counted where their events lie; only the paths of busier ones are compared between tasks.
    """
    token = F.concat_ws(":", F.col("event_type"), F.coalesce(F.col("event_subtype"), F.lit("")))
    own = F.floor((F.col("event_sequence") - 1) / block)
    opens = (F.col("event_sequence") - 1) % block < max_length - 1
    events = timeline.select("member_id", "event_sequence", token.alias("token"), F.explode(
        F.when(opens & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))).alias("block"))
    in_order = Window.partitionBy("member_id", "block").orderBy("event_sequence")
    following = [F.when(F.lead("event_sequence", k).over(in_order) == F.col("event_sequence") + k, F.lead("token", k).over(in_order))
                 for k in range(1, max_length)]
    last = F.max("event_sequence").over(Window.partitionBy("member_id", "block"))
    runs = events.select("member_id", "block", "event_sequence", F.array_compact(F.array("token", *following)).alias("tokens"),
                         ((F.col("block") > 0) | (last > block)).alias("busy")).where(own == F.col("block"))
    # The empty path, which every member has, counts the members.
    lengths = F.filter(F.sequence(F.lit(0), F.size("tokens")), lambda n: (n == 0) | (n >= min_length))
    steps = runs.select("member_id", "block", "busy", F.explode(F.transform(lengths, lambda n: F.slice("tokens", 1, n))).alias("steps"))
    path = ["path", "length"]
    found = steps.groupBy("member_id", "block", "busy", F.array_join("steps", " > ").alias("path"), F.size("steps").alias("length")).agg(
        F.count(F.lit(1)).alias("n"))
    members = found.groupBy(*path, F.when(F.col("busy"), F.col("member_id")).alias("busy_member")).agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("n"))
    counted = written(members.groupBy(*path).agg(
        F.sum(F.when(F.col("busy_member").isNull(), F.col("members")).otherwise(1)).alias("support"), F.sum("n").alias("occurrences")))
    everyone = counted.where("length = 0").select(F.col("support").alias("_members"))
    return counted.where("length > 0").crossJoin(F.broadcast(everyone)).where(
        F.col("support") >= F.lit(min_support) * F.col("_members")).select(*path, "support", "occurrences")


def repeated_failures(interactions: DataFrame, hours: int = 24) -> DataFrame:
    """Failed attempts at an online task whose previous attempt failed too, at most ``hours``
    before, with the length of the unbroken run of such attempts.

    ``interactions`` holds each interaction once. Attempts count per member and interaction
    type, in order of time and id.
    """
    task = ["member_id", "interaction_type"]
    attempts = interactions.dropna(subset=[*task, "interaction_id", "interaction_timestamp"]).select(
        *task, "interaction_id", "interaction_timestamp",
        F.coalesce(normalize_label("outcome").isin(*R.FAILED_OUTCOMES), F.lit(False)).alias("failed"))
    order = ["interaction_timestamp", ["interaction_id"]]
    placed = sequence_rows(attempts, task, *order, seq_col="place",
                           prev=["interaction_id", "interaction_timestamp", "failed"])
    near = F.unix_micros("interaction_timestamp") - F.unix_micros("prev_interaction_timestamp") <= hours * 3_600_000_000
    again = F.coalesce(F.col("failed") & F.col("prev_failed") & near, F.lit(False))
    placed = placed.withColumn("again", again).withColumn("start", F.when(~again, F.col("place")))
    runs = sequence_rows(placed, task, *order, carry=["start"], carry_prefix="run_")
    return runs.where("again").select(
        "interaction_id", *task, "interaction_timestamp", F.col("prev_interaction_id").alias("previous_interaction_id"),
        (F.col("place") - F.col("run_start") + 1).cast("int").alias("failures_in_row"))
