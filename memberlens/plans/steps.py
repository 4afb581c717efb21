"""Which steps of a journey lead to calls, and how soon.

Both reports see each event once, next to its neighbour in time, and then work on counts whose
number depends on the kinds of steps and on the calendar, not on how many members there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.intervals import latest_match
from memberlens.operators.sequence import sequence_rows

STEP = ["event_type", "event_subtype", "is_negative_event"]
DAY_SECONDS, HOUR_MICROS = 86_400, 3_600_000_000


def journey_moves(events: DataFrame, hours: int = 24) -> DataFrame:
    """(before, after, n): how often a step follows another. ``before`` is NULL where a journey starts, ``after`` has the
    type 'call' where it ends in one. ``events`` are those of the timeline, in any order.

    A journey is a run of a member's events without a call or a pause of more than ``hours``."""
    timed = events.where("event_timestamp IS NOT NULL").select("member_id", "event_timestamp", "_source_id", *STEP)
    ordered = sequence_rows(timed, ["member_id"], "event_timestamp", ["event_type", "_source_id"], prev=["event_timestamp", *STEP])
    gap = F.unix_micros("event_timestamp") - F.unix_micros("prev_event_timestamp")
    goes_on = F.coalesce((gap <= hours * HOUR_MICROS) & (F.col("prev_event_type") != "call"), F.lit(False))
    before = F.when(goes_on, F.struct(*[F.col(f"prev_{c}").alias(c) for c in STEP])).alias("before")
    return ordered.where(goes_on | (F.col("event_type") != "call")).select(
        before, F.when(F.col("event_type") == "call", F.struct(F.col("event_type"), F.lit(None).cast("string").alias("event_subtype"), F.lit(None).cast("boolean").alias("is_negative_event")))
        .otherwise(F.struct(*STEP)).alias("after")).groupBy("before", "after").agg(F.count(F.lit(1)).alias("n"))


def journey_step_effects(events: DataFrame, hours: int = 24) -> DataFrame:
    """For each step how likely a call is to follow, and the share of calls that would vanish without it.

    Journeys are a Markov chain over steps that ends in a call or in quiet. Its moves, of which there are
    no more than pairs of steps, are solved on the driver."""
    moves = [(tuple(row["before"]) if row["before"] else None, tuple(row["after"]), row["n"]) for row in journey_moves(events, hours).collect()]
    steps = sorted({after for _, after, _ in moves if after[0] != "call"}, key=str)
    place = {step: i for i, step in enumerate(steps)}
    between, to_call, start = np.zeros((len(steps), len(steps))), np.zeros(len(steps)), np.zeros(len(steps))
    for before, after, n in moves:
        if before is None:
            start[place[after]] += n
        elif after[0] == "call":
            to_call[place[before]] += n
        else:
            between[place[before], place[after]] += n
    spark = events.sparkSession
    schema = "event_type string, event_subtype string, is_negative_event boolean, events bigint, call_chance double, removal_effect double"
    if not steps:
        return spark.createDataFrame([], schema)
    events_of = start + between.sum(axis=0)  # what doesn't move on ends in quiet
    visits = np.linalg.inv(np.eye(len(steps)) - between / events_of[:, None])  # expected visits of each step from each other
    chance = visits @ (to_call / events_of)
    share = start / start.sum()
    reached = share @ visits / np.diag(visits)  # how likely a journey is to come to the step at all
    total = share @ chance
    rows = [(*step, int(n), float(c), float(r * c / total) if total > 0 else None) for step, n, c, r in zip(steps, events_of, chance, reached, strict=True)]
    return spark.createDataFrame(rows, schema)


def _backwards(ts: str) -> Column:
    """Time that runs the other way, so that the next event is the latest one before."""
    return F.timestamp_micros(-F.unix_micros(ts))


def waits_for_call(digital: DataFrame, calls: DataFrame) -> DataFrame:
    """(interaction_type, is_failure, hour, called): how many hours, rounded up, each attempt's member took to phone, or how
    long was watched without a call."""
    made = calls.select("member_id", "call_timestamp").where("call_timestamp IS NOT NULL")
    end = made.agg(F.max("call_timestamp").alias("end"))
    attempts = digital.select("member_id", "interaction_type", "is_failure", "interaction_timestamp").dropna()
    watched = attempts.crossJoin(F.broadcast(end)).where(F.col("interaction_timestamp") < F.col("end"))
    met = latest_match(watched.withColumn("back", _backwards("interaction_timestamp")), made.select("member_id", _backwards("call_timestamp").alias("call_back")),
                       "member_id", "back", "call_back", [], 200 * 365 * DAY_SECONDS)
    until = F.when(F.col("match").isNull(), F.unix_micros("end")).otherwise(-F.unix_micros("match.call_back"))
    hours = F.ceil((until - F.unix_micros("interaction_timestamp")) / F.lit(HOUR_MICROS))
    return met.select("interaction_type", "is_failure", hours.alias("hour"), F.col("match").isNotNull().alias("called"))


def time_to_call_curves(digital: DataFrame, calls: DataFrame) -> DataFrame:
    """The share of attempts whose member hasn't phoned yet, hour by hour, for failed and other attempts of each task.

    Attempts that nobody phoned about count for as long as they were watched."""
    group = ["interaction_type", "is_failure"]
    hourly = waits_for_call(digital, calls).groupBy(*group, "hour").agg(F.count(F.lit(1)).alias("ended"), F.count_if("called").alias("called"))
    later = Window.partitionBy(*group).orderBy(F.desc("hour"))  # one row for each hour of the calendar at most
    risks = hourly.withColumn("at_risk", F.sum("ended").over(later)).where("called > 0")
    so_far = Window.partitionBy(*group).orderBy("hour")
    left = F.when(F.col("called") < F.col("at_risk"), F.log1p(-F.col("called") / F.col("at_risk"))).otherwise(F.lit(float("-inf")))
    return risks.select(*group, "hour", "at_risk", "called", F.exp(F.sum(left).over(so_far)).alias("not_called_share"))
