"""Interval joins: pair rows of the same key whose times lie within a window.

"A failed digital attempt followed by a call of the same member within 24
hours" is an equi-join on the member plus a range on time. Joining on the
member alone would put every event of a heavy member (a shared household
login, a bot) into one task and compare all of its pairs there. Instead both
sides also join on a time slot:

* the later side goes to the slot its own time falls in;
* each earlier row is copied to every slot its window ``(t, t + within]``
  touches (two copies when the slot is as wide as the window).

A pair then meets in exactly one slot, so no pair is produced twice, and a
heavy key is spread over as many tasks as it has active slots. The exact
bounds are applied as a residual filter after the equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.columns import time_bin
from memberlens.operators.sequence import sequence_rows


def _slots(ts: Column, within_seconds: int, width: int) -> Column:
    """Every slot index that ``(ts, ts + within]`` touches."""
    first = time_bin(ts, width)
    last = time_bin(ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(within_seconds)), width)
    return F.explode(F.sequence(first, last))


def interval_join(
    later: DataFrame,
    earlier: DataFrame,
    on: str | Sequence[str],
    later_ts: str,
    earlier_ts: str,
    within_seconds: int,
    how: str = "inner",
    slot_seconds: int | None = None,
) -> DataFrame:
    """Rows of ``later`` paired with rows of ``earlier`` where, on equal ``on`` keys,
    ``earlier_ts < later_ts <= earlier_ts + within``.

    ``how`` is ``inner`` or ``left`` (every ``later`` row kept; unmatched rows get
    NULL ``earlier`` columns). Keys compare with plain equality, so NULL keys
    never match. Apart from the keys, the two sides must not share column
    names; the result has the key columns once, from ``later``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    width = slot_seconds or within_seconds
    clash = (set(later.columns) & set(earlier.columns)) - set(keys)
    if clash:
        raise ValueError(f"interval_join: columns on both sides: {sorted(clash)}")
    if how not in ("inner", "left"):
        raise ValueError("interval_join supports how='inner' or 'left'")

    renamed = {k: f"_r_{k}" for k in keys}
    right = earlier.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        *[c for c in earlier.columns if c not in keys],
    )
    right = right.where(F.col(earlier_ts).isNotNull()).withColumn(
        "_slot_r", _slots(F.col(earlier_ts), within_seconds, width)
    )

    linkable = F.col(later_ts).isNotNull()
    for k in keys:
        linkable = linkable & F.col(k).isNotNull()
    # A row that can never match (NULL key or time) gets no slot, so the equi-join cannot
    # pair it, and its keys are replaced by a hash of its keys, time and first column (its id), so
    # a mass of NULL keys spreads over all partitions instead of landing in one task. A hash of
    # the whole row would make Spark read and shuffle columns that nobody asks for.
    spread = F.xxhash64(*[F.col(c) for c in dict.fromkeys([*keys, later_ts, later.columns[0]])]).cast("string")
    left = later.select(
        "*",
        F.when(linkable, time_bin(F.col(later_ts), width)).alias("_slot"),
        *[F.when(linkable, F.col(k).cast("string")).otherwise(spread).alias(f"_l_{k}") for k in keys],
    )
    right = right.select("*", *[F.col(renamed[k]).cast("string").alias(f"_rk_{k}") for k in keys])

    cond = [left[f"_l_{k}"] == right[f"_rk_{k}"] for k in keys] + [
        left["_slot"] == right["_slot_r"],
        right[earlier_ts] < left[later_ts],
        left[later_ts] <= right[earlier_ts] + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(within_seconds)),
    ]
    right_cols = [c for c in earlier.columns if c not in keys]
    pairs = left.join(right, cond, how)
    return pairs.select(*[left[c] for c in later.columns], *[right[c] for c in right_cols])


def latest_match(
    later: DataFrame,
    earlier: DataFrame,
    on: str,
    later_ts: str,
    earlier_ts: str,
    ties: Sequence[str],
    within_seconds: int,
) -> DataFrame:
    """Every row of ``later`` with ``match``: the latest row of ``earlier`` (as a struct) of the
    same ``on`` with ``earlier_ts < later_ts <= earlier_ts + within``, ties to the greatest
    ``ties`` (NULL lowest); NULL where there is none.

    No pairs are built: both sides are put in time order per key, and the last earlier row is
    carried forward (see :func:`sequence_rows`, which splits busy keys by day).
    """
    events = later.select(
        F.col(on).alias("_key"), F.col(later_ts).alias("_at"), F.lit(0).alias("_kind"),
        F.struct("*").alias("_row"),
    ).unionByName(
        earlier.where(F.col(on).isNotNull() & F.col(earlier_ts).isNotNull()).select(
            F.col(on).alias("_key"), F.col(earlier_ts).alias("_at"), F.lit(1).alias("_kind"),
            F.struct("*").alias("match"), *[F.col(c).alias(f"_tie_{i}") for i, c in enumerate(ties)]),
        allowMissingColumns=True)
    # At equal times the later side comes first, so it never sees a row of its own instant.
    placed = sequence_rows(events, ["_key"], "_at", ["_kind", *[f"_tie_{i}" for i in range(len(ties))]],
                           carry=["match"], carry_prefix="_last_")
    near = F.col("_at") <= F.col(f"_last_match.{earlier_ts}") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(within_seconds))
    return placed.where("_kind = 0").select("_row.*", F.when(near, F.col("_last_match")).alias("match"))


def count_near(
    rows: DataFrame,
    others: DataFrame,
    on: str,
    ts: str,
    others_ts: str,
    within_seconds: int,
    counts: dict[str, Column],
    after: bool = False,
) -> DataFrame:
    """Add to each of ``rows`` how many of ``others`` with the same ``on`` lie at most
    ``within_seconds`` before it (``after``: after it), its own instant left out. ``counts`` names
    the new columns and the condition on ``others`` that each of them counts.

    Time is cut into blocks as long as the window. Each of ``others`` goes to its own block and
    the next, so a running count inside a block sees the whole window. The work grows with the
    rows, not with their pairs.
    """
    block, step = within_seconds, -1 if after else 1
    flags = [F.when(c, 1).alias(f"_n_{i}") for i, c in enumerate(counts.values())]
    placed = others.where(F.col(on).isNotNull() & F.col(others_ts).isNotNull()).select(
        F.col(on).alias("_key"), F.unix_micros(others_ts).alias("_at"), *flags,
        F.explode(F.array(time_bin(others_ts, block), time_bin(others_ts, block) + step)).alias("_block"))
    mixed = rows.select(
        F.col(on).alias("_key"), F.unix_micros(ts).alias("_at"), time_bin(ts, block).alias("_block"),
        F.struct("*").alias("_row"),
    ).unionByName(placed, allowMissingColumns=True)
    reach = within_seconds * 1_000_000
    near = Window.partitionBy("_key", "_block").orderBy("_at").rangeBetween(*((1, reach) if after else (-reach, -1)))
    counted = mixed.select("_row", *[F.count(f"_n_{i}").over(near).alias(name) for i, name in enumerate(counts)])
    return counted.where("_row IS NOT NULL").select("_row.*", *counts)


def count_around(events: DataFrame, on: str, ts: str, asked: Column, counts: dict[str, tuple[Column, int, int]]) -> DataFrame:
    """The ``events`` that are ``asked``, each with how many events of the same ``on`` lie around it. ``counts`` gives
    for each new column the condition on the events it counts, and how many seconds it looks back and ahead of a row;
    events at the row's own instant are left out.

    All counts share one shuffle. Time is cut into blocks as long as the longest look. Each event goes to its own
    block, and to another one only if rows there can see it.
    """
    width = max(max(back, ahead) for _, back, ahead in counts.values())

    def moved(seconds: int) -> Column:
        return F.col(ts) + F.make_dt_interval(secs=F.lit(seconds))

    # The first and the last moment at which a row sees the event.
    first = F.least(F.col(ts), F.col(ts), *[F.when(c, moved(-ahead)) for c, _, ahead in counts.values() if ahead])
    last = F.greatest(F.col(ts), F.col(ts), *[F.when(c, moved(back)) for c, back, _ in counts.values() if back])
    flags = {f"_n_{i}": F.when(c & F.col(ts).isNotNull(), 1) for i, (c, _, _) in enumerate(counts.values())}
    placed = events.withColumns({"_at": F.unix_micros(ts), "_asked": asked, **flags}).select(
        "*", F.explode_outer(F.sequence(time_bin(first, width), time_bin(last, width))).alias("_block"))
    near = Window.partitionBy(on, "_block").orderBy("_at")
    found = []
    for i, (name, (_, back, ahead)) in enumerate(counts.items()):
        # What lies between two moments is counted as the difference of two running counts: each row is counted once,
        # where a frame with two moving ends would be counted anew for every row.
        upto = [F.count(f"_n_{i}").over(near.rangeBetween(Window.unboundedPreceding, at)) for at in (-1, -back * 1_000_000 - 1, ahead * 1_000_000, 0)]
        found.append(((upto[0] - upto[1] if back else F.lit(0)) + (upto[2] - upto[3] if ahead else F.lit(0))).cast("long").alias(name))
    own = F.col("_asked") & F.col("_block").eqNullSafe(time_bin(ts, width))
    return placed.select(*events.columns, own.alias("_own"), *found).where("_own").drop("_own")
