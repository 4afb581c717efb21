"""Number rows per key in time order and look back one row, without hot keys.

``row_number()`` and ``lag()`` over a window partitioned by member put all of a
member's rows into one task; one shared login that owns a tenth of all
traffic then dominates the stage. Here the work is split by (key, time slot):

1. rows are numbered, and look back, within their (key, slot);
2. the last row of each (key, slot), which the local window already marks,
   is the slot's summary (row count and last values); a window over these
   summaries (a few hundred rows per key at most) turns counts into offsets
   and fetches the previous slot's last row;
3. the summary joins back on (key, slot). Both are never NULL here (keys are wrapped in
   a struct), so this is a plain equality and the rows stay in the partitions of step 1.
   Attributes of a key (``attributes``) come along with the summary, which has fewer and
   narrower rows than the events.

The result equals the single-window answer: the order is time first, so
slots are contiguous ranges of the order, and NULL times (ordered first)
form a slot of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.columns import time_bin

DAY = 86_400
#: A slot for keys with few rows a day: their summaries are then much fewer than the rows.
QUARTER = 91 * DAY


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str] = (),
    seq_col: str = "seq",
    prev: Sequence[str] = (),
    prev_prefix: str = "prev_",
    carry: Sequence[str] = (),
    carry_prefix: str = "last_",
    slot_seconds: int = DAY,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add ``seq_col`` (1, 2, ... per ``keys`` ordered by ``ts`` then ``tiebreak``,
    NULLs first); for each column in ``prev``, ``prev_prefix + column`` holding
    that column's value on the row before (NULL on the first row); and for each
    column in ``carry``, ``carry_prefix + column`` holding its last non-NULL value
    at or before the row.

    NULL key values form a group of their own.

    ``attributes`` has one row per key, with the ``keys`` and new columns. The rows get these
    columns, and rows whose key it lacks (or is NULL) are left out.
    """
    keys = list(keys)
    groups = [f"_key_{k}" for k in keys]
    wrapped = [F.struct(F.col(k)).alias(g) for k, g in zip(keys, groups)]
    used = {ts, *tiebreak, *prev, *carry}
    order = [F.col(c).asc_nulls_first() for c in (ts, *tiebreak)]
    # Rows without a time lie in the first slot, before all times.
    slot = F.coalesce(time_bin(F.col(ts), slot_seconds), F.lit(-(1 << 63)))
    slotted = df.select(*[c for c in df.columns if c not in keys or c in used], *wrapped, slot.alias("_slot"))

    w_local = Window.partitionBy(*groups, "_slot").orderBy(*order)
    whole = Window.partitionBy(*groups, "_slot")
    local = slotted.withColumn("_lseq", F.row_number().over(w_local)).withColumn("_lcnt", F.count(F.lit(1)).over(whole))
    for c in prev:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(w_local))
    upto = w_local.rowsBetween(Window.unboundedPreceding, 0)
    for c in carry:
        local = local.withColumn(f"_lcarry_{c}", F.last(c, ignorenulls=True).over(upto))

    # The last row of each (key, slot) already holds the slot's row count, its values
    # and its carried values: the summary needs no aggregation pass of its own.
    summary = local.where(F.col("_lseq") == F.col("_lcnt")).select(
        *groups, "_slot", F.col("_lcnt").alias("_n"),
        *([F.struct(*[F.col(c) for c in prev]).alias("_last")] if prev else []),
        *[F.col(f"_lcarry_{c}").alias(f"_slot_{c}") for c in carry],
    )
    w_slots = Window.partitionBy(*groups).orderBy("_slot")
    earlier = w_slots.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if prev:
        summary = summary.withColumn("_before", F.lag("_last").over(w_slots))
    for c in carry:
        summary = summary.withColumn(f"_cbefore_{c}", F.last(f"_slot_{c}", ignorenulls=True).over(earlier))
    added = []
    if attributes is not None:
        added = [c for c in attributes.columns if c not in keys]
        summary = summary.join(attributes.dropna(subset=keys).select(*wrapped, *added), groups)
    summary = summary.select(
        *groups, "_slot", "_offset", *(["_before"] if prev else []), *[f"_cbefore_{c}" for c in carry], *added)

    out = local.join(summary, [*groups, "_slot"])
    return out.select(
        *[F.col(f"_key_{c}.{c}").alias(c) if c in keys else F.col(c) for c in df.columns],
        *added,
        (F.col("_offset") + F.col("_lseq")).cast("int").alias(seq_col),
        *[F.when(F.col("_lseq") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lprev_{c}")).alias(f"{prev_prefix}{c}") for c in prev],
        *[F.coalesce(F.col(f"_lcarry_{c}"), F.col(f"_cbefore_{c}")).alias(f"{carry_prefix}{c}") for c in carry],
    )
