"""Rebuild a keyed table by merging its load batches in load order.

The merges run on Python workers; this module registers itself to be pickled by value, so workers need no
installed copy of the package.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.operators.dedup import dedup_latest
from memberlens.sources.lakehouse import Lakehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGE = "_load timestamp, _inserted bigint, _updated bigint"


def _merge_loads(rows: pa.Table) -> pa.Table:
    """Merge the loads of some keys into their table one by one, in load order. Rows without ``_load`` are the table so
    far. Returns the table's rows afterwards and, for each load, a row with the keys it inserted and updated."""
    rows = rows.sort_by("_load")  # NULL comes last
    loads = rows["_load"].combine_chunks()
    keys = rows["_key"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    held = np.full(len(keys), -1)  # where the table's row of each key stands
    first = len(loads) - loads.null_count
    held[keys[first:]] = np.arange(first, len(keys))
    times = loads[:first].cast(pa.int64()).to_numpy()
    starts = np.flatnonzero(np.diff(times, prepend=times[0] - 1)) if first else np.zeros(0, np.int64)
    merges = []
    for start, end in zip(starts, np.append(starts, first)[1:], strict=True):
        batch = keys[start:end]  # each key once
        new = int((held[batch] < 0).sum())
        held[batch] = np.arange(start, end)
        merges.append((new, int(end - start) - new))
    kept = rows.take(pa.array(held[held >= 0])).drop_columns(["_load", "_key"])
    counts = pa.table([loads.take(pa.array(starts)), *(pa.array([m[i] for m in merges], pa.int64()) for i in (0, 1))], ["_load", "_inserted", "_updated"])
    return pa.concat_tables([kept, counts], promote_options="default")


def replay_merge(lake: Lakehouse, rows: DataFrame, key: str, layer: str, table: str, loads: int | None = None,
                 part_rows: int = 250_000) -> DataFrame:
    """Merge the load batches of ``rows`` into a keyed table in load order, after the last one it has merged before
    (at most ``loads`` of them). One row per merged batch: its rows, keys inserted and updated, keys afterwards.

    Keys are dealt to tasks, and each task merges every batch into its own keys' table in turn. What the merges
    counted is stored with the rows, as one version that replaces the last: a run that stops leaves either all of its
    merges or none. A batch first shrinks to one row per key, so a common key stays small. Rows without a load time
    take no part.
    """
    order, columns = "ingestion_timestamp", rows.columns
    pending = rows.where(F.col(order).isNotNull())
    known = lake.read(layer, table) if lake.exists(layer, table) else None
    if known is not None:
        merged_until = known.agg(F.max("_load")).first()[0]
        pending = pending if merged_until is None else pending.where(F.col(order) > F.lit(merged_until))
    if loads is not None:
        last = pending.select(order).distinct().orderBy(order).limit(loads).agg(F.max(order)).first()[0]
        pending = pending.where(F.col(order) <= F.lit(last))
    batch = dedup_latest(pending, [key, order]).withColumn("_load", F.col(order).cast("timestamp"))
    if known is not None:
        batch = batch.unionByName(known.where("_load IS NULL").select(*columns, "_load"))
    parts = batch.count() // part_rows + 1
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    schema = ", ".join([f"`{c}` {kind}" for c, kind in rows.dtypes] + [MERGE])
    merged = batch.withColumn("_key", F.col(key)).groupBy(part).applyInArrow(_merge_loads, schema).checkpoint()
    sizes = pending.groupBy(F.col(order).cast("timestamp").alias("_load")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = merged.where("_load IS NOT NULL").groupBy("_load").agg(F.sum("_inserted").alias("_inserted"), F.sum("_updated").alias("_updated"))
    result = merged.where("_load IS NULL").unionByName(counts.join(sizes, "_load"), allowMissingColumns=True)
    if known is not None:
        result = result.unionByName(known.where("_load IS NOT NULL"))
    lake.replace(result, layer, table)
    so_far = Window.orderBy("_load").rowsBetween(Window.unboundedPreceding, 0)  # one row per load
    return lake.read(layer, table).where("_load IS NOT NULL").select(
        F.col("_load").alias(order), F.col("_rows").alias("batch_rows"), F.col("_inserted").alias("inserted"),
        F.col("_updated").alias("updated"), F.sum("_inserted").over(so_far).alias("table_rows"))


def replayed_rows(lake: Lakehouse, layer: str, table: str) -> DataFrame:
    """The current rows of a table that :func:`replay_merge` fills."""
    stored = lake.read(layer, table).where("_load IS NULL")
    return stored.drop("_load", "_inserted", "_updated", "_rows")
