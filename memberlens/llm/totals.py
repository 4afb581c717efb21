"""Running totals that never pass through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, amount: str, keys: Sequence[str], slice_: str, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over the rows up to each, by ``keys``, in the order of the
    column ``slice_`` and then ``order``. Totals by slice give each slice its start; rows are added up
    within their slice. Keys and slices are never NULL."""
    earlier = Window.partitionBy(*keys).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys, slice_).agg(F.sum(amount).alias("_sum"))
    starts = starts.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(starts, [*keys, slice_]).withColumn(name, F.col("_start") + F.sum(amount).over(within)).drop("_start")
