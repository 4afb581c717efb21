"""Keep the current row of each business key.

Feeds are append-only: a key can arrive again in a later batch (corrected or
re-sent) and a batch can repeat a row verbatim. The current row is the one of
the latest load; ties fall to the row whose other columns, compared left to
right with NULL lowest, are greatest, so the choice never depends on file or
partition order. All NULL keys together count as one key.

The plan is ``row_number() == 1`` over a window on the key. Spark turns that
filter into a ``WindowGroupLimit`` that keeps one row per key inside each task
before the shuffle, so repeated keys (even a very hot one) are collapsed
map-side and only one candidate per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_order(df: DataFrame, keys: Sequence[str], order: str = "ingestion_timestamp") -> list:
    """Descending order of preference among rows sharing ``keys``."""
    rest = [c for c in df.columns if c not in keys and c != order]
    return [F.col(order).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]


def dedup_latest(df: DataFrame, keys: str | Sequence[str], order: str = "ingestion_timestamp") -> DataFrame:
    """One row per key value: the latest by ``order``, ties broken on the other columns."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*latest_order(df, keys, order))
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
