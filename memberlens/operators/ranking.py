"""Ordering helpers: whole-table ranks, top-n, label order, lookback windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """1, 2, ... over the whole table in ``order``; no shared ranks.

    Used on aggregates whose size is bounded by their grouping domain
    (topics, days, member groups), never on raw feeds: a window without a
    partition runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def banded_rank(df: DataFrame, measure: str, tiebreak: Sequence[str], name: str,
                bands_per_doubling: int = 16) -> DataFrame:
    """1, 2, ... over the whole table by ``measure`` descending (NULL last), ties by
    ``tiebreak`` ascending (NULL first); no shared ranks.

    Without a single-task sort: each row's band is its value on a log scale
    (``bands_per_doubling`` bands per doubling, sign-aware), so bands follow the
    value order and equal values share a band. Each band is ranked in its own
    task and shifted by the row counts of the bands before it; the band table
    has at most about a thousand rows for any double, so it is broadcast.
    """
    x = F.col(measure)
    k = F.lit(float(bands_per_doubling))
    up = F.floor(F.log2(F.lit(1.0) + F.abs(x)) * k)
    level = F.when(x >= 0, up).otherwise(-up - 1)
    banded = df.withColumn("_band", F.when(x.isNull(), F.lit(None)).otherwise(-level))
    sizes = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_band",
        F.coalesce(F.sum("_n").over(Window.orderBy(F.col("_band").asc_nulls_last())
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_band").orderBy(x.desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tiebreak])
    ranked = banded.withColumn("_r", F.row_number().over(within))
    ranked = ranked.join(F.broadcast(offsets), ranked["_band"].eqNullSafe(offsets["_band"])).drop(offsets["_band"])
    return ranked.withColumn(name, (F.col("_offset") + F.col("_r")).cast("int")).drop("_band", "_r", "_offset")


def top_n(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Sort by ``order`` and keep the first ``n`` rows (all when ``n`` is None).

    ``orderBy`` + ``limit`` plans as a distributed top-k (TakeOrderedAndProject).
    """
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, to eyeball a table just written (no ordering implied)."""
    return df.limit(n)


def label_position(c: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of the label in ``labels``; NULL for other values."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(c == label, i) if expr is None else expr.when(c == label, i)
    return expr


def lookback(df: DataFrame, date_col: str, days: int, as_of=None) -> DataFrame:
    """Rows dated ``as_of - days`` or later (no upper bound); ``as_of`` defaults to today."""
    anchor = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.where(F.col(date_col) >= F.date_sub(anchor, days))


def moving_average(df: DataFrame, cols: dict[str, str], order: str, rows: int = 7) -> DataFrame:
    """Mean over this row and up to ``rows - 1`` earlier rows, for each ``{out: col}``.

    Meant for one-row-per-date tables, whose size is bounded by the calendar.
    """
    w = Window.orderBy(F.col(order).asc_nulls_first()).rowsBetween(-(rows - 1), 0)
    for out, c in cols.items():
        df = df.withColumn(out, F.avg(c).over(w))
    return df
