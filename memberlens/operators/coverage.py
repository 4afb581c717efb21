"""Greedy choice of the options that cover most, each row counted once.

Rows that the same options cover are alike, so rows are first added up by their set of options;
all further work is on these few sums. Each job then counts, among what no chosen option
covers, every option and every pair of them. From these counts the first choice is certain, and so
are further ones as long as the overlaps that are not known can't change the order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def option_sets(rows: DataFrame, options: str, sums: dict) -> DataFrame:
    """One stored row per distinct set of options, sorted, with the ``sums`` over its rows."""
    return rows.withColumn(options, F.array_sort(options)).groupBy(options).agg(*[s.alias(name) for name, s in sums.items()]).checkpoint()


def certain_choices(gains: dict, overlaps: dict, rest: int, order: Callable) -> list:
    """The options to choose next, as far as the counts settle it. ``rest`` bounds the gain of options that are not
    among ``gains``; equal gains go by ``order``."""
    chosen: list = []
    while True:
        known = [[overlaps.get((c, o), 0) for c in chosen] for o in gains]
        most = {o: gains[o] - max(shared, default=0) for o, shared in zip(gains, known, strict=True) if o not in chosen}
        least = {o: gains[o] - sum(shared) for o, shared in zip(gains, known, strict=True) if o not in chosen}
        ranked = sorted(most, key=lambda o: (-most[o], order(o)))
        if not ranked:
            return chosen
        first = ranked[0]
        if least[first] <= max(0, rest) or any((-least[first], order(first)) > (-most[o], order(o)) for o in ranked[1:]):
            return chosen
        chosen.append(first)


def greedy_cover(sets: DataFrame, options: str, n: str, order: Callable, at_once: int = 200) -> Sequence:
    """Options in the order of a greedy choice: each next one covers the most that no earlier one covers, ties by
    ``order``, until none covers anything new. ``sets`` comes from :func:`option_sets`; about ``at_once`` options
    with the highest gain, and how they overlap, are compared in one job."""
    chosen: list = []
    while True:
        left = sets.where(~F.arrays_overlap(options, F.lit(chosen).cast("array<string>"))) if chosen else sets
        each = left.select(F.explode(options).alias("option"), options, n)
        summed = each.groupBy("option").agg(F.sum(n).alias("gain")).where("gain > 0")
        # Equal gains have equal ranks, so all options that tie are compared.
        top = summed.withColumn("rank", F.rank().over(Window.orderBy(F.desc("gain")))).where(F.col("rank") <= at_once).collect()
        if not top:
            return chosen
        gains = {row["option"]: row["gain"] for row in top}
        rest = 0 if len(top) < at_once else min(gains.values()) - 1
        among = F.array_intersect(options, F.lit(list(gains)))
        pairs = each.where(F.col("option").isin(list(gains))).select("option", F.explode(among).alias("other"), n).groupBy("option", "other").agg(F.sum(n).alias("n"))
        overlaps = {(row["option"], row["other"]): row["n"] for row in pairs.collect()}
        chosen += certain_choices(gains, overlaps, rest, order)
