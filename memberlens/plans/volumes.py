"""Daily call volume by topic: when it shifted, and what to expect next.

Calls are counted per topic and day by Spark. What is fitted to a series sees one number for each day of the
calendar, so a topic's series stays small however many calls there are, and topics are spread over tasks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers fit the series and need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shortest run of steady volume, and what a further run costs.
LEAST_DAYS, PENALTY = 7, 3.0
WEEK, YEAR = 7, 364


def daily_series(calls: DataFrame, first=None, last=None) -> DataFrame:
    """(call_topic, first, counts): each topic's calls on every day from ``first`` to ``last`` (by default of all
    topics), days without calls being 0. A NULL topic is a topic."""
    days = calls.where("call_date IS NOT NULL").groupBy("call_topic", "call_date").count()
    span = days.agg(F.coalesce(F.lit(first).cast("date"), F.min("call_date")).alias("first"), F.coalesce(F.lit(last).cast("date"), F.max("call_date")).alias("last"))
    placed = days.crossJoin(F.broadcast(span)).where(F.col("call_date").between(F.col("first"), F.col("last")))
    by_day = F.map_from_entries(F.collect_list(F.struct(F.datediff("call_date", "first"), "count")))
    filled = "transform(sequence(0, datediff(last, first)), day -> coalesce(by_day[day], 0L))"
    return placed.groupBy("call_topic", "first", "last").agg(by_day.alias("by_day")).select("call_topic", "first", F.expr(filled).alias("counts"))


def steady_runs(counts: np.ndarray) -> list[int]:
    """Where each run of steady volume starts. Squared differences from the runs' means plus a penalty per run are the
    least possible; equal totals go to fewer runs, then to the earlier first differing start."""
    n = len(counts)
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (counts, counts**2))
    penalty = PENALTY * math.log(n) * (np.diff(counts) ** 2).mean() / 2 if n > 1 else 0.0
    best, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0.0
    for start in range(n - 1, -1, -1):  # the best cut of what follows each day, the last day first
        ends = np.append(np.arange(start + LEAST_DAYS, n - LEAST_DAYS + 1), n)
        if start and n - start < LEAST_DAYS:
            continue
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = spread + penalty + best[ends]
        ties = ends[totals <= totals.min() + 1e-9 * (1.0 + abs(totals.min()))]
        end = min(ties, key=lambda e: (runs[e], e))
        best[start], runs[start], following[start] = totals.min(), runs[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def topic_shifts(calls: DataFrame) -> DataFrame:
    """Stretches of steady daily volume per topic, and the change from each to the next in percent."""
    def fit(topics: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for topic, first, counts in zip(topics["call_topic"], topics["first"], topics["counts"], strict=True):
            counts, before = np.asarray(counts, float), None
            starts = steady_runs(counts)
            for start, end in zip(starts, [*starts[1:], len(counts)], strict=True):
                mean = counts[start:end].mean()
                change = 100.0 * (mean - before) / before if before else None
                rows.append((topic, first + pd.Timedelta(days=start), first + pd.Timedelta(days=end - 1), int(counts[start:end].sum()), mean, change))
                before = mean
        return pd.DataFrame(rows, columns=["call_topic", "run_start", "run_end", "calls", "mean_daily_calls", "change_pct"])

    series = daily_series(calls).repartition("call_topic")
    return series.mapInPandas(lambda parts: map(fit, parts), "call_topic string, run_start date, run_end date, calls bigint, mean_daily_calls double, change_pct double")


def smoothed(counts: np.ndarray, ahead: int, rate: float) -> np.ndarray:
    """Expected values for the ``ahead`` days after a series: its level, to which a day adds with weight ``rate``, times
    the usual share of each weekday."""
    n = len(counts)
    weekday = np.arange(n) % WEEK
    mean = max(counts.mean(), 1e-9)
    # A weekday with few weeks behind it stays near the average day.
    usual = (np.bincount(weekday, counts, WEEK) + 4 * mean) / (np.bincount(weekday, minlength=WEEK) + 4) / mean
    weights = (1 - rate) ** np.arange(n)[::-1]
    level = (weights * counts / usual[weekday]).sum() / weights.sum()
    return level * usual[np.arange(n, n + ahead) % WEEK]


def best_rate(counts: np.ndarray, ahead: int) -> float:
    """The rate that would have forecast earlier stretches of ``ahead`` days best, by their weekly sums."""
    starts = [s for s in range(len(counts) - ahead, 2 * ahead, -4 * WEEK)][:8]

    def error(rate: float) -> float:
        missed = [smoothed(counts[:s], ahead, rate) - counts[s : s + ahead] for s in starts]
        return sum(np.abs(np.add.reduceat(m, np.arange(0, ahead, WEEK))).sum() for m in missed)

    return min((0.003, 0.01, 0.03, 0.1), key=error) if starts else 0.01


def call_volume_forecast(calls: DataFrame, first: str = "2024-10-01", days: int = 91, settled: int = 14) -> DataFrame:
    """Expected calls per topic on each of the ``days`` from ``first`` on. ``calls`` has the current rows known by then.

    The last ``settled`` days before are left out, as some of their calls have yet to come in. Each topic's series is
    smoothed with the rate that suits its own past."""
    start = pd.Timestamp(first)
    known = calls.where(F.col("call_topic").isNotNull())
    series = daily_series(known, last=(start - pd.Timedelta(days=settled + 1)).date())
    silent = known.select("call_topic").distinct().join(series, "call_topic", "left")  # topics whose calls all came later

    def fit(topics: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for topic, counts in zip(topics["call_topic"], topics["counts"], strict=True):
            counts = np.asarray(counts if counts is not None else [0.0], float)
            expected = smoothed(counts, settled + days, best_rate(counts, days))[settled:]
            rows += [(topic, start + pd.Timedelta(days=i), float(x)) for i, x in enumerate(expected)]
        return pd.DataFrame(rows, columns=["call_topic", "call_date", "forecast_calls"])

    return silent.select("call_topic", "counts").mapInPandas(lambda parts: map(fit, parts), "call_topic string, call_date date, forecast_calls double")
