"""Volume shifts, forecasts and journey steps against brute force and held-out months."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens import queries
from memberlens.plans.silver import current_rows
from memberlens.plans.steps import journey_step_effects
from memberlens.plans.volumes import steady_runs, topic_shifts
from memberlens.sources.feeds import read_feeds


def _runs_by_hand(counts):
    """Every way to cut a short series, compared by total, number of runs and starts."""
    n = len(counts)
    penalty = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / max(1, n - 1) / 2

    def cost(start, end):
        mean = sum(counts[start:end]) / (end - start)
        return sum((x - mean) ** 2 for x in counts[start:end]) + penalty

    @cache
    def ways(start):
        found = [((start,), cost(start, n))] if n - start >= 7 or start == 0 else []
        return found + [((start, *rest), cost(start, end) + total) for end in range(start + 7, n - 6) for rest, total in ways(end)]

    return list(min(ways(0), key=lambda way: (round(way[1], 6), len(way[0]), way[0]))[0])


def test_steady_runs_match_every_cut():
    pick = random.Random(6)
    for _ in range(60):
        n, level = pick.randint(1, 34), pick.choice([0, 3, 20])
        counts = [max(0, level * (1 + (i > n // 2)) + pick.randint(-2, 2)) for i in range(n)]
        assert steady_runs(np.array(counts, float)) == _runs_by_hand(counts)


def test_planted_shifts_are_found_and_flat_series_stay_whole(spark):
    """Made-up calls: one topic doubles on a known day, one stays flat, one is rare and has no name."""
    day, pick, rows = dt.date(2024, 1, 1), random.Random(3), []
    for i in range(200):
        for topic, n in (("doubles", 10 if i < 90 else 20), ("flat", 15), (None, i == 50)):
            rows += [(topic, day + dt.timedelta(days=i))] * max(0, n + (pick.randint(-2, 2) if n > 1 else 0))
    found = defaultdict(list)
    for row in topic_shifts(spark.createDataFrame(rows + [("flat", None)], "call_topic string, call_date date")).orderBy("run_start").collect():
        found[row.call_topic].append(row)
    assert [r.run_start for r in found["doubles"]] == [day, day + dt.timedelta(days=90)]
    assert found["doubles"][0].change_pct is None and 80 < found["doubles"][1].change_pct < 120
    assert len(found["flat"]) == len(found[None]) == 1 and found[None][0].calls == 1
    assert all(rows[-1].run_end == day + dt.timedelta(days=199) and rows[0].run_start == day for rows in found.values())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_dir, folder):
    root, first = f"{data_dir}/{folder}", dt.date(2024, 10, 1)
    calls = current_rows(read_feeds(spark, root, ["call_center"])["call_center"], "call_center")
    actual = Counter({(r.call_topic, r.call_date): r["count"] for r in calls.groupBy("call_topic", "call_date").count().collect()})
    rows = queries.call_volume_forecast(spark, root).collect()
    topics = {r.call_topic for r in rows}
    assert len(rows) == 91 * len(topics) == len({(r.call_topic, r.call_date) for r in rows}) and all(0 <= r.forecast_calls < math.inf for r in rows)
    weeks = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in rows:
        week = weeks[r.call_topic, (r.call_date - first).days // 7]
        for i, n in enumerate((actual[r.call_topic, r.call_date], r.forecast_calls, actual[r.call_topic, r.call_date - dt.timedelta(days=364)])):
            week[i] += n
    missed, naive = (sum(abs(w[0] - w[i]) for w in weeks.values()) for i in (1, 2))
    assert missed < 0.8 * naive


def _effects_by_hand(journeys):
    """Chances from the moves of whole journeys, with one equation system for each step left out."""
    moves, events = defaultdict(Counter), Counter()
    for *steps, end in journeys:
        events.update(steps)
        for before, after in zip(["start", *steps], [*steps, end]):
            moves[before][after] += 1
    names = ["start", *events]

    def chances(without=None):
        a, b = np.eye(len(names)), np.zeros(len(names))
        for i, name in enumerate(names):
            for after, n in moves[name].items():
                share = n / moves[name].total()
                if after == "call":
                    b[i] += share
                elif after != "quiet" and after != without:
                    a[i, names.index(after)] -= share
        return dict(zip(names, np.linalg.solve(a, b)))

    whole = chances()
    return {s: (n, whole[s], 1 - chances(s)["start"] / whole["start"]) for s, n in events.items()}


def test_step_effects_match_solving_each_chain(spark, data_dir):
    events = queries.Layers(spark, f"{data_dir}/sf0.001").events
    by_member = defaultdict(list)
    for r in events.where("event_timestamp IS NOT NULL").collect():
        by_member[r.member_id].append((r.event_timestamp, r.event_type, r["_source_id"] or "", (r.event_type, r.event_subtype, r.is_negative_event)))
    journeys = []
    for rows in by_member.values():
        journey, last = [], None
        for at, kind, _, step in sorted(rows, key=lambda r: r[:3]):
            near = last is not None and at - last <= dt.timedelta(hours=24)
            if journey and (kind == "call" or not near):
                journeys.append([*journey, "call" if kind == "call" and near else "quiet"])
                journey = []
            if kind != "call":
                journey.append(step)
            last = at
        if journey:
            journeys.append([*journey, "quiet"])
    expected = _effects_by_hand(journeys)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in journey_step_effects(events).collect()}
    assert found.keys() == expected.keys() and len(found) > 30
    for step, (n, chance, effect) in expected.items():
        assert found[step][0] == n and found[step][1:] == pytest.approx((chance, effect), abs=1e-9)
    assert journey_step_effects(events.limit(0)).collect() == []
