"""Leaderboard, spike episodes and forecast accuracy against plain loops over the same readings."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd

from hearthmeter.operators import outcomes as O
from tests.helpers import assert_frames_match

READING = "reading_id long, home_id long, ts timestamp_ntz, appliance string, kwh double, received_at timestamp_ntz"
NOON = datetime(2024, 12, 31, 12)


def readings(spark, rows):
    return spark.createDataFrame([(i, *r, r[1] + timedelta(minutes=1) if r[1] else NOON) for i, r in enumerate(rows)], READING)


def test_leaderboard_ranks_savings_and_shares_places(spark):
    rows, use = [], {1: (10, 5), 2: (10, 5), 3: (4, 6), 4: (9, 1), 5: (3, None), 6: (8, 7)}
    for home, (earlier, recent) in use.items():
        rows.append((home, datetime(2024, 11, 5, 9), "a", float(earlier)))
        rows.append((home, datetime(2024, 12, 31, 9), "a", 99.0))
        if recent:
            rows.append((home, datetime(2024, 12, 3, 0), "a", float(recent)))
            rows.append((home, datetime(2024, 12, 30, 23), "a", float(recent)))
    places = spark.createDataFrame([(h, None if h == 6 else "X", "Y") for h in use], "home_id long, city string, region string")
    got = {r.home_id: r for r in O.neighborhood_leaderboard(readings(spark, rows), places, "2024-12-31").collect()}
    assert {h: (r.place, r.saved_co2_kg) for h, r in got.items()} == {1: (2, 2.25), 2: (2, 2.25), 3: (4, -0.9), 4: (1, 3.6)}
    assert {(r.n_homes, r.average_saved_co2_kg) for r in got.values()} == {(4, 1.8)}


def test_spike_episodes_cross_midnight_and_end_at_gaps(spark):
    night = datetime(2024, 12, 30, 22)
    rows = [(1, night + timedelta(hours=h, minutes=m), label, kwh) for h, m, label, kwh in [
        (0, 5, "b", 1.0), (0, 50, "a", 1.0), (1, 0, None, 5.0), (2, 0, "a", 2.0), (2, 1, "b", 2.0),
        (3, 0, "a", 1.0), (5, 0, None, 3.0), (7, 0, "c", 1.44)]] + [(2, night, "a", 0.83), (1, None, "a", 9.0), (1, night, "a", None)]
    homes = spark.createDataFrame([(2, "small")], "home_id long, home_size string")
    got = sorted(tuple(r) for r in O.usage_spike_episodes(readings(spark, rows), homes).select(
        "home_id", "start_ts", "end_ts", "hours", "kwh", "excess_kwh", "top_appliance").collect())
    at = lambda h: night + timedelta(hours=h)
    assert got == [(1, at(0), at(3), 3, 11.0, 7.4, "a"), (1, at(5), at(6), 1, 3.0, 1.8, None), (1, at(7), at(8), 1, 1.44, 0.24, "c")]


def test_forecast_accuracy_equals_a_plain_loop(spark):
    start = datetime(2024, 12, 1)
    steps = [(f, 1 + f % 2, start + timedelta(hours=f), k, start + timedelta(hours=f + gap * k), None if k == 3 else k / 2.0)
             for f, gap in ((1, 1), (2, 7), (3, 30), (4, 1)) for k in range(1, 7)]
    steps += [(5, 3, start, 1, start, 1.0), (5, 3, start, 2, None, 1.0), (6, 4, start, 1, datetime(9999, 1, 1), 2.0)]
    used = [(1 + i % 3, start + timedelta(minutes=37 * i), "a", None if i % 11 == 0 else i % 7 / 4.0) for i in range(400)]
    frame = spark.createDataFrame(steps, "forecast_id long, home_id long, written_at timestamp_ntz, step int, ts timestamp_ntz, predicted_kwh double")
    files, want = defaultdict(set), defaultdict(list)
    for f, _, _, _, ts, _ in steps:
        if ts:
            files[f].add(ts)
    for f, home, written, _, ts, predicted in steps:
        actual = []
        if ts:
            times = sorted(files[f])
            k = times.index(ts)
            length = times[k + 1] - ts if k + 1 < len(times) else ts - times[k - 1] if k else timedelta(hours=1)
            actual = [e for h, at, _, e in used if h == home and e is not None and ts <= at < ts + length and at + timedelta(minutes=1) > written]
        want[home].append((predicted, sum(actual)) if actual and predicted is not None else None)
    rows = []
    for home, pairs in want.items():
        hit = [p for p in pairs if p]
        rows.append((home, len(pairs), len(hit), *((sum(p for p, _ in hit), sum(a for _, a in hit), sum(abs(p - a) for p, a in hit) / len(hit)) if hit else (None,) * 3)))
    expected = pd.DataFrame(rows, columns=["home_id", "steps", "scored_steps", "predicted_kwh", "actual_kwh", "mae"])
    assert_frames_match(O.forecast_accuracy_by_home(frame, readings(spark, used)).toPandas(), expected, ["home_id"])
