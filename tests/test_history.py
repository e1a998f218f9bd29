"""Trend history and the effect of nudges against plain loops over the same rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pandas as pd

from hearthmeter.operators.history import usage_history_trends
from hearthmeter.operators.outcomes import nudge_effect
from hearthmeter.plans.outcome_jobs import sent_nudges
from tests.helpers import assert_frames_match

FIRST = date(2024, 11, 25)


def test_trends_count_homes_and_find_the_calendar_period_before(spark):
    homes = [(1, " Ulm ", "South"), (2, "Ulm", "North"), (3, "ulm", "South"), (4, None, "South"), (5, "  ", None)]
    pick = random.Random(3)
    # Home 6 has no profile; days 10 to 17 have no readings, so the period before may be missing.
    rows = [(pick.randint(1, 6), datetime(2024, 11, 25) + timedelta(days=pick.choice([*range(10), *range(18, 45)]), hours=pick.randrange(24)),
             pick.choice([None, 0.5, 2.0, 3.25]), pick.choice([None, 0.1, 0.3])) for _ in range(300)] + [(1, None, 5.0, 0.1)]
    place = {h: ((r or "").strip() or "Unknown", (c or "").strip() or "Unknown") for h, c, r in homes}
    sums, members = defaultdict(lambda: [0.0, 0.0]), defaultdict(set)
    for home, ts, kwh, tariff in rows:
        if ts is None:
            continue
        day, (region, city) = ts.date(), place.get(home, ("Unknown", "Unknown"))
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            for level in (("fleet", "All", "All"), ("region", region, "All"), ("city", region, city)):
                members[(*level, period, start)].add(home)
                sums[(*level, period, start)][0] += kwh or 0
                sums[(*level, period, start)][1] += (kwh or 0) * (tariff or 0)

    def before(key):
        start = {"day": key[4] - timedelta(days=1), "week": key[4] - timedelta(days=7), "month": (key[4] - timedelta(days=1)).replace(day=1)}[key[3]]
        earlier = (*key[:4], start)
        return sums[earlier][0] / len(members[earlier]) if earlier in members else None

    names = ["level", "region", "city", "period", "start_date", "n_homes", "kwh", "cost_usd", "co2_kg", "kwh_per_home", "previous_kwh_per_home"]
    want = pd.DataFrame([(*k, len(m), *sums[k], sums[k][0] * 0.45, sums[k][0] / len(m), before(k)) for k, m in list(members.items())], columns=names)
    readings = spark.createDataFrame(rows, "home_id long, ts timestamp_ntz, kwh double, tariff double")
    got = usage_history_trends(readings, spark.createDataFrame(homes, "home_id long, city string, region string"))
    assert got.columns == names
    assert_frames_match(got.toPandas(), want, names[:5])
    assert usage_history_trends(readings.limit(0), spark.createDataFrame(homes, "home_id long, city string, region string")).count() == 0


def test_nudge_effect_equals_a_plain_loop(spark):
    pick, n_days = random.Random(5), 3
    used = {(h, FIRST + timedelta(days=d)): pick.random() * 9 for h in range(1, 13) for d in range(30) if pick.random() < 0.6}
    nudges = [(k, pick.randint(1, 6), FIRST + timedelta(days=pick.randrange(-5, 36))) for k in range(25)]
    nudges += [(25, 1, nudges[0][2]), (26, 1, nudges[0][2]), (27, 99, FIRST + timedelta(days=9)), (28, 2, date(2020, 1, 1))]

    def means(home, day):
        sides = [[used[home, at] for k in range(1, n_days + 1) if (home, at := day + timedelta(days=s * k)) in used] for s in (-1, 1)]
        return [sum(s) / len(s) if s else None for s in sides]

    want = []
    for reply, home, day in nudges:
        b, a = means(home, day)
        changes = []
        for peer in range(1, 13):
            x, y = means(peer, day)
            if None not in (x, y) and not any(h == peer and abs((d - day).days) <= n_days for _, h, d in nudges):
                changes.append(y - x)
        peer_change = sum(changes) / len(changes) if changes else None
        effect = None if None in (a, b, peer_change) else round(a - b - peer_change, 6)
        want.append((reply, home, day, b, a, len(changes), peer_change, effect))
    names = ["reply_id", "home_id", "day", "before_kwh", "after_kwh", "n_peers", "peer_change_kwh", "effect_kwh"]
    got = nudge_effect(spark.createDataFrame(nudges, "reply_id long, home_id long, day date"),
                       spark.createDataFrame([(h, d, k) for (h, d), k in used.items()], "home_id long, day date, kwh double"), n_days)
    assert got.columns == names
    assert_frames_match(got.toPandas(), pd.DataFrame(want, columns=names), ["reply_id"], tol=2e-6)


def test_only_usable_nudges_with_a_request_count(spark):
    at = datetime(2024, 12, 3, 23, 59)
    # Replies and requests are made up for this test.
    replies = [(1, 7, "Nudge", at, '{"message": "hi"}'), (2, 7, "chat", at, "hi"), (3, 7, "nudge", at, "{bad"), (4, 9, "nudge", at, "hi"), (5, 7, "nudge", at, " "), (6, 7, None, at, "hi")]
    found = sent_nudges(spark.createDataFrame(replies, "reply_id long, request_id long, kind string, created_at timestamp_ntz, raw_text string"),
                        spark.createDataFrame([(7, 70), (8, 80)], "request_id long, home_id long"))
    assert [tuple(r) for r in found.collect()] == [(1, 70, date(2024, 12, 3))]
