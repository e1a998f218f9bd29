"""Jobs against plain pandas versions written from their definitions, on whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd
import pytest

from hearthmeter import config as C
from hearthmeter.plans import analysis_jobs, coaching_jobs, seasonal_jobs, usage_jobs

AS_OF = pd.Timestamp(C.DEFAULT_AS_OF)
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def r(x, d):
    """Half-even rounding to d places after snapping to 9 places."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    snapped = np.rint(x * 1e9)
    return float(np.rint(snapped / 10 ** (9 - d)) / 10 ** d) + 0.0


def tidy(s):
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return None
    s = s.strip(WS)
    return s or None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def current(folder):
    m = table(folder, "meter_readings").sort_values("received_at")
    m = m.drop_duplicates("reading_id", keep="last")
    m = m[m.home_id.notna()].copy()
    for c in ("appliance", "city", "region"):
        m[c] = m[c].map(tidy)
    return m


def test_hourly_usage_24h(spark, folder):
    cur = current(folder)
    cur = cur[cur.ts.notna()]
    want = {}
    for home, g in cur.groupby("home_id"):
        taken = g[g.ts >= AS_OF - pd.Timedelta(hours=24)]
        if taken.empty:
            taken = g.sort_values(["ts", "reading_id"], ascending=[False, True]).head(24)
        for hour, h in taken.groupby(taken.ts.dt.hour):
            want[(int(home), int(hour))] = r(float(h.kwh.sum(skipna=True)), 3)
    got = {(x.home_id, x.hour): x.kwh for x in usage_jobs.hourly_usage_24h(spark, folder).collect()}
    assert got == want


def test_home_location(spark, folder):
    cur = current(folder)
    cur = cur[cur.ts.notna()]
    homes = table(folder, "home_profiles")
    want = {}
    for home in homes.home_id:
        g = cur[cur.home_id == home]
        if g.empty:
            want[int(home)] = f"Home {home} (No data)"
            continue
        latest = g.sort_values(["ts", "reading_id"], ascending=[False, True]).iloc[0]
        parts = []
        for c in ("city", "region"):
            v = latest[c]
            if v is None:
                counts = g[c].dropna().value_counts()
                if len(counts):
                    top = counts.max()
                    v = sorted(counts[counts == top].index)[0]
            if v is not None:
                parts.append(v)
        want[int(home)] = ", ".join(parts) if parts else f"Home {home}"
    got = {x.home_id: x.location for x in usage_jobs.home_location(spark, folder).collect()}
    assert got == want


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_clean_replies(spark, folder):
    want = {}
    for x in table(folder, "coach_replies").itertuples(index=False):
        s = (x.raw_text or "").strip(WS)
        status = None
        if x.kind.lower() == "nudge" and s.startswith("{"):
            try:
                obj = json.loads(s)
                m = obj.get("message", "") if isinstance(obj, dict) else None
                if not isinstance(m, str):
                    status = "invalid_json"
                else:
                    s = m.strip(WS)
            except ValueError:
                status = "invalid_json"
        if status is None:
            status = "empty" if s == "" else "ok"
        want[int(x.reply_id)] = (status, " ".join(s.split()) if status == "ok" else None)
    got = {x.reply_id: (x.status, x.message) for x in coaching_jobs.clean_replies(spark, folder).collect()}
    assert got == want


def test_weather_horizon(spark, folder):
    homes = table(folder, "home_profiles")
    resp = table(folder, "weather_responses")
    want = {}
    for h in homes.itertuples(index=False):
        mine = resp[resp.home_id == h.home_id]
        if mine.empty:
            continue
        top = mine.sort_values(["fetched_at", "response_id"]).iloc[-1]
        hourly = top.hourly
        if hourly is None or any(hourly[k] is None for k in hourly):
            continue
        n = min(len(hourly["time"]), len(hourly["temperature_2m"]), len(hourly["relative_humidity_2m"]))
        if n == 0:
            continue
        t = pd.Timestamp(h.requested_at).floor("min")
        ts = [pd.to_datetime(v, format="%Y-%m-%dT%H:%M", errors="coerce") for v in hourly["time"][:n]]
        k = next((i for i, v in enumerate(ts) if pd.notna(v) and v > t), 0)
        start = max(0, min(k + 3, n - 12))
        for pos in range(start, min(start + 12, n)):
            want[(int(h.home_id), pos - start + 1)] = hourly["time"][pos]
    got = {(x.home_id, x.step): x.time_text for x in analysis_jobs.weather_horizon(spark, folder).collect()}
    assert got == want


def forecast_7d(cur, homes, as_of, restrict=False):
    """Seven-day usage forecast per home, from its definition; restrict keeps ts < as_of only."""
    today = as_of.date()
    if restrict:
        cur = cur[cur.ts.notna() & (cur.ts < as_of)]
    dated_rows = cur[cur.ts.notna()].copy()
    dated_rows["day"] = dated_rows.ts.dt.date
    daily = {home: g.groupby("day").kwh.sum(min_count=0).fillna(0.0) for home, g in dated_rows.groupby("home_id")}
    want = {}
    for home in homes:
        tariffs = cur[cur.home_id == home].tariff.dropna()
        tariff = tariffs.mean() if len(tariffs) else 0.0
        tariff = C.FALLBACK_TARIFF if (not tariffs.size or tariff == 0) else tariff
        d = daily.get(home, pd.Series(dtype=float))
        for i in range(1, 8):
            day = today + dt.timedelta(days=i)
            if d.empty:
                want[(int(home), i)] = (0.0, 0.0, 0.0)
                continue
            h56 = d[[x >= today - dt.timedelta(days=56) for x in d.index]]
            h56 = h56 if len(h56) else d
            h28 = d[[x >= today - dt.timedelta(days=28) for x in d.index]]
            h28 = (h28 if len(h28) else d).sort_index()
            n = len(h28)
            if n >= 2:
                slope, intercept = np.polyfit(np.arange(n), h28.to_numpy(), 1)
            else:
                slope, intercept = 0.0, float(h28.iloc[0])
            m = float(h56.mean())
            same = h56[[x.weekday() == day.weekday() for x in h56.index]]
            s = float(same.mean()) if len(same) else m
            kwh = max(0.0, r(s + intercept + slope * (n + i) - m, 2))
            want[(int(home), i)] = (kwh, r(kwh * tariff, 2), r(kwh * 0.45, 2))
    return want


def test_usage_forecast_7d(spark, folder):
    want = forecast_7d(current(folder), table(folder, "home_profiles").home_id, AS_OF)
    got = {(x.home_id, x.day_index): (x.kwh, x.cost_usd, x.co2_kg)
           for x in seasonal_jobs.usage_forecast_7d(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=0.0100001), k


def test_backtest_usage_forecast_7d(spark, folder):
    cur = current(folder)
    homes = table(folder, "home_profiles").home_id
    dated_rows = cur[cur.ts.notna()]
    actual = dated_rows.groupby(["home_id", dated_rows.ts.dt.date]).kwh.sum(min_count=0).fillna(0.0).to_dict()
    got = {(x.home_id, x.origin, x.day_index): (x.forecast_kwh, x.actual_kwh)
           for x in seasonal_jobs.backtest_usage_forecast_7d(spark, folder, "2024-11-29", "2024-12-02").collect()}
    want = {}
    for o in pd.date_range("2024-11-29", "2024-12-02"):
        fc = forecast_7d(cur, homes, o, restrict=True)
        for (home, i), (kwh, _, _) in fc.items():
            day = (o + pd.Timedelta(days=i)).date()
            want[(home, o.date(), i)] = (kwh, actual.get((home, day), 0.0))
    assert got.keys() == want.keys()
    for k, (f, a) in want.items():
        assert got[k][0] == pytest.approx(f, abs=0.0100001), k
        assert got[k][1] == pytest.approx(a, abs=1e-9), k


def test_approx_usage_percentiles_rank_bound(spark, folder):
    daily = {}
    for x in seasonal_jobs.daily_usage(spark, folder).collect():
        daily.setdefault(x.day, []).append(x.kwh)
    for x in seasonal_jobs.approx_usage_percentiles(spark, folder).collect():
        values = sorted(daily[x.day])
        n = len(values)
        assert x.n_homes == n
        for q, got in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def _peak(ts):
    from zoneinfo import ZoneInfo
    if ts is None or pd.isna(ts):
        return False
    local = pd.Timestamp(ts).tz_localize("UTC").tz_convert(ZoneInfo("America/Chicago"))
    return 15 <= local.hour < 19


def test_analysis_chain(spark, folder):
    homes = table(folder, "home_profiles").set_index("home_id")
    baseline = {h: {"small": 0.7, "medium": 1.2, "large": 1.8}.get(s, 1.2) for h, s in homes.home_size.items()}
    files = {}
    for x in table(folder, "stored_forecasts").itertuples(index=False):
        try:
            body = json.loads(x.body) if x.body is not None else None
        except ValueError:
            body = None
        if isinstance(body, list):
            key = (x.written_at, x.forecast_id)
            if x.home_id not in files or key > files[x.home_id][0]:
                files[x.home_id] = (key, body)
    horizon = {}
    for x in analysis_jobs.weather_horizon(spark, folder).collect():
        horizon.setdefault(x.home_id, []).append(x)
    want_series, want_events, want_summary, want_top = {}, {}, {}, {}
    for home, hours in horizon.items():
        base = baseline[home]
        steps = files.get(home, (None, []))[1]
        events = []
        for h in sorted(hours, key=lambda v: v.step):
            if h.step <= len(steps):
                p = steps[h.step - 1].get("predicted_kwh")
                pred = base if p is None else float(p)
            else:
                pred = None if h.temp_c is None else max(0.1, r(base + (h.temp_c - 22) / 10, 3))
            pred = r(pred, 3)
            want_series[(home, h.step)] = pred
            dev = None if pred is None else (pred - r(base, 3)) / max(0.1, r(base, 3))
            peak = _peak(h.ts)
            if dev is not None and dev >= 0.2:
                kind, kwh, cents = "SPIKE", r(pred * 0.7 * 0.03 * 2, 3), 32 if peak else 12
            elif peak:
                kind, kwh, cents = "PEAK", 1.0, 32
            else:
                kind, kwh, cents = "NORMAL", 0.0, 0
            co2 = 0 if kind == "NORMAL" else int(r(kwh * 0.45 * 1000, 0))
            cost = 0.0 if kind == "NORMAL" else r(kwh * cents / 100, 2)
            want_events[(home, h.step)] = (kind, kwh, co2, cost)
            events.append((kwh, kind != "NORMAL", -h.step, kind))
        preds = [want_series[(home, h.step)] for h in hours if want_series[(home, h.step)] is not None]
        active = [e for e in events if e[3] != "NORMAL"]
        want_summary[home] = (r(sum(preds), 2), r(sum(e[0] for e in active), 2), len(active))
        best = max(events)
        want_top[home] = (-best[2], best[3])
    got_series = {(x.home_id, x.step): x.predicted_kwh for x in analysis_jobs.horizon_series(spark, folder).collect()}
    assert got_series.keys() == want_series.keys()
    for k, v in want_series.items():
        assert got_series[k] == pytest.approx(v, abs=1e-9) if v is not None else got_series[k] is None, k
    ev = {(x.home_id, x.step): x.type for x in analysis_jobs.detect_events(spark, folder).collect()}
    sv = {(x.home_id, x.step): (x.kwh, x.co2_g, x.cost_usd) for x in analysis_jobs.event_savings(spark, folder).collect()}
    for k, (kind, kwh, co2, cost) in want_events.items():
        assert ev[k] == kind, k
        assert sv[k][1] == co2 and sv[k][0] == pytest.approx(kwh) and sv[k][2] == pytest.approx(cost), k
    summary = {x.home_id: (x.today_kwh, x.potential_savings_kwh, x.n_events)
               for x in analysis_jobs.savings_summary(spark, folder).collect()}
    assert summary.keys() == want_summary.keys()
    for k, v in want_summary.items():
        assert summary[k] == pytest.approx(v, abs=1e-9), k
    top = {x.home_id: (x.step, x.type) for x in analysis_jobs.top_event(spark, folder).collect()}
    assert top == want_top


def test_arrival_delay_profile(spark, folder):
    m = table(folder, "meter_readings")
    m = m[m.home_id.notna() & m.ts.notna()]
    first = m.groupby("reading_id").agg(arrived=("received_at", "min"), home_id=("home_id", "first"),
                                        ts=("ts", "first"))
    first["delay"] = (first.arrived - first.ts).dt.total_seconds() / 60.0
    first["day"] = first.ts.dt.date
    got = {(x.home_id, x.day): x for x in usage_jobs.arrival_delay_profile(spark, folder).collect()}
    groups = dict(list(first.groupby(["home_id", "day"])))
    assert set(got) == {(int(h), d) for h, d in groups}
    for (home, day), g in groups.items():
        x = got[(int(home), day)]
        values = sorted(g.delay)
        n = len(values)
        assert x.n_readings == n and x.max_delay_min == pytest.approx(values[-1])
        assert x.n_over_1h == int((g.delay > 60).sum())
        for q, v in ((0.5, x.p50_delay_min), (0.9, x.p90_delay_min), (0.99, x.p99_delay_min)):
            ranks = [i + 1 for i, w in enumerate(values) if abs(w - v) < 1e-9]
            assert ranks and min(abs(rk - math.ceil(q * n)) for rk in ranks) <= 0.01 * n + 1
