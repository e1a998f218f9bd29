"""Event detection, savings, horizons, training checks, ridge and the recursive forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.operators import events as E
from hearthmeter.operators import features as FE
from hearthmeter.operators import ridge as RG
from hearthmeter.plans import training_jobs


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_events_and_savings_for_a_medium_home_in_january(spark):
    homes = spark.createDataFrame([(1, "medium")], "home_id bigint, home_size string")
    horizon = spark.createDataFrame(
        [(1, 1, _t("2024-01-10 12:00"), "2024-01-10T12:00", 32.0, 50.0),
         (1, 2, _t("2024-01-10 21:00"), "2024-01-10T21:00", 32.0, 50.0),
         (1, 3, _t("2024-01-10 22:00"), "2024-01-10T22:00", 22.0, 50.0),
         (1, 4, _t("2024-01-11 01:00"), "2024-01-11T01:00", 0.0, 50.0)],
        "home_id bigint, step int, ts timestamp_ntz, time_text string, temp_c double, humidity double")
    no_steps = spark.createDataFrame([], "forecast_id bigint, home_id bigint, written_at timestamp_ntz, step int, "
                                         "ts timestamp_ntz, predicted_kwh double")
    no_files = spark.createDataFrame([], "home_id bigint, forecast_id bigint")
    series = E.horizon_series(horizon, E.home_baseline(homes), no_steps, no_files)
    events = E.detect_events(series)
    savings = E.event_savings(events)
    ev = {r.step: r for r in events.collect()}
    sv = {r.step: r for r in savings.collect()}
    assert [ev[i].type for i in (1, 2, 3, 4)] == ["SPIKE", "SPIKE", "PEAK", "NORMAL"]
    assert ev[1].reason == "Predicted usage 83% above baseline"
    assert (sv[1].kwh, sv[1].co2_g, sv[1].cost_usd) == (0.092, 41, 0.01)
    assert (sv[2].kwh, sv[2].co2_g, sv[2].cost_usd) == (0.092, 41, 0.03)
    assert (sv[3].kwh, sv[3].co2_g, sv[3].cost_usd) == (1.0, 450, 0.32)
    assert (sv[4].kwh, sv[4].co2_g, sv[4].cost_usd) == (0.0, 0, 0.0)
    top = E.top_event(events, savings).collect()[0]
    assert (top.step, top.type) == (3, "PEAK")
    summary = E.savings_summary(series, savings).collect()[0]
    assert (summary.today_kwh, summary.potential_savings_kwh, summary.n_events) == (5.7, 1.18, 3)


def test_stored_forecast_steps_come_first_then_weather(spark):
    homes = spark.createDataFrame([(1, "large")], "home_id bigint, home_size string")
    horizon = spark.createDataFrame(
        [(1, s, _t("2024-01-10 12:00") + dt.timedelta(hours=s), "t", 22.0, 50.0) for s in (1, 2, 3)],
        "home_id bigint, step int, ts timestamp_ntz, time_text string, temp_c double, humidity double")
    steps = spark.createDataFrame(
        [(9, 1, _t("2024-01-01 00:00"), 1, None, 2.5), (9, 1, _t("2024-01-01 00:00"), 2, None, None)],
        "forecast_id bigint, home_id bigint, written_at timestamp_ntz, step int, ts timestamp_ntz, "
        "predicted_kwh double")
    files = spark.createDataFrame([(1, 9)], "home_id bigint, forecast_id bigint")
    got = {r.step: (r.predicted_kwh, r.source) for r in E.horizon_series(
        horizon, E.home_baseline(homes), steps, files).collect()}
    assert got == {1: (2.5, "forecast"), 2: (1.8, "forecast"), 3: (1.8, "weather")}


@pytest.mark.parametrize("request_time,first_hour", [("02:30", 6), ("10:30", 12), ("23:30", 3)])
def test_weather_horizon_start(spark, request_time, first_hour):
    from hearthmeter.sources.weather import ingest_weather_responses
    times = [f"2024-12-31T{h:02d}:00" for h in range(24)]
    responses = spark.createDataFrame(
        [(1, 1, _t("2024-12-31 00:00"), (times, [float(h) for h in range(24)], [50.0] * 24))],
        "response_id bigint, home_id bigint, fetched_at timestamp_ntz, "
        "hourly struct<time:array<string>,temperature_2m:array<double>,relative_humidity_2m:array<double>>")
    homes = spark.createDataFrame([(1, _t(f"2024-12-31 {request_time}:00"))],
                                  "home_id bigint, requested_at timestamp_ntz")
    rows = sorted(E.weather_horizon(homes, responses, ingest_weather_responses(responses)).collect(),
                  key=lambda r: r.step)
    assert len(rows) == 12 and rows[0].ts.hour == first_hour and rows[0].step == 1


def test_weather_arrays_are_cut_to_the_shortest(spark):
    from hearthmeter.sources.weather import ingest_weather_responses
    responses = spark.createDataFrame(
        [(1, 1, _t("2024-12-31 00:00"), (["2024-12-31T00:00", "bad", "2024-12-31T02:00"], [1.0, None], [5.0, 6.0, 7.0])),
         (2, 1, _t("2024-12-31 00:00"), None)],
        "response_id bigint, home_id bigint, fetched_at timestamp_ntz, "
        "hourly struct<time:array<string>,temperature_2m:array<double>,relative_humidity_2m:array<double>>")
    got = sorted((r.response_id, r.pos, r.ts, r.temp_c) for r in ingest_weather_responses(responses).collect())
    assert got == [(1, 0, _t("2024-12-31 00:00"), 1.0), (1, 1, None, None)]


def _series_rows(n, minutes=60, constant=False):
    start = _t("2024-10-01 00:00")
    rows = []
    for i in range(n):
        kwh = 1.0 if constant else 1.0 + (i % 7) * 0.1 + (i % 3) * 0.05
        rows.append((1000 + i, 1, start + dt.timedelta(minutes=minutes * i), kwh, 10.0 + i % 5, 50.0, 1.2, 0.12,
                     1500.0, 3.0, "winter" if i % 2 else "autumn", "central", "eco"))
    return rows


SERIES_SCHEMA = ("row_id bigint, home_id bigint, ts timestamp_ntz, kwh double, temp_out_c double, humidity double, "
                 "baseline_kwh_per_hour double, tariff_usd_per_kwh double, home_size_sqft double, occupants double, "
                 "season string, hvac_type string, comfort_level string")


def test_split_sizes_for_103_readings(spark):
    history = spark.createDataFrame(_series_rows(103), SERIES_SCHEMA)
    table = FE.training_table(FE.ingest_training_series(history))
    roles = FE.time_split(table).groupBy("role").count().collect()
    assert dict((r.role, r["count"]) for r in roles) == {"train": 68, "gap": 12, "test": 20}
    checks = FE.training_checks(FE.ingest_training_series(history), table).collect()[0]
    assert (checks.n, checks.train_rows, checks.test_rows, checks.status) == (100, 68, 20, "ok")


def test_constant_and_short_series_are_not_trained(spark):
    constant = [(r[0], 1) + r[2:] for r in _series_rows(40, constant=True)]
    short = [(r[0] + 500, 2) + r[2:] for r in _series_rows(19)]
    history = spark.createDataFrame(constant + short, SERIES_SCHEMA)
    series = FE.ingest_training_series(history)
    got = {r.home_id: r.status for r in FE.training_checks(series, FE.training_table(series)).collect()}
    assert got == {1: "constant_target", 2: "too_short"}


@pytest.mark.parametrize("minutes,step,steps", [(37, 2220.0, 77), (72 * 60, 259200.0, 48), (0, 3600.0, 48)])
def test_sampling_cadence(spark, minutes, step, steps):
    history = spark.createDataFrame(_series_rows(30, minutes=minutes), SERIES_SCHEMA)
    got = FE.sampling_cadence(FE.training_table(FE.ingest_training_series(history))).collect()[0]
    assert (got.step_seconds, got.steps) == (step, steps)


def _numpy_fit(train: pd.DataFrame):
    cols, names = [], []
    for f in C.NUMERIC_FEATURES:
        x = train[f].astype(float)
        sd = x.std(ddof=0)
        sd = 1.0 if sd <= 1e-12 * max(1.0, abs(x.mean())) else sd
        cols.append((x - x.mean()) / sd)
        names.append(f)
    for c in C.CATEGORICAL_FEATURES:
        for level in sorted(train[c].unique()):
            cols.append((train[c] == level).astype(float))
            names.append(f"{c}={level}")
    X = np.column_stack(cols)
    y = train.kwh_next.to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + C.RIDGE_ALPHA * np.eye(X.shape[1]), Xc.T @ yc)
    return dict(zip(names + [C.INTERCEPT], list(w) + [y.mean() - X.mean(0) @ w]))


def test_ridge_fit_agrees_with_numpy(spark, sf001):
    t = training_jobs.training(spark, sf001)
    table = t.table.toPandas()
    coef = t.coef.toPandas()
    ok = [r.home_id for r in t.checks.where("status = 'ok'").collect()]
    assert ok
    for home in ok:
        rows = table[table.home_id == home].sort_values("pos")
        n = len(rows)
        train = rows[rows.pos < max(0, int(np.floor(0.8 * n)) - 12)]
        want = _numpy_fit(train)
        got = coef[coef.mk == home].set_index("feature").weight.to_dict()
        assert set(got) == set(want)
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-8)


def test_recursive_forecast_agrees_with_a_plain_loop(spark, sf001):
    t = training_jobs.training(spark, sf001)
    fc = RG.recursive_forecast(t.rows, t.coef, t.levels, t.cadence).toPandas()
    table = t.table.toPandas()
    coef = t.coef.toPandas()
    cadence = t.cadence.toPandas().set_index("home_id")
    home = int(fc.home_id.iloc[0])
    c = coef[coef.mk == home].set_index("feature")
    rows = table[table.home_id == home].sort_values("pos")
    last = rows.iloc[-1]
    h = list(rows.kwh.iloc[-12:])
    ts = last.ts
    step = dt.timedelta(seconds=float(cadence.loc[home, "step_seconds"]))
    want = []
    for _ in range(int(cadence.loc[home, "steps"])):
        ts = ts + step
        hour = ts.hour
        feats = {f: float(last[f]) for f in C.NUMERIC_FEATURES}
        feats.update(kwh=h[-1], lag1=h[-1], lag2=h[-2], ma3=float(np.mean(h[-3:])), ma12=float(np.mean(h)),
                     hour=hour, dayofweek=ts.weekday(), is_peak=1 if 15 <= hour <= 19 else 0)
        p = c.loc[C.INTERCEPT, "weight"]
        for f, v in feats.items():
            p += c.loc[f, "weight"] * (v - c.loc[f, "mean"]) / c.loc[f, "scale"]
        for col in C.CATEGORICAL_FEATURES:
            key = f"{col}={last[col]}"
            if key in c.index:
                p += c.loc[key, "weight"]
        want.append(p)
        h = (h + [p])[-12:]
    got = fc[fc.home_id == home].sort_values("step").predicted_kwh.to_numpy()
    assert np.allclose(got, want, atol=1e-9)


def test_pooled_fit_has_one_row_per_feature(spark, sf001):
    pooled = training_jobs.pooled_ridge_fit(spark, sf001)
    feats = [r.feature for r in pooled.collect()]
    assert len(feats) == len(set(feats)) and C.INTERCEPT in feats
    assert pooled.where(F.col("feature") == "kwh").collect()[0].scale > 0
