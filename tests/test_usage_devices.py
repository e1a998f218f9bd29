"""Dashboard, device and seasonal jobs on a small hand-built set of readings.

Three homes: home 1 has readings on three days, home 2 one old reading (so
every fallback applies), home 3 none. as_of is Wednesday 2024-01-10 20:00.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hearthmeter.operators import seasonal as S
from hearthmeter.operators import usage as U
from hearthmeter.sources.readings import READING_COLUMNS, current_readings, merge_reading_corrections

AS_OF = dt.datetime(2024, 1, 10, 20, 0)
SCHEMA = ("reading_id bigint, home_id bigint, ts timestamp_ntz, appliance string, kwh double, tariff double, "
          "tou_period string, voltage_v double, current_a double, outdoor_c double, indoor_c double, "
          "smartness string, occupied boolean, city string, region string, received_at timestamp_ntz")


def _t(s):
    return dt.datetime.fromisoformat(s)


def reading(rid, home, ts, appliance, kwh, tariff, v, a, out, smart, received=None, indoor=21.0,
            city=" Austin ", region="TX"):
    return (rid, home, _t(ts) if ts else None, appliance, kwh, tariff, None, v, a, out, indoor, smart, None,
            city, region, _t(received or "2024-01-11 00:00"))


ROWS = [
    reading(1, 1, "2024-01-08 18:00", "Fridge", 1.0, 0.12, 120.0, 2.0, 10.0, "Smart"),
    reading(2, 1, "2024-01-09 18:00", "Fridge", 2.0, 0.12, 120.0, 2.0, 12.0, "Smart"),
    reading(3, 1, "2024-01-10 06:00", " Fridge ", 0.6, 0.12, 120.0, 2.0, 8.0, None),
    reading(4, 1, "2024-01-10 18:00", "Dishwasher", 2.4, 0.32, 120.0, 10.0, 20.0, "Not Smart"),
    reading(5, 2, "2024-01-02 23:00", "Heater", 4.0, 0.12, 240.0, 10.0, -5.0, "other"),
    # A re-sent copy and an outdated version that a later correction replaces.
    reading(5, 2, "2024-01-02 23:00", "Heater", 4.0, 0.12, 240.0, 10.0, -5.0, "other"),
    reading(4, 1, "2024-01-10 18:00", "Dishwasher", 9.9, 0.32, 120.0, 10.0, 20.0, "Not Smart",
            received="2024-01-10 23:00"),
    # Odd rows: no home, and no time.
    reading(6, None, "2024-01-10 10:00", "Fridge", 5.0, 0.12, None, None, 1.0, None),
    reading(7, 1, None, "Fridge", 0.5, 0.12, None, None, 1.0, None),
]


@pytest.fixture(scope="module")
def cur(spark):
    return current_readings(spark.createDataFrame(ROWS, SCHEMA))


@pytest.fixture(scope="module")
def homes(spark):
    return spark.createDataFrame([(1, "medium"), (2, "small"), (3, None)], "home_id bigint, home_size string")


def by_home(df, *cols):
    return {r["home_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_merge_keeps_latest_version_and_collapses_copies(spark):
    merged = merge_reading_corrections(spark.createDataFrame(ROWS, SCHEMA))
    rows = {r.reading_id: r for r in merged.collect()}
    assert len(rows) == 7
    assert rows[4].kwh == 2.4
    assert list(merged.columns) == list(READING_COLUMNS)


def test_current_power(cur, homes):
    assert by_home(U.current_power(cur, homes), "current_power_kw") == {1: (1.2,), 2: (2.4,), 3: (0.0,)}


def test_today_stats_with_fallback_day(cur, homes):
    got = by_home(U.today_stats(cur, homes, AS_OF), "today_usage_kwh", "today_cost_usd", "today_co2_kg")
    assert got == {1: (3.0, 0.84, 1.4), 2: (4.0, 0.48, 1.8), 3: (0.0, 0.0, 0.0)}
    days = by_home(U.reporting_day(cur, AS_OF), "reporting_date", "is_fallback", "n_rows")
    assert days == {1: (dt.date(2024, 1, 10), False, 2), 2: (dt.date(2024, 1, 2), True, 1)}


def test_hourly_usage_24h(cur):
    got = sorted((r.home_id, r.time, r.kwh) for r in U.hourly_usage_24h(cur, AS_OF).collect())
    assert got == [(1, "06:00", 0.6), (1, "18:00", 2.4), (2, "23:00", 4.0)]


def test_evening_and_weather(cur, homes):
    assert by_home(U.evening_metrics(cur, homes, AS_OF), "evening_kwh") == {1: (2.4,), 2: (0.0,), 3: (0.0,)}
    assert by_home(U.latest_weather(cur), "temperature_f", "temperature_c") == {1: (68, 20.0), 2: (23, -5.0)}


def test_daily_load_profile_is_zero_filled_and_sums_to_daily_usage(cur):
    prof = U.daily_load_profile(cur).collect()
    per_home = {}
    for r in prof:
        per_home.setdefault(r.home_id, []).append(r.kwh)
    assert {h: len(v) for h, v in per_home.items()} == {1: 24, 2: 24}
    daily = {(r.home_id, r.day): r.kwh for r in S.daily_usage(cur).collect()}
    assert sum(per_home[1]) == pytest.approx(daily[(1, dt.date(2024, 1, 10))])


def test_dashboard_summary_defaults_for_empty_home(cur, homes):
    rows = {r.home_id: r for r in U.dashboard_summary(cur, homes, AS_OF).collect()}
    assert rows[3].hourly_usage_24h == [] and rows[3].weather is None and rows[3].current_power_kw == 0.0
    assert [h.hour for h in rows[1].hourly_usage_24h] == [6, 18]


def test_home_location_and_catalog(cur, homes):
    loc = by_home(U.home_location(cur, homes), "location")
    assert loc == {1: ("Austin, TX",), 2: ("Austin, TX",), 3: ("Home 3 (No data)",)}
    cat = by_home(U.home_catalog(cur), "name", "data_points")
    assert cat[1] == ("Home 1 - Austin", 5)


def test_appliance_categories(spark):
    names = ["Washing Machine", "AC Unit", "Air Conditioning", "Fridge", "Desk Lamp", "TV", "Dishwasher",
             "Microwave", "Laptop", "Heater", "Chair"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    from hearthmeter.functions.exprs import appliance_category
    got = dict(df.select("name", appliance_category("name").alias("c")).collect())
    assert got == {"Washing Machine": "laundry", "AC Unit": "hvac", "Air Conditioning": "hvac",
                   "Fridge": "refrigeration", "Desk Lamp": "lighting", "TV": "tv", "Dishwasher": "dishwasher",
                   "Microwave": "microwave", "Laptop": "computer", "Heater": "other", "Chair": "other"}


def test_trend_and_seven_day_forecast(cur, homes):
    daily = S.daily_usage(cur)
    from hearthmeter.functions.exprs import date_lit
    trend = by_home(S.usage_trend(S.trailing_history(daily, date_lit(AS_OF), 28)), "slope", "intercept")
    assert trend[1] == pytest.approx((1.0, 1.0)) and trend[2] == (0.0, 4.0)
    fc = S.usage_forecast_7d(cur, homes, AS_OF).collect()
    home1 = [r.kwh for r in sorted((r for r in fc if r.home_id == 1), key=lambda r: r.day_index)]
    assert home1 == [5.0, 6.0, 7.0, 8.0, 8.0, 10.0, 12.0]
    first = [r for r in fc if r.home_id == 1 and r.day_index == 1][0]
    # The mean tariff counts every current reading, the undated row 7 included:
    # (4 x 0.12 + 0.32) / 5 = 0.16, so 5 kWh cost 0.80.
    assert (first.weekday, first.cost_usd, first.co2_kg) == ("Thu", 0.8, 2.25)
    assert {r.kwh for r in fc if r.home_id == 2} == {4.0}
    assert {r.kwh for r in fc if r.home_id == 3} == {0.0}


def test_temperature_forecast(cur, homes):
    fc = S.temperature_forecast_7d(cur, homes, AS_OF).collect()
    home1 = [r.temp_c for r in sorted((r for r in fc if r.home_id == 1), key=lambda r: r.day_index)]
    assert home1 == [12.0, 12.0, 12.0, 12.0, 10.0, 12.0, 14.0]
    assert {(r.temp_c, r.temp_f) for r in fc if r.home_id == 3} == {(0.0, 32.0)}
