"""Worked cases, computed by hand, of the reports and lists that the app shows."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hearthmeter.operators import events as E
from hearthmeter.operators import seasonal as S

READING = "reading_id int, home_id int, ts timestamp_ntz, appliance string, kwh double, smartness string"
ENTRY = "entry_id long, home_id int, name string, source string, power_label string, last_seen string"


def test_forecast_by_metric(spark):
    rows = [(1, 1, date(2025, 1, 1), 2.5, 0.3, None), (1, 2, date(2025, 1, 2), None, 0.0, 1.1)]
    forecast = spark.createDataFrame(rows, "home_id int, day_index int, day date, kwh double, cost_usd double, co2_kg double")
    assert sorted(map(tuple, S.forecast_by_metric(forecast).collect())) == [
        (1, 1, "co2", "Wed", 0.0), (1, 1, "cost", "Wed", 0.3), (1, 1, "kwh", "Wed", 2.5),
        (1, 2, "co2", "Thu", 1.1), (1, 2, "cost", "Thu", 0.0), (1, 2, "kwh", "Thu", 0.0)]


def test_temperature_band_edges_and_missing_forecasts(spark):
    days = [(1, 1, 85.0), (1, 2, 84.0), (1, 3, 45.0), (1, 4, 46.0), (1, 5, None), (2, 1, None), (3, 1, None)]
    forecast = spark.createDataFrame(days, "home_id int, day_index int, temp_f double")
    weather = spark.createDataFrame([(1, 30), (2, None)], "home_id int, temperature_f long")
    assert sorted(map(tuple, S.temperature_band(forecast, weather).collect()), key=lambda r: r[:2]) == [
        (1, 1, 85.0, 30, "hot"), (1, 2, 84.0, 30, "mild"), (1, 3, 45.0, 30, "cold"), (1, 4, 46.0, 30, "mild"), (1, 5, 30.0, 30, "cold"),
        (2, 1, 60.0, None, "mild"), (3, 1, 60.0, None, "mild")]


@pytest.fixture(scope="module")
def analysis(spark):
    """Home 1: a spike of 100% in the local peak window (21:00 UTC is 15:00 in Chicago), a peak hour, a normal hour. Home 2: one normal hour."""
    rows = [(1, 1, datetime(2024, 12, 31, 21), "2024-12-31T21:00", 2.4, 1.2), (1, 2, datetime(2024, 12, 31, 22), "2024-12-31T22:00", 1.2, 1.2),
            (1, 3, datetime(2025, 1, 1, 3), "2025-01-01T03:00", 1.0, 1.2), (2, 1, datetime(2025, 1, 1, 3), "2025-01-01T03:00", 0.7, 0.7)]
    series = spark.createDataFrame(rows, "home_id int, step int, ts timestamp_ntz, time_text string, predicted_kwh double, baseline_kwh double")
    events = E.detect_events(series)
    savings = E.event_savings(events)
    return series, events, savings, E.savings_summary(series, savings), E.top_event(events, savings)


def test_analysis_report(analysis):
    got = {r.home_id: r.asDict(recursive=True) for r in E.analysis_report(*analysis).collect()}
    # 2.4 kWh x 0.7 x 0.03 x 2 = 0.101 kWh; x 0.45 = 45 g; x 32 cents = $0.03.
    spike = {"type": "SPIKE", "at": "2024-12-31T21:00", "suggestion": "RAISE_THERM", "savings": {"kwh": 0.101, "co2_g": 45, "cost_usd": 0.03},
             "reason": "Predicted usage 100% above baseline"}
    peak = {"type": "PEAK", "at": "2024-12-31T22:00", "suggestion": "SHIFT_APPLIANCE", "savings": {"kwh": 1.0, "co2_g": 450, "cost_usd": 0.32},
            "reason": "Peak tariff window"}
    normal = {"type": "NORMAL", "at": "2025-01-01T03:00", "suggestion": "NONE", "savings": {"kwh": 0.0, "co2_g": 0, "cost_usd": 0.0},
              "reason": "Within expected range"}
    hours = [("2024-12-31T21:00", 2.4), ("2024-12-31T22:00", 1.2), ("2025-01-01T03:00", 1.0)]
    assert got[1] == {
        "home_id": 1, "horizon_minutes": 720, "series": [{"ts": t, "predicted_kwh": k, "baseline_kwh": 1.2} for t, k in hours],
        "events": [spike, peak, normal], "summary": {"todayKwh": 4.6, "potentialSavingsKwh": 1.1}, "top": 2}
    assert (got[2]["events"], got[2]["summary"], got[2]["top"]) == ([normal], {"todayKwh": 0.7, "potentialSavingsKwh": 0.0}, 1)


def test_nudge_payloads_and_regional_totals(spark, analysis):
    _, _, _, summary, top = analysis
    homes = spark.createDataFrame([(1, None, " Elm ", "East "), (2, "comfort", " ", None), (3, "eco", "Oak", "East")], "home_id int, persona string, city string, region string")
    got = {r.home_id: r for r in E.nudge_payloads(homes, top, summary).collect()}
    assert {h: (r.persona, r.city, r.is_peak) for h, r in got.items()} == {1: ("eco", "Elm", True), 2: ("comfort", None, False)}
    assert json.loads(got[1].payload) == {
        "persona": "eco", "summary": {"todayKwh": 4.6, "potentialSavingsKwh": 1.1}, "tariff": {"is_peak": True}, "location": {"city": "Elm"},
        "top_event": {"type": "PEAK", "suggestion": "SHIFT_APPLIANCE", "savings": {"kwh": 1.0, "co2_g": 450, "cost_usd": 0.32},
                      "reason": "Peak tariff window", "at": "2024-12-31T22:00"}}
    assert json.loads(got[2].payload)["location"] == {"city": None}
    assert sorted(map(tuple, E.fleet_savings_by_region(homes, summary, top).collect())) == [("East", 1, 4.6, 1.1, 0, 1), ("Unknown", 1, 0.7, 0.0, 0, 0)]
