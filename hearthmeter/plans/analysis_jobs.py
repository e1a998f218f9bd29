"""Analysis jobs (weather horizon, events, savings) over a folder of tables."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame

from hearthmeter.operators import events as E
from hearthmeter.sources import forecasts as FS
from hearthmeter.session import materialize, new_run_dir
from hearthmeter.sources.tables import Tables
from hearthmeter.sources.weather import ingest_weather_responses as _ingest_weather


def analysis(spark, folder) -> SimpleNamespace:
    """Every stage of the analysis as lazy DataFrames sharing one plan."""
    t = Tables(spark, folder)
    homes = t.home_profiles
    baseline = E.home_baseline(homes)
    hours = _ingest_weather(t.weather_responses)
    horizon = E.weather_horizon(homes, t.weather_responses, hours)
    stored = t.stored_forecasts
    steps = FS.read_stored_forecasts(stored)
    latest = FS.latest_readable(stored)
    series = materialize(E.horizon_series(horizon, baseline, steps, latest))
    events = materialize(E.detect_events(series))
    savings = E.event_savings(events)
    summary = E.savings_summary(series, savings)
    top = E.top_event(events, savings)
    return SimpleNamespace(homes=homes, baseline=baseline, hours=hours, horizon=horizon, steps=steps,
                           latest=latest, series=series, events=events, savings=savings,
                           summary=summary, top=top, stored=stored)


def ingest_weather_responses(spark, folder) -> DataFrame:
    return _ingest_weather(Tables(spark, folder).weather_responses).drop("time_text")


def read_stored_forecasts(spark, folder) -> DataFrame:
    """Steps of the readable files; the others go to a quarantine table below the shared folder."""
    stored = Tables(spark, folder).stored_forecasts
    FS.forecast_quarantine(stored).write.parquet(new_run_dir(spark, "forecast-quarantine"))
    return FS.read_stored_forecasts(stored)


def home_baseline(spark, folder) -> DataFrame:
    return E.home_baseline(Tables(spark, folder).home_profiles)


def weather_horizon(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return E.weather_horizon(t.home_profiles, t.weather_responses, _ingest_weather(t.weather_responses))


def weather_load_estimate(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return E.weather_load_estimate(weather_horizon(spark, folder), E.home_baseline(t.home_profiles))


def horizon_series(spark, folder) -> DataFrame:
    return analysis(spark, folder).series


def detect_events(spark, folder) -> DataFrame:
    return analysis(spark, folder).events.drop("predicted_kwh")


def event_savings(spark, folder) -> DataFrame:
    return analysis(spark, folder).savings


def savings_summary(spark, folder) -> DataFrame:
    return analysis(spark, folder).summary


def top_event(spark, folder) -> DataFrame:
    return analysis(spark, folder).top


def analysis_report(spark, folder) -> DataFrame:
    a = analysis(spark, folder)
    return E.analysis_report(a.series, a.events, a.savings, a.summary, a.top)


def fleet_savings_by_region(spark, folder) -> DataFrame:
    a = analysis(spark, folder)
    return E.fleet_savings_by_region(a.homes, a.summary, a.top)


def nudge_payloads(spark, folder) -> DataFrame:
    a = analysis(spark, folder)
    return E.nudge_payloads(a.homes, a.top, a.summary)
