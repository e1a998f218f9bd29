"""Seasonal and forecast jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmeter import config as C
from hearthmeter.functions.exprs import date_lit
from hearthmeter.operators import seasonal as S
from hearthmeter.operators import usage as U
from hearthmeter.plans.usage_jobs import current, homes

# Reading columns the seasonal jobs use.
USAGE = ("ts", "kwh", "tariff")
TEMPS = ("ts", "outdoor_c", "indoor_c")


def daily_usage(spark, folder) -> DataFrame:
    return S.daily_usage(current(spark, folder, *USAGE))


def trailing_history(spark, folder, as_of=C.DEFAULT_AS_OF, n_days=C.SEASONAL_DAYS) -> DataFrame:
    daily = S.daily_usage(current(spark, folder, *USAGE))
    return S.trailing_history(daily, date_lit(as_of), n_days).select("home_id", "day", "kwh", "stale")


def weekday_profile(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    daily = S.daily_usage(current(spark, folder, *USAGE))
    return S.weekday_profile(S.trailing_history(daily, date_lit(as_of), C.SEASONAL_DAYS))


def usage_trend(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    daily = S.daily_usage(current(spark, folder, *USAGE))
    return S.usage_trend(S.trailing_history(daily, date_lit(as_of), C.TREND_DAYS))


def usage_forecast_7d(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return S.usage_forecast_7d(current(spark, folder, *USAGE), homes(spark, folder), as_of)


def forecast_by_metric(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return S.forecast_by_metric(S.usage_forecast_7d(current(spark, folder, *USAGE), homes(spark, folder), as_of))


def daily_temperature(spark, folder) -> DataFrame:
    return S.daily_temperature(current(spark, folder, *TEMPS))


def temperature_forecast_7d(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return S.temperature_forecast_7d(current(spark, folder, *TEMPS), homes(spark, folder), as_of)


def temperature_band(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    cur = current(spark, folder, *TEMPS)
    return S.temperature_band(S.temperature_forecast_7d(cur, homes(spark, folder), as_of),
                              U.latest_weather(cur))


def approx_usage_percentiles(spark, folder) -> DataFrame:
    return S.approx_usage_percentiles(S.daily_usage(current(spark, folder, *USAGE)))


def backtest_usage_forecast_7d(spark, folder, first="2024-11-01", last="2024-12-24") -> DataFrame:
    return S.backtest_usage_forecast_7d(current(spark, folder, *USAGE), homes(spark, folder), first, last)
