"""Dashboard jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmeter import config as C
from hearthmeter.operators import usage
from hearthmeter.session import new_run_dir
from hearthmeter.sources import readings as R
from hearthmeter.sources.reading_log import ReadingLog
from hearthmeter.sources.tables import Tables


def current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current readings of a folder, carrying only the named columns (all if none)."""
    return R.current_readings(Tables(spark, folder).meter_readings, columns or None)


# Reading columns each family of jobs uses.
DAY_COLS = ("ts", "kwh", "tariff")
POWER_COLS = ("ts", "voltage_v", "current_a", "kwh")
WEATHER_COLS = ("ts", "outdoor_c", "indoor_c")


def homes(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).home_profiles


def merge_reading_corrections(spark, folder, table_dir=None, compact=False) -> DataFrame:
    """Merge the delivered readings into the durable table at ``table_dir`` (default: a new one); return its rows.

    With ``compact``, the merged readings are also stored as a snapshot by day
    and home, which jobs with a ``table_dir`` then read.
    """
    deliveries = Tables(spark, folder).meter_readings
    log = ReadingLog(spark, table_dir or new_run_dir(spark, "readings"), deliveries.schema)
    log.merge(deliveries)
    if compact:
        log.compact()
    return log.current()


def energy_api_rows(spark, folder, home_id=None, appliance=None, table_dir=None) -> DataFrame:
    """Rows for the energy API, from the durable table at ``table_dir`` if given, else from the delivered readings."""
    deliveries = Tables(spark, folder).meter_readings
    if table_dir:
        return R.api_rows(ReadingLog(spark, table_dir, deliveries.schema).current(), home_id, appliance)
    return R.energy_api_rows(deliveries, home_id, appliance)


def reporting_day(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return usage.reporting_day(current(spark, folder, *DAY_COLS), as_of)


def today_stats(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return usage.today_stats(current(spark, folder, *DAY_COLS), homes(spark, folder), as_of)


def current_power(spark, folder) -> DataFrame:
    return usage.current_power(current(spark, folder, *POWER_COLS), homes(spark, folder))


def hourly_usage_24h(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return usage.hourly_usage_24h(current(spark, folder, "ts", "kwh"), as_of)


def daily_load_profile(spark, folder, day=None) -> DataFrame:
    return usage.daily_load_profile(current(spark, folder, "ts", "kwh"), day)


def evening_metrics(spark, folder, as_of=C.DEFAULT_AS_OF, table_dir=None) -> DataFrame:
    """Evening use, from one day of the durable table at ``table_dir`` if given, else from the delivered readings."""
    deliveries = Tables(spark, folder).meter_readings
    if table_dir:
        rows = ReadingLog(spark, table_dir, deliveries.schema).current([str(as_of)[:10]])
    else:
        rows = R.matching_readings(deliveries, usage.in_evening(as_of), ("home_id", "ts", "kwh"))
    return usage.evening_metrics(rows, homes(spark, folder), as_of)


def latest_weather(spark, folder) -> DataFrame:
    return usage.latest_weather(current(spark, folder, *WEATHER_COLS))


def home_location(spark, folder) -> DataFrame:
    return usage.home_location(current(spark, folder, "ts", "city", "region"), homes(spark, folder))


def daily_totals(spark, folder) -> DataFrame:
    return usage.daily_totals(current(spark, folder, *DAY_COLS))


def home_catalog(spark, folder) -> DataFrame:
    return usage.home_catalog(current(spark, folder, "city"))


def tariff_periods(spark, folder) -> DataFrame:
    return usage.tariff_periods(current(spark, folder, "ts", "kwh"))


def peak_cost_share(spark, folder) -> DataFrame:
    return usage.peak_cost_share(current(spark, folder, *DAY_COLS), homes(spark, folder))


def dashboard_summary(spark, folder, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return usage.dashboard_summary(current(spark, folder, *DAY_COLS, *POWER_COLS, *WEATHER_COLS),
                                   homes(spark, folder), as_of)


def arrival_delay_profile(spark, folder) -> DataFrame:
    return R.arrival_delay_profile(Tables(spark, folder).meter_readings)
