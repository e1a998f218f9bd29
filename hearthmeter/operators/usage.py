"""Per-home usage, cost, CO2 and weather metrics over current readings.

Every job here is keyed by home and built from aggregates (`max_by`, sums by
home and day), which Spark pre-aggregates map-side; a home that holds a large
share of all readings therefore never lands whole in one task. Jobs that
answer "for every home" start from the home profiles so homes without
readings get their defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import (
    date_lit, hour_label, is_tariff_peak, newest_first_key, rnd, ts_lit,
)
from hearthmeter.sources.readings import dated


def _spine(homes: DataFrame) -> DataFrame:
    return homes.select("home_id")


def day_totals(cur: DataFrame) -> DataFrame:
    """Sums by home and calendar day of the readings that have a timestamp."""
    return (dated(cur).groupBy("home_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("kwh").alias("kwh_sum"),
        F.sum(F.col("kwh") * F.col("tariff")).alias("cost_sum"),
        F.sum(F.col("kwh") * F.lit(C.GRID_KG_PER_KWH)).alias("co2_sum"),
    ))


def _pick_reporting_day(days: DataFrame, as_of) -> DataFrame:
    today = date_lit(as_of)
    order = F.struct((F.col("day") == today).alias("is_today"), F.col("day"))
    picked = F.max_by(F.struct("day", "n_rows", "kwh_sum", "cost_sum"), order)
    return days.groupBy("home_id").agg(picked.alias("p")).select(
        "home_id", F.col("p.day").alias("reporting_date"), F.col("p.n_rows").alias("n_rows"),
        F.col("p.kwh_sum").alias("kwh_sum"), F.col("p.cost_sum").alias("cost_sum"))


def reporting_day(cur: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Each home's reporting day: today if it has readings today, else its latest day."""
    p = _pick_reporting_day(day_totals(cur), as_of)
    return p.select("home_id", "reporting_date",
                    (F.col("reporting_date") != date_lit(as_of)).alias("is_fallback"), "n_rows")


def today_stats(cur: DataFrame, homes: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Usage (1 place), cost (2 places) and CO2 of each home's reporting day.

    CO2 is computed from the already rounded usage. Homes without readings get
    zeros and a NULL day.
    """
    p = _pick_reporting_day(day_totals(cur), as_of)
    usage = rnd(F.coalesce("kwh_sum", F.lit(0.0)), 1)
    return (_spine(homes).join(p, "home_id", "left").select(
        "home_id", "reporting_date",
        usage.alias("today_usage_kwh"),
        rnd(F.coalesce("cost_sum", F.lit(0.0)), 2).alias("today_cost_usd"),
        rnd(usage * F.lit(C.GRID_KG_PER_KWH), 1).alias("today_co2_kg")))


def _latest_row(cur: DataFrame, *cols: str) -> DataFrame:
    """The newest reading of each home (greatest ts, lowest reading_id on ties)."""
    return (cur.where(F.col("ts").isNotNull()).groupBy("home_id")
            .agg(F.max_by(F.struct(*cols), newest_first_key()).alias("l"))
            .select("home_id", *[F.col(f"l.{c}").alias(c) for c in cols]))


def _power_kw(v="voltage_v", a="current_a", kwh="kwh"):
    return F.coalesce(rnd(F.col(v) * F.col(a) / F.lit(1000.0), 1), rnd(F.col(kwh), 1), F.lit(0.0))


def current_power(cur: DataFrame, homes: DataFrame) -> DataFrame:
    """kW from the latest reading: V x A / 1000, else its kWh, else 0."""
    latest = _latest_row(cur, "voltage_v", "current_a", "kwh")
    return (_spine(homes).join(latest, "home_id", "left")
            .select("home_id", _power_kw().alias("current_power_kw")))


def hourly_usage_24h(cur: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """kWh by hour of day over each home's last 24 hours.

    A home with nothing in the last 24 hours falls back to its 24 newest
    readings; hours of different days then merge. The top-24 is a ranked
    window filter, which Spark limits per partition before shuffling.
    """
    d = cur.where(F.col("ts").isNotNull()).select("home_id", "reading_id", "ts", "kwh")
    cutoff = ts_lit(as_of) - F.expr("INTERVAL 24 HOURS")
    recent = d.where(F.col("ts") >= cutoff)
    w = Window.partitionBy("home_id").orderBy(F.col("ts").desc(), F.col("reading_id").asc())
    newest = d.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 24).drop("rn")
    fallback = newest.join(recent.select("home_id").distinct(), "home_id", "left_anti")
    taken = recent.unionByName(fallback)
    return (taken.groupBy("home_id", F.hour("ts").alias("hour"))
            .agg(rnd(F.coalesce(F.sum("kwh"), F.lit(0.0)), 3).alias("kwh"))
            .select("home_id", "hour", hour_label("hour").alias("time"), "kwh"))


def daily_load_profile(cur: DataFrame, day: _dt.date | str | None = None) -> DataFrame:
    """Zero-filled 24-hour profile of each home for a date (default: its latest date)."""
    d = dated(cur)
    hourly = d.groupBy("home_id", "day", F.hour("ts").alias("hour")).agg(
        F.sum(F.coalesce("kwh", F.lit(0.0))).alias("kwh_sum"))
    if day is None:
        dates = hourly.groupBy("home_id").agg(F.max("day").alias("profile_date"))
    else:
        dates = d.select("home_id").distinct().withColumn("profile_date", date_lit(day))
    spine = dates.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    joined = spine.join(
        hourly.withColumnRenamed("day", "profile_date"), ["home_id", "profile_date", "hour"], "left")
    return joined.select("home_id", "profile_date", "hour", hour_label("hour").alias("label"),
                         rnd(F.coalesce("kwh_sum", F.lit(0.0)), 3).alias("kwh"))


def in_evening(as_of=C.DEFAULT_AS_OF) -> Column:
    """Whether a reading lies in [17:00, 22:00) of as_of's date."""
    midnight = date_lit(as_of).cast("timestamp_ntz")
    start = midnight + F.expr(f"INTERVAL {C.EVENING_START_HOUR} HOURS")
    end = midnight + F.expr(f"INTERVAL {C.EVENING_END_HOUR} HOURS")
    return (F.col("ts") >= start) & (F.col("ts") < end)


def evening_metrics(cur: DataFrame, homes: DataFrame, as_of=C.DEFAULT_AS_OF,
                    tariff: float = C.FALLBACK_TARIFF,
                    emission: float = C.GRID_KG_PER_KWH) -> DataFrame:
    """kWh, cost and CO2 in [17:00, 22:00) of as_of's date at a flat tariff, unrounded."""
    ev = (cur.where(in_evening(as_of)).groupBy("home_id").agg(F.sum("kwh").alias("k")))
    kwh = F.coalesce("k", F.lit(0.0))
    return _spine(homes).join(ev, "home_id", "left").select(
        "home_id", kwh.alias("evening_kwh"), (kwh * F.lit(tariff)).alias("evening_cost_usd"),
        (kwh * F.lit(emission)).alias("evening_co2_kg"))


def _weather_cols(outdoor="outdoor_c", indoor="indoor_c"):
    return [
        rnd(F.col(outdoor) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), 0).cast("bigint").alias("temperature_f"),
        rnd(outdoor, 1).alias("temperature_c"),
        rnd(indoor, 1).alias("indoor_temperature_c"),
        F.lit(None).cast("double").alias("humidity"),
        F.lit(None).cast("double").alias("wind_speed"),
    ]


def latest_weather(cur: DataFrame) -> DataFrame:
    """Outdoor and indoor temperature of each home's newest reading."""
    latest = _latest_row(cur, "outdoor_c", "indoor_c")
    return latest.select("home_id", *_weather_cols())


def _mode_text(rows: DataFrame, name: str) -> DataFrame:
    """Most frequent non-NULL value per home, smallest text on ties."""
    counts = rows.where(F.col(name).isNotNull()).groupBy("home_id", name).count()
    return counts.groupBy("home_id").agg(
        F.min_by(F.col(name), F.struct((-F.col("count")).alias("c"), F.col(name).alias("v")))
        .alias(f"mode_{name}"))


def home_location(cur: DataFrame, homes: DataFrame) -> DataFrame:
    """'City, Region' from the newest reading; blank parts take the home's most frequent value."""
    d = cur.where(F.col("ts").isNotNull())
    latest = _latest_row(d, "city", "region").withColumn("has_rows", F.lit(True))
    joined = (_spine(homes).join(latest, "home_id", "left")
              .join(_mode_text(d, "city"), "home_id", "left")
              .join(_mode_text(d, "region"), "home_id", "left"))
    city = F.coalesce("city", "mode_city")
    region = F.coalesce("region", "mode_region")
    home = F.concat(F.lit("Home "), F.col("home_id").cast("string"))
    location = (F.when(F.col("has_rows").isNull(), F.concat(home, F.lit(" (No data)")))
                .when(city.isNull() & region.isNull(), home)
                .otherwise(F.concat_ws(", ", city, region)))
    has = F.col("has_rows").isNotNull()
    return joined.select("home_id", F.when(has, city).alias("city"),
                         F.when(has, region).alias("region"), location.alias("location"))


def daily_totals(cur: DataFrame) -> DataFrame:
    """kWh (3 places), cost (2) and CO2 (3) of every home and day with readings."""
    t = day_totals(cur)
    return t.select(
        "home_id", "day",
        rnd(F.coalesce("kwh_sum", F.lit(0.0)), 3).alias("kwh"),
        rnd(F.coalesce("cost_sum", F.lit(0.0)), 2).alias("cost_usd"),
        rnd(F.coalesce("co2_sum", F.lit(0.0)), 3).alias("co2_kg"),
        F.col("n_rows").alias("n_readings"))


def home_catalog(cur: DataFrame) -> DataFrame:
    """Homes with readings: count, first recorded city and display name."""
    agg = cur.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("data_points"),
        F.min_by("city", "reading_id").alias("first_city"))
    location = F.coalesce("first_city", F.lit("Unknown"))
    return agg.select(
        "home_id",
        F.concat(F.lit("Home "), F.col("home_id").cast("string"), F.lit(" - "), location).alias("name"),
        location.alias("location"), "data_points")


def tariff_periods(cur: DataFrame) -> DataFrame:
    """Flags readings in the local peak window and prices them at 32 or 12 cents."""
    d = cur.where(F.col("ts").isNotNull())
    peak = is_tariff_peak("ts")
    cents = F.when(peak, F.lit(C.PEAK_CENTS)).otherwise(F.lit(C.OFFPEAK_CENTS))
    return d.select(
        "reading_id", "home_id",
        F.convert_timezone(F.lit("UTC"), F.lit(C.TARIFF_ZONE), F.col("ts")).alias("local_ts"),
        peak.alias("is_peak"), cents.alias("cents_per_kwh"),
        (F.col("kwh") * cents / F.lit(100.0)).alias("priced_usd"))


def peak_cost_share(cur: DataFrame, homes: DataFrame) -> DataFrame:
    """Share of each home's spend that falls in the local peak-tariff window."""
    d = cur.where(F.col("ts").isNotNull())
    peak = is_tariff_peak("ts")
    cost = F.col("kwh") * F.col("tariff")
    agg = d.groupBy("home_id").agg(
        F.sum("kwh").alias("t_kwh"), F.sum(F.when(peak, F.col("kwh"))).alias("p_kwh"),
        F.sum(cost).alias("t_cost"), F.sum(F.when(peak, cost)).alias("p_cost"))
    z = F.lit(0.0)
    total_cost = F.coalesce("t_cost", z)
    return _spine(homes).join(agg, "home_id", "left").select(
        "home_id", F.coalesce("t_kwh", z).alias("total_kwh"), F.coalesce("p_kwh", z).alias("peak_kwh"),
        total_cost.alias("total_cost_usd"), F.coalesce("p_cost", z).alias("peak_cost_usd"),
        F.when(total_cost != 0, F.coalesce("p_cost", z) / total_cost).alias("peak_share"))


def dashboard_summary(cur: DataFrame, homes: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """One dashboard record per home: power, today's totals, hourly profile, weather.

    Three per-home aggregates (newest reading, reporting day, hourly profile)
    are joined once onto the home list; the newest reading feeds both the
    power and the weather fields.
    """
    latest = _latest_row(cur, "voltage_v", "current_a", "kwh", "outdoor_c", "indoor_c") \
        .withColumn("has_latest", F.lit(True))
    days = _pick_reporting_day(day_totals(cur), as_of)
    hourly = (hourly_usage_24h(cur, as_of).groupBy("home_id")
              .agg(F.sort_array(F.collect_list(F.struct("hour", "time", "kwh"))).alias("h")))
    usage = rnd(F.coalesce("kwh_sum", F.lit(0.0)), 1)
    weather = F.when(F.col("has_latest"), F.struct(*_weather_cols()))
    hourly_type = "array<struct<time:string,hour:int,kwh:double>>"
    hourly_col = F.coalesce(
        F.transform("h", lambda e: F.struct(e["time"].alias("time"), e["hour"].alias("hour"),
                                            e["kwh"].alias("kwh"))),
        F.array().cast(hourly_type))
    return (_spine(homes).join(latest, "home_id", "left").join(days, "home_id", "left")
            .join(hourly, "home_id", "left")
            .select("home_id", _power_kw().alias("current_power_kw"), usage.alias("today_usage_kwh"),
                    rnd(F.coalesce("cost_sum", F.lit(0.0)), 2).alias("today_cost_usd"),
                    rnd(usage * F.lit(C.GRID_KG_PER_KWH), 1).alias("today_co2_kg"),
                    hourly_col.alias("hourly_usage_24h"), weather.alias("weather")))
