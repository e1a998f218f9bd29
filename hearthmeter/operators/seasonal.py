"""Daily usage, trailing history, seasonality, trends and seven-day forecasts.

All jobs start from the per-home daily table, which Spark builds with a
map-side-combined aggregate; the windows that follow are partitioned by home
over at most one row per day, so
their partitions are bounded by the length of the calendar, not by the number
of readings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import date_lit, rnd, weekday0
from hearthmeter.sources.readings import dated

HOME = ("home_id",)


def daily_usage(cur: DataFrame) -> DataFrame:
    """Total kWh of every home and calendar date with readings (0 when all are NULL)."""
    return dated(cur).groupBy("home_id", "day").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"))


def trailing_history(daily: DataFrame, today: Column, n_days: int, keys=HOME) -> DataFrame:
    """Rows with day >= today - n_days; a key with none keeps all its rows (stale)."""
    recent = F.col("day") >= F.date_sub(today, n_days)
    any_recent = F.max(recent.cast("int")).over(Window.partitionBy(*keys))
    return (daily.withColumn("_r", recent).withColumn("_any", any_recent)
            .where(F.col("_r") | (F.col("_any") == 0))
            .withColumn("stale", F.col("_any") == 0).drop("_r", "_any"))


def weekday_profile(trailing: DataFrame, keys=HOME, value: str = "kwh") -> DataFrame:
    """Mean per weekday (Monday 0) and the overall mean over days."""
    overall = F.avg(value).over(Window.partitionBy(*keys))
    return (trailing.withColumn("overall_mean", overall)
            .groupBy(*keys, weekday0("day").alias("weekday"))
            .agg(F.avg(value).alias("weekday_mean"), F.count(F.lit(1)).alias("n_days"),
                 F.first("overall_mean").alias("overall_mean")))


def usage_trend(trailing: DataFrame, keys=HOME) -> DataFrame:
    """Least-squares line of daily kWh on the day's order 0..n-1 (gaps ignored)."""
    x = (F.row_number().over(Window.partitionBy(*keys).orderBy("day")) - 1).cast("double")
    fit = trailing.withColumn("x", x).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope("kwh", "x").alias("b1"), F.regr_intercept("kwh", "x").alias("b0"),
        F.first("kwh").alias("y0"))
    one = F.col("n_days") < 2
    return fit.select(*keys, "n_days",
                      F.when(one, F.lit(0.0)).otherwise(F.col("b1")).alias("slope"),
                      F.when(one, F.col("y0")).otherwise(F.col("b0")).alias("intercept"))


def _seven_days(spine: DataFrame, today: Column) -> DataFrame:
    days = spine.withColumn("day_index", F.explode(F.sequence(F.lit(1), F.lit(7))))
    return (days.withColumn("day", F.date_add(today, F.col("day_index")))
            .withColumn("weekday", F.date_format("day", "EEE")))


def seasonal_forecast(daily: DataFrame, tariffs: DataFrame, spine: DataFrame, today: Column,
                      keys=HOME) -> DataFrame:
    """Seven-day kWh, cost and CO2: weekday mean plus linear trend.

    kwh = max(0, R(s + intercept + slope * (n + i) - m, 2)) with s the weekday
    mean (else the overall mean m); tomorrow is x = n + 1, so index n itself is
    skipped. `tariffs` holds each key's mean tariff (NULL or 0 means the flat
    fallback).
    """
    prof = weekday_profile(trailing_history(daily, today, C.SEASONAL_DAYS, keys), keys)
    trend = usage_trend(trailing_history(daily, today, C.TREND_DAYS, keys), keys)
    overall = prof.groupBy(*keys).agg(F.first("overall_mean").alias("m"))
    days = _seven_days(spine, today).withColumn("wd", weekday0("day"))
    j = (days.join(prof.select(*keys, F.col("weekday").alias("wd"), "weekday_mean"), [*keys, "wd"], "left")
         .join(overall, list(keys), "left").join(trend, list(keys), "left")
         .join(tariffs, list(keys), "left"))
    s = F.coalesce("weekday_mean", "m")
    raw = s + F.col("intercept") + F.col("slope") * (F.col("n_days") + F.col("day_index")) - F.col("m")
    kwh = F.coalesce(F.greatest(F.lit(0.0), rnd(raw, 2)), F.lit(0.0))
    tariff = F.when(F.col("tariff").isNull() | (F.col("tariff") == 0), F.lit(C.FALLBACK_TARIFF)) \
        .otherwise(F.col("tariff"))
    return j.select(*keys, "day_index", "day", "weekday", kwh.alias("kwh"),
                    rnd(kwh * tariff, 2).alias("cost_usd"),
                    rnd(kwh * F.lit(C.GRID_KG_PER_KWH), 2).alias("co2_kg"))


def mean_tariff(cur: DataFrame) -> DataFrame:
    return cur.groupBy("home_id").agg(F.avg("tariff").alias("tariff"))


def usage_forecast_7d(cur: DataFrame, homes: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return seasonal_forecast(daily_usage(cur), mean_tariff(cur), homes.select("home_id"),
                             date_lit(as_of))


def forecast_by_metric(forecast: DataFrame) -> DataFrame:
    """One row per forecast day and metric (kwh, cost, co2), NULL as 0."""
    metrics = F.array(
        F.struct(F.lit("kwh").alias("metric"), F.col("kwh").alias("value")),
        F.struct(F.lit("cost").alias("metric"), F.col("cost_usd").alias("value")),
        F.struct(F.lit("co2").alias("metric"), F.col("co2_kg").alias("value")))
    return (forecast.select("home_id", "day_index", F.date_format("day", "EEE").alias("day"),
                            F.explode(metrics).alias("m"))
            .select("home_id", "day_index", F.col("m.metric").alias("metric"), "day",
                    F.coalesce("m.value", F.lit(0.0)).alias("value")))


def daily_temperature(cur: DataFrame) -> DataFrame:
    """Mean outdoor temperature of every home and date with readings."""
    return dated(cur).groupBy("home_id", "day").agg(
        F.avg("outdoor_c").alias("temp_c"), F.count("outdoor_c").alias("n_values"))


def temperature_forecast_7d(cur: DataFrame, homes: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Seven-day outdoor temperature from weekday means of the last 56 days' daily means."""
    today = date_lit(as_of)
    temps = daily_temperature(cur).where(F.col("temp_c").isNotNull())
    hist = trailing_history(temps, today, C.SEASONAL_DAYS)
    prof = weekday_profile(hist, value="temp_c")
    overall = prof.groupBy("home_id").agg(F.first("overall_mean").alias("m"))
    days = _seven_days(homes.select("home_id"), today).withColumn("wd", weekday0("day"))
    j = (days.join(prof.select("home_id", F.col("weekday").alias("wd"), "weekday_mean"),
                   ["home_id", "wd"], "left").join(overall, "home_id", "left"))
    c = F.coalesce("weekday_mean", "m")
    return j.select("home_id", "day_index", "day", "weekday",
                    F.coalesce(rnd(c, 1), F.lit(0.0)).alias("temp_c"),
                    F.coalesce(rnd(c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), 0), F.lit(32.0)).alias("temp_f"))


def temperature_band(forecast: DataFrame, weather: DataFrame) -> DataFrame:
    """hot (>= 85 F), cold (<= 45 F) or mild; a missing forecast uses the current temperature."""
    j = forecast.join(weather.select("home_id", F.col("temperature_f").alias("current_f")), "home_id", "left")
    f = F.coalesce(F.col("temp_f"), F.col("current_f").cast("double"), F.lit(60.0))
    band = F.when(f >= 85, "hot").when(f <= 45, "cold").otherwise("mild")
    return j.select("home_id", "day_index", f.alias("temp_f"), "current_f", band.alias("band"))


def approx_usage_percentiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fleet percentiles (50, 90, 99) of homes' daily kWh, per day, from a mergeable sketch."""
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("day").agg(F.count(F.lit(1)).alias("n_homes"), q.alias("p")).select(
        "day", "n_homes", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"))


def backtest_usage_forecast_7d(cur: DataFrame, homes: DataFrame,
                               first: _dt.date | str = "2024-11-01",
                               last: _dt.date | str = "2024-12-24") -> DataFrame:
    """Rerun the seven-day forecast at every midnight from first to last and score it.

    Each home's days and origins stand in one order, and every origin sees the
    days before it through window frames: the weekday means and the trend slide
    from one origin to the next, and no day is copied. As in the forecast, an
    origin without recent days takes all earlier ones.
    """
    days = daily_usage(cur)
    place = F.row_number().over(Window.partitionBy("home_id").orderBy("day")).cast("double")
    origins = homes.select("home_id", F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"), F.lit(True).alias("is_origin"))
    rows = days.withColumn("x", place).unionByName(origins, allowMissingColumns=True).withColumn("at", F.unix_date("day"))
    order = Window.partitionBy("home_id").orderBy("at")
    earlier = order.rangeBetween(Window.unboundedPreceding, -1)

    def seasonal(frame):
        by_weekday = [F.avg(F.when(weekday0("day") == k, F.col("kwh"))).over(frame) for k in range(7)]
        return F.struct(F.avg("kwh").over(frame).alias("mean"), F.array(*by_weekday).alias("by_weekday"))

    def trend(frame):
        n, slope = F.count("kwh").over(frame), F.regr_slope("kwh", "x").over(frame)
        # The line's days count from 0 within the frame.
        start = F.regr_intercept("kwh", "x").over(frame) + slope * F.min("x").over(frame)
        one = n < 2
        return F.struct(n.alias("n"), F.when(one, F.lit(0.0)).otherwise(slope).alias("slope"),
                        F.when(one, F.avg("kwh").over(frame)).otherwise(start).alias("intercept"))

    seen = rows.select(
        "home_id", "day", "is_origin", seasonal(order.rangeBetween(-C.SEASONAL_DAYS, -1)).alias("s"), seasonal(earlier).alias("s_all"),
        trend(order.rangeBetween(-C.TREND_DAYS, -1)).alias("t"), trend(earlier).alias("t_all")).where("is_origin")
    seen = seen.select(
        "home_id", F.col("day").alias("origin"), F.when(F.col("s.mean").isNotNull(), F.col("s")).otherwise(F.col("s_all")).alias("s"),
        F.when(F.col("t.n") > 0, F.col("t")).otherwise(F.col("t_all")).alias("t"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_index"))
    day = F.date_add("origin", F.col("day_index"))
    usual = F.coalesce(F.element_at("s.by_weekday", weekday0(day) + 1), F.col("s.mean"))
    raw = usual + F.col("t.intercept") + F.col("t.slope") * (F.col("t.n") + F.col("day_index")) - F.col("s.mean")
    forecast = seen.select("home_id", "origin", "day_index", day.alias("day"),
                           F.coalesce(F.greatest(F.lit(0.0), rnd(raw, 2)), F.lit(0.0)).alias("forecast_kwh"))
    out = forecast.join(days.withColumnRenamed("kwh", "actual_kwh"), ["home_id", "day"], "left")
    actual = F.coalesce("actual_kwh", F.lit(0.0))
    return out.select("home_id", "origin", "day_index", "day", "forecast_kwh", actual.alias("actual_kwh"),
                      F.abs(F.col("forecast_kwh") - actual).alias("abs_error"))
