"""Jobs over a folder of tables that compare real use with history, baseline and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.operators import calibration, history, load_shapes
from hearthmeter.operators import outcomes as O
from hearthmeter.operators.coaching import clean_replies
from hearthmeter.operators.seasonal import daily_usage
from hearthmeter.operators.usage import home_location
from hearthmeter.plans.usage_jobs import current, homes
from hearthmeter.session import materialize
from hearthmeter.sources.forecasts import read_stored_forecasts
from hearthmeter.sources.tables import Tables


def neighborhood_leaderboard(spark: SparkSession, folder: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    readings = current(spark, folder, "ts", "kwh", "city", "region")
    return O.neighborhood_leaderboard(readings, home_location(readings, homes(spark, folder)), as_of)


def usage_spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return O.usage_spike_episodes(current(spark, folder, "ts", "kwh", "appliance"), homes(spark, folder))


def forecast_accuracy_by_home(spark: SparkSession, folder: str) -> DataFrame:
    steps = read_stored_forecasts(Tables(spark, folder).stored_forecasts)
    return O.forecast_accuracy_by_home(steps, current(spark, folder, "ts", "kwh", "received_at"))


def calibrate_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each home's fitted baseline and temperature response; its hours are stored once for the fit and its errors."""
    hours = materialize(calibration.metered_hours(current(spark, folder, "ts", "kwh", "outdoor_c")))
    return calibration.calibrate_load_model(hours, homes(spark, folder))


def usage_history_trends(spark: SparkSession, folder: str) -> DataFrame:
    return history.usage_history_trends(current(spark, folder, "ts", "kwh", "tariff"), homes(spark, folder))


def sent_nudges(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """reply_id, home_id and day of every usable nudge; its home is that of the request it answers."""
    usable = clean_replies(replies).where((F.col("status") == "ok") & (F.lower("kind") == "nudge")).select("reply_id", "request_id")
    dates = replies.select("reply_id", F.to_date("created_at").alias("day"))
    return usable.join(dates, "reply_id").join(requests.select("request_id", "home_id"), "request_id").select("reply_id", "home_id", "day")


def nudge_effect(spark: SparkSession, folder: str, n_days: int = 7) -> DataFrame:
    """Change of use after each nudge; nudges and daily usage are stored once, as several steps read them."""
    tables = Tables(spark, folder)
    nudges = materialize(sent_nudges(tables.coach_replies, tables.coach_requests))
    return O.nudge_effect(nudges, materialize(daily_usage(current(spark, folder, "ts", "kwh"))), n_days)


def group_load_shapes(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return load_shapes.group_load_shapes(load_shapes.home_shapes(current(spark, folder, "ts", "kwh")), k)
