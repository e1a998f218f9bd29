"""Saved step forecasts: JSON arrays of {timestamp, predicted_kwh} per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmeter.functions.exprs import is_one_json_value, parse_local_ts

STEP_SCHEMA = "array<struct<timestamp:string,predicted_kwh:double>>"


def _classified(stored: DataFrame) -> DataFrame:
    reason = (F.when(F.col("body").isNull(), "null_body")
              .when(~is_one_json_value(F.col("body")), "invalid_json")
              .when(~F.col("body").rlike(r"^\s*\["), "not_array"))
    return stored.withColumn("reason", reason)


def read_stored_forecasts(stored: DataFrame) -> DataFrame:
    """One row per readable file and step (1-based); unreadable files give no rows."""
    ok = _classified(stored).where(F.col("reason").isNull())
    steps = ok.select("forecast_id", "home_id", "written_at",
                      F.posexplode(F.from_json("body", STEP_SCHEMA)).alias("p", "e"))
    return steps.select(
        "forecast_id", "home_id", "written_at", (F.col("p") + 1).alias("step"),
        parse_local_ts(F.col("e.timestamp"), with_seconds=True).alias("ts"),
        F.col("e.predicted_kwh").alias("predicted_kwh"))


def readable_files(stored: DataFrame) -> DataFrame:
    """Files whose body is a JSON array (possibly empty)."""
    return (_classified(stored).where(F.col("reason").isNull())
            .select("forecast_id", "home_id", "written_at"))


def forecast_quarantine(stored: DataFrame) -> DataFrame:
    """Unreadable files with the reason: null_body, invalid_json or not_array."""
    return (_classified(stored).where(F.col("reason").isNotNull())
            .select("forecast_id", "home_id", "written_at", "reason"))


def latest_readable(stored: DataFrame) -> DataFrame:
    """Each home's newest readable file (greatest forecast_id on equal written_at)."""
    files = readable_files(stored)
    return files.groupBy("home_id").agg(
        F.max_by("forecast_id", F.struct("written_at", "forecast_id")).alias("forecast_id"))
