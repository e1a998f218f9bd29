"""Jobs that persist tables: uploads, validated readings, models and forecasts.

Each run writes to the folder given, or a fresh one under the session's shared
checkpoint root (`spark.checkpoint.dir`), and returns what it wrote, read back from
storage, so the result is exactly what later readers will see.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import iso_text, parse_local_ts
from hearthmeter.operators import features as FE
from hearthmeter.operators import ridge as RG
from hearthmeter.plans import usage_jobs as usage
from hearthmeter.plans.training_jobs import train, training
from hearthmeter.session import materialize, new_run_dir
from hearthmeter.sources import forecasts as FS
from hearthmeter.sources import readings as R
from hearthmeter.sources import uploads as U
from hearthmeter.sources.paths import path_exists, read_written
from hearthmeter.sources.tables import Tables

FORECAST_FILE_SCHEMA = "home_id bigint, forecast array<struct<timestamp:string,predicted_kwh:double>>"


def ingest_upload_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse uploaded files; write accepted rows by reading date and a quarantine; return the rows."""
    out = out_dir or new_run_dir(spark, "uploads")
    parsed = materialize(U.parse_upload_lines(Tables(spark, folder).upload_lines))
    U.write_upload_tables(parsed, f"{out}/readings", f"{out}/quarantine")
    return read_written(spark, f"{out}/readings", U.OUTPUT_SCHEMA).select(*U.OUTPUT)


def validate_readings_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write validated readings and the quarantine; return (reading_id, home_id, accepted, reason)."""
    out = out_dir or new_run_dir(spark, "validated")
    t = Tables(spark, folder)
    v = R.validate_readings(t.meter_readings, t.home_profiles)
    R.write_validated(v, f"{out}/readings", f"{out}/quarantine")
    ok = read_written(spark, f"{out}/readings", t.meter_readings.schema).select(
        "reading_id", "home_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out}/quarantine").select(
        "reading_id", "home_id", F.lit(False).alias("accepted"), "reason")
    return ok.unionByName(bad)


def coefficient_table(coef: DataFrame, levels: DataFrame) -> DataFrame:
    """Model rows with each one-hot feature's source column and level."""
    lv = levels.select("mk", "feature", "source_column", "level")
    j = coef.join(lv, ["mk", "feature"], "left")
    return j.select(F.col("mk").alias("home_id"), "feature",
                    "source_column",
                    "level", "mean", "scale", "weight")


def write_models(table: DataFrame, path: str) -> DataFrame:
    """Store the coefficient table clustered by home and feature; return it read back.

    The path must not exist yet: existing data is never replaced.
    """
    (table.repartition("home_id").sortWithinPartitions("home_id", "feature")
     .write.mode("errorifexists").parquet(path))
    return table.sparkSession.read.parquet(path)


def score_with_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Predict training_table rows from stored coefficients by join, without refitting.

    Numeric terms use the stored mean and scale; a one-hot term counts when
    the row's value of its source column equals the stored level.
    """
    cats = RG.values_by_column(rows, RG.CATEGORICAL, "string")
    nums = RG.values_by_column(rows, RG.NUMERIC, "double")
    r = rows.select("row_id", "home_id", cats.alias("cats"), nums.alias("nums"))
    j = r.join(models, "home_id")
    numeric = F.col("mean").isNotNull()
    value = (F.when(F.col("feature") == C.INTERCEPT, F.lit(1.0))
             .when(numeric, (F.element_at("nums", F.col("feature")) - F.col("mean")) / F.col("scale"))
             .when(F.element_at("cats", F.col("source_column")) == F.col("level"), F.lit(1.0))
             .otherwise(F.lit(0.0)))
    return j.groupBy("row_id", "home_id").agg(F.sum(F.col("weight") * value).alias("prediction"))


def model_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit per-home models, store them as a coefficient table and return it as read back."""
    t = training(spark, folder)
    out = out_dir or new_run_dir(spark, "models")
    return write_models(coefficient_table(t.coef, t.levels), out)


def write_forecasts(forecast: DataFrame, path: str) -> None:
    """Write each home's steps as one JSON array of {timestamp, predicted_kwh}.

    The path must not exist yet: existing data is never replaced.
    """
    entry = F.struct(F.col("step"), iso_text("ts").alias("timestamp"), F.col("predicted_kwh"))
    files = forecast.groupBy("home_id").agg(F.sort_array(F.collect_list(entry)).alias("e")).select(
        "home_id", F.transform("e", lambda x: F.struct(x["timestamp"].alias("timestamp"),
                                                       x["predicted_kwh"].alias("predicted_kwh"))).alias("forecast"))
    files.write.mode("errorifexists").json(path)


def written_steps(files: DataFrame) -> DataFrame:
    """home_id, step, ts and predicted_kwh of forecasts in the form that `write_forecasts` gives them."""
    steps = files.select("home_id", F.posexplode("forecast").alias("p", "e"))
    return steps.select("home_id", (F.col("p") + 1).cast("int").alias("step"),
                        parse_local_ts(F.col("e.timestamp"), with_seconds=True).alias("ts"),
                        F.col("e.predicted_kwh").alias("predicted_kwh"))


def forecast_store(spark: SparkSession, folder: str, refresh: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """Each home's step forecast: its newest readable stored file, else a computed one.

    Computed forecasts are written below `out_dir` (default: a new folder), a
    subfolder for each call, and served from there. A later call with the same
    folder trains only homes that have neither a stored file nor a computed
    forecast. With refresh, every trainable home is computed anew and only
    these forecasts are returned.
    """
    t = Tables(spark, folder)
    out = out_dir or new_run_dir(spark, "forecasts")
    homes = t.home_profiles.select("home_id")
    latest = FS.latest_readable(t.stored_forecasts).join(homes, "home_id", "left_semi")
    history = t.usage_history.join(homes, "home_id", "left_semi")
    written = spark.read.schema(f"{FORECAST_FILE_SCHEMA}, run bigint")
    if not refresh:
        history = history.join(latest, "home_id", "left_anti")
        if path_exists(spark, out):
            history = history.join(written.json(out).select("home_id"), "home_id", "left_anti")
    tr = train(history)
    run = time.time_ns()
    write_forecasts(RG.recursive_forecast(tr.rows, tr.coef, tr.levels, tr.cadence), f"{out}/run={run}")
    files = written.json(out)
    if refresh:
        return written_steps(files.where(F.col("run") == run)).withColumn("source", F.lit("computed"))
    newest = files.join(latest, "home_id", "left_anti").groupBy("home_id").agg(F.max_by("forecast", "run").alias("forecast"))
    computed = written_steps(newest.join(homes, "home_id", "left_semi")).withColumn("source", F.lit("computed"))
    steps = FS.read_stored_forecasts(t.stored_forecasts).join(latest, ["home_id", "forecast_id"])
    return steps.select("home_id", "step", "ts", "predicted_kwh", F.lit("stored").alias("source")).unionByName(computed)


def train_and_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job over the stored training series of a folder."""
    return train_and_store(Tables(spark, folder).usage_history, out_dir)


def train_from_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job over hourly series made from the meter readings of a folder.

    Readings know nothing of a home's size, occupants, heating or the humidity,
    so the models do without these features.
    """
    hours = FE.hourly_series(usage.current(spark, folder, *FE.HOURLY_SOURCES))
    return train_and_store(hours, out_dir, short=True)


def train_and_store(history: DataFrame, out_dir: str | None = None, short: bool | None = None) -> DataFrame:
    """Check, split, fit, evaluate, forecast, and persist models and forecasts below ``out_dir`` (default: a new folder).

    ``history`` may lack optional feature columns (`features.OPTIONAL`). A home
    that fails its checks is reported with its status; it never stops the job.
    ``short`` is that of `training_jobs.checked_table`.
    """
    spark = history.sparkSession
    out = out_dir or new_run_dir(spark, "training")
    t = train(history, short)
    write_models(coefficient_table(t.coef, t.levels), f"{out}/models")
    write_forecasts(RG.recursive_forecast(t.rows, t.coef, t.levels, t.cadence), f"{out}/forecasts")
    written = spark.read.schema(FORECAST_FILE_SCHEMA).json(f"{out}/forecasts")
    steps = written_steps(written).groupBy("home_id").agg(F.count(F.lit(1)).cast("int").alias("forecast_steps"))
    ev = RG.ridge_evaluate(t.vectors, t.coef, t.checks).select("home_id", "mae", "mape")
    ok = F.col("status") == "ok"
    return (t.checks.join(ev, "home_id", "left").join(steps, "home_id", "left")
            .select("home_id", "status", "train_rows", "test_rows",
                    F.when(ok, F.col("mae")).alias("mae"), F.when(ok, F.col("mape")).alias("mape"),
                    F.when(ok, F.coalesce("forecast_steps", F.lit(0))).cast("int").alias("forecast_steps")))
