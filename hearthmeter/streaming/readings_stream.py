"""Streaming jobs over delivered meter readings.

Readings arrive in any order, with re-sends and corrections, and a correction
may move a reading to another day or home. Each micro-batch:

1. appends its rows to the log of reading versions (`sources.reading_log`);
2. recomputes the results of the days it touched from the current readings of
   those days, and appends them as the days' newest results.

Nothing written earlier is changed. A batch replayed after a stop writes the
same rows under the same number, wherever the stop came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from hearthmeter.functions.exprs import newest_first_key, rnd, truncate_ts
from hearthmeter.operators import usage
from hearthmeter.sources.reading_log import BATCH, DAY, NO_DAY, ReadingLog, extended
from hearthmeter.sources.paths import read_written
from hearthmeter.sources.readings import tidy_readings


def daily_totals_result(current: DataFrame) -> DataFrame:
    """Rows of the daily totals for the given current readings."""
    cur = tidy_readings(current.where(F.col("home_id").isNotNull()))
    return usage.daily_totals(cur)


def hourly_usage_result(current: DataFrame) -> DataFrame:
    """kWh and reading count per home and clock hour."""
    d = current.where(F.col("home_id").isNotNull() & F.col("ts").isNotNull())
    return d.groupBy("home_id", truncate_ts("ts", "hour").alias("hour_start")).agg(
        rnd(F.coalesce(F.sum("kwh"), F.lit(0.0)), 3).alias("kwh"), F.count(F.lit(1)).alias("n_readings"))


LATEST_COLUMNS = ("ts", "reading_id", "voltage_v", "current_a", "kwh", "outdoor_c", "indoor_c")


def newest_reading_result(current: DataFrame) -> DataFrame:
    """Each home's newest reading of each day."""
    rows = current.where(F.col("home_id").isNotNull() & F.col("ts").isNotNull())
    newest = rows.groupBy("home_id", F.to_date("ts").alias("day")).agg(
        F.max_by(F.struct(*LATEST_COLUMNS), newest_first_key()).alias("l"))
    return newest.select("home_id", "l.*")


def latest_state(newest: DataFrame) -> DataFrame:
    """One row per home from its newest reading of each day."""
    last = newest.groupBy("home_id").agg(F.max_by(F.struct(*LATEST_COLUMNS), newest_first_key()).alias("l"))
    power = F.coalesce(rnd(F.col("l.voltage_v") * F.col("l.current_a") / F.lit(1000.0), 1),
                       rnd(F.col("l.kwh"), 1), F.lit(0.0))
    return last.select(
        "home_id", F.col("l.ts").alias("last_ts"), F.col("l.reading_id").alias("last_reading_id"),
        power.alias("current_power_kw"), rnd("l.outdoor_c", 1).alias("temperature_c"),
        rnd("l.indoor_c", 1).alias("indoor_temperature_c"))


class CurrentReadingsUpsert:
    """foreachBatch handler: log a batch's readings, then refresh the results of the days it touched.

    ``results`` maps a result's name to a function from current readings to
    result rows and the column that places a row in its day.
    """

    def __init__(self, state_dir: str, results: dict[str, tuple[Callable[[DataFrame], DataFrame], str]]):
        self.state_dir = state_dir
        self.results = results

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = ReadingLog(spark, f"{self.state_dir}/readings", batch.schema)
        log.append(batch, batch_id)
        days = log.days_of(batch_id)
        current = log.current(days, up_to=batch_id)
        touched = spark.createDataFrame([(d,) for d in days if d != NO_DAY], f"{DAY} string")
        for name, (result, time_column) in self.results.items():
            rows = result(current).withColumn(DAY, F.to_date(time_column).cast("string"))
            # Each day also gets a row without values, so that one that has lost all its readings has newest results too.
            rows = rows.unionByName(touched, allowMissingColumns=True)
            (rows.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY)
             .parquet(f"{self.state_dir}/results/{name}/{BATCH}={batch_id}"))


def result_schema(spark: SparkSession, result: Callable[[DataFrame], DataFrame], readings: StructType) -> StructType:
    """The columns that a result is stored with."""
    return extended(result(spark.createDataFrame([], readings)).schema, **{BATCH: LongType(), DAY: StringType()})


def read_result(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest results of every day. Without ``schema`` (see `result_schema`) there must be some."""
    rows = spark.read.parquet(path) if schema is None else read_written(spark, path, schema)
    newest = rows.groupBy(DAY).agg(F.max(BATCH).alias(BATCH))
    # One row for each day.
    return rows.join(F.broadcast(newest), [DAY, BATCH], "left_semi").where(F.col("home_id").isNotNull()).drop(DAY, BATCH)


def run_readings_upsert(source: DataFrame, state_dir: str, results, checkpoint: str,
                        available_now: bool = True):
    """Start the stream; with available_now, process everything present and stop."""
    handler = CurrentReadingsUpsert(state_dir, results)
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
