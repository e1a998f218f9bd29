"""Delivered meter readings: correction merge, current view and validation.

Readings arrive with re-sends (exact copies) and corrections (same reading_id,
later received_at). The current version of a reading is the one received last.
The merge is an aggregate keyed by reading_id, so Spark combines map-side and
shuffles at most one row per reading and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmeter.functions.exprs import blank_to_null, micros_between, strip_ws

READING_COLUMNS = (
    "reading_id", "home_id", "ts", "appliance", "kwh", "tariff", "tou_period",
    "voltage_v", "current_a", "outdoor_c", "indoor_c", "smartness", "occupied",
    "city", "region", "received_at",
)


def merge_reading_corrections(deliveries: DataFrame, columns=None) -> DataFrame:
    """One row per reading_id: the delivered version with the latest received_at.

    Copies share reading_id and received_at and are identical, so the choice is
    unique; the result does not depend on delivery order or batching, and
    merging the same rows again changes nothing. The merge is an aggregate, so
    even a reading delivered a huge number of times is combined map-side.

    `columns` limits the value columns carried through the merge; the scan and
    the shuffle then hold only those, since Spark cannot prune fields inside
    the aggregated struct on its own.
    """
    wanted = READING_COLUMNS if columns is None else tuple(columns)
    others = [c for c in READING_COLUMNS if c != "reading_id" and c in wanted]
    return (deliveries.groupBy("reading_id")
            .agg(F.max_by(F.struct(*others), "received_at").alias("r"))
            .select("reading_id", *[F.col(f"r.{c}").alias(c) for c in others]))


#: Deliveries of one reading that may meet in one task unmerged.
OFTEN = 1 << 17


def merge_whole_rows(deliveries: DataFrame) -> DataFrame:
    """`merge_reading_corrections` with all columns, in memory that does not grow with the files read.

    Merging before the shuffle sorts all rows that a task reads, and hardly any
    reading comes twice there. So rows are shuffled first, unless some reading
    was delivered very often.
    """
    groups = deliveries.groupBy(F.pmod(F.xxhash64("reading_id"), F.lit(1 << 10))).count()
    most, usual = groups.agg(F.max("count"), F.avg("count")).first()
    crowded = most is not None and most > OFTEN + 2 * usual
    return merge_reading_corrections(deliveries if crowded else deliveries.repartition("reading_id"))


def matching_readings(deliveries: DataFrame, condition: Column, columns=None) -> DataFrame:
    """Current readings that meet a condition on their own columns, without merging all others.

    A reading whose current version meets it has at least that delivered
    version, so the condition reaches the scan, and only readings with a match
    are shuffled and merged.
    """
    found = deliveries.where(condition).select("reading_id").distinct()
    return merge_reading_corrections(deliveries.join(found, "reading_id", "left_semi"), columns).where(condition)


def tidy_readings(readings: DataFrame) -> DataFrame:
    """Trim appliance, city and region (blank becomes NULL)."""
    for c in ("appliance", "city", "region"):
        if c in readings.columns:
            readings = readings.withColumn(c, blank_to_null(c))
    return readings


def current_readings(deliveries: DataFrame, columns=None) -> DataFrame:
    """Current readings: merged, with a home, and with tidy text columns.

    Pass `columns` to carry only the columns a job reads (home_id and
    reading_id are always kept).
    """
    if columns is not None:
        columns = {"home_id", *columns}
    merged = merge_reading_corrections(deliveries, columns)
    return tidy_readings(merged.where(F.col("home_id").isNotNull()))


def dated(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp, plus their calendar day."""
    return readings.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))


def validate_readings(deliveries: DataFrame, homes: DataFrame) -> DataFrame:
    """Flag each current reading as usable or not, with the first failing reason.

    'no_home' when home_id is NULL, 'unknown_home' when the home has no
    profile, 'no_time' when ts is NULL. NULL, negative or odd values are
    accepted; each job decides how it counts them.
    """
    merged = merge_whole_rows(deliveries)
    known = homes.select(F.col("home_id").alias("known_home")).distinct()
    joined = merged.join(known, merged.home_id == known.known_home, "left")
    reason = (F.when(F.col("home_id").isNull(), "no_home")
              .when(F.col("known_home").isNull(), "unknown_home")
              .when(F.col("ts").isNull(), "no_time"))
    return joined.select(*READING_COLUMNS, reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull())


def write_validated(validated: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows partitioned by day, and rejected rows with their reason.

    The paths must not exist yet: existing data is never replaced.
    """
    (validated.where("accepted").drop("accepted", "reason")
     .withColumn("day", F.to_date("ts")).hint("rebalance", "day")
     .write.mode("errorifexists").partitionBy("day").parquet(accepted_path))
    (validated.where(~F.col("accepted")).drop("accepted")
     .write.mode("errorifexists").parquet(quarantine_path))


API_COLUMNS = ("home_id", "ts", "appliance", "kwh", "tou_period", "tariff", "outdoor_c", "indoor_c")


def energy_api_rows(deliveries: DataFrame, home_id: int | None = None,
                    appliance: str | None = None) -> DataFrame:
    """Reading rows shaped for the dashboard's energy API, from delivered rows; filters as in `api_rows`."""
    if home_id is None:
        rows = merge_reading_corrections(deliveries, API_COLUMNS)
    else:
        rows = matching_readings(deliveries, F.col("home_id") == F.lit(home_id), API_COLUMNS)
    return api_rows(rows, home_id, appliance)


def api_rows(rows: DataFrame, home_id: int | None = None, appliance: str | None = None) -> DataFrame:
    """The same from current readings.

    Optional filters: equality on home, and on the trimmed appliance label
    (case-sensitive). Text fields are trimmed; missing numbers become 0.
    """
    if home_id is not None:
        rows = rows.where(F.col("home_id") == F.lit(home_id))
    label = F.coalesce(strip_ws("appliance"), F.lit(""))
    if appliance is not None:
        rows = rows.where(strip_ws("appliance") == strip_ws(F.lit(appliance)))
    two_digits = lambda n: F.lpad(n.cast("string"), 2, "0")
    date = F.concat(F.month("ts"), F.lit("/"), F.dayofmonth("ts"), F.lit("/"), two_digits(F.year("ts") % 100))
    time = F.concat(F.hour("ts"), F.lit(":"), two_digits(F.minute("ts")))
    return rows.select(
        "reading_id",
        F.coalesce(F.col("home_id").cast("string"), F.lit("")).alias("home_id"),
        F.coalesce(date, F.lit("")).alias("date"),
        F.coalesce(time, F.lit("")).alias("time"),
        label.alias("appliance"),
        F.coalesce("kwh", F.lit(0.0)).alias("kwh"),
        F.coalesce(strip_ws("tou_period"), F.lit("")).alias("tou_period"),
        F.coalesce("tariff", F.lit(0.0)).alias("tariff"),
        F.coalesce("outdoor_c", F.lit(0.0)).alias("outdoor_c"),
        F.coalesce("indoor_c", F.lit(0.0)).alias("indoor_c"),
    )


def arrival_delay_profile(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How late readings arrive, per home and reading day.

    Each reading counts once, at its first arrival (re-sends and corrections
    arrive later and do not make the reading late). Delays are in minutes;
    percentiles come from a mergeable sketch, so a home with a huge share of
    readings is combined map-side like any other. Used to choose a streaming
    watermark and to flag feeds that lag.
    """
    first = (deliveries.where(F.col("home_id").isNotNull() & F.col("ts").isNotNull())
             .groupBy("reading_id").agg(F.min("received_at").alias("arrived"),
                                        F.min_by(F.struct("home_id", "ts"), "received_at").alias("v"))
             .select("arrived", "v.home_id", "v.ts"))
    delay = micros_between("arrived", "ts") / F.lit(6e7)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (first.groupBy("home_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"), F.max(delay).alias("max_delay_min"),
                 F.count_if(delay > 60).alias("n_over_1h"))
            .select("home_id", "day", "n_readings", F.col("q")[0].alias("p50_delay_min"),
                    F.col("q")[1].alias("p90_delay_min"), F.col("q")[2].alias("p99_delay_min"),
                    "max_delay_min", "n_over_1h"))
