"""Training series and model-ready features.

A training series is ordered per home by (ts, row_id). Nothing here sorts a
whole home in one task, so a home with a huge series still spreads out:

- positions are ranked within (home, day) and shifted by the counts of the
  home's earlier days, taken from a small per-home table of day counts;
- row-framed windows (lags, the next value, rolling means) run per (home,
  block of BLOCK positions), with the few rows before and after each block
  copied in as halo rows so frames that cross a block edge stay exact.

Where every home is short, `whole_home_rows` gives the same values and moves each
row once: the windows of a home then follow each other in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import exact_median, seconds_between, snap9, truncate_ts, ts_lit, weekday0

SERIES_COLUMNS = (
    "row_id", "home_id", "ts", "kwh", "temp_out_c", "humidity", "baseline_kwh_per_hour",
    "tariff_usd_per_kwh", "home_size_sqft", "occupants", "season", "hvac_type", "comfort_level",
)
#: Columns that a series may lack; then they are no features and drop no rows.
OPTIONAL = SERIES_COLUMNS[4:]


def present(names, df: DataFrame) -> list[str]:
    """Those of the columns ``names`` that a table has, in the order given."""
    return [c for c in names if c in df.columns]


# Rows per window block; a block's frames reach at most HALO_BACK rows back
# and HALO_FORWARD rows ahead.
BLOCK = 4096
HALO_BACK = 11
HALO_FORWARD = 1


def dense_position(df: DataFrame, group, order, name: str, count_name: str) -> DataFrame:
    """0-based position of each row within its home in `order`, and the home's row count.

    `group` splits a home into ordered pieces (a day, a block of positions)
    whose order agrees with `order`; rows are ranked within a piece and
    shifted by the sizes of the home's earlier pieces.
    """
    piece = df.withColumn("_piece", group)
    local = piece.withColumn(
        "_local", F.row_number().over(Window.partitionBy("home_id", "_piece").orderBy(*order)) - 1)
    sizes = piece.groupBy("home_id", "_piece").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("home_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
             .withColumn(count_name, F.sum("_size").over(Window.partitionBy("home_id"))))
    return (local.join(sizes, ["home_id", "_piece"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_piece", "_local", "_size", "_offset"))


def framed(df: DataFrame, seq: str, columns) -> DataFrame:
    """Add row-framed window columns over `seq` within each home, block by block.

    `columns` maps a name to a function of the window spec (partitioned and
    ordered for the block); frames may reach HALO_BACK rows back and
    HALO_FORWARD rows ahead.
    """
    if BLOCK <= HALO_BACK:
        raise ValueError("BLOCK must exceed HALO_BACK so halos come from one neighbouring block")
    blk = F.floor(F.col(seq) / BLOCK)
    offset = F.pmod(F.col(seq), F.lit(BLOCK))
    blocks = F.array_compact(F.array(
        blk, F.when(offset >= BLOCK - HALO_BACK, blk + 1),
        F.when((offset < HALO_FORWARD) & (F.col(seq) >= BLOCK), blk - 1)))
    w = Window.partitionBy("home_id", "_blk").orderBy(seq)
    out = df.withColumn("_blk", F.explode(blocks)).withColumn("_halo", F.col("_blk") != blk)
    out = out.select("*", *[fn(w).alias(name) for name, fn in columns.items()])
    return out.where(~F.col("_halo")).drop("_blk", "_halo")


HOURLY_SOURCES = ("ts", "kwh", "outdoor_c", "tariff")


def hourly_series(readings: DataFrame) -> DataFrame:
    """A training series from current meter readings: one row for each home and clock hour with energy reported.

    kWh are summed, outdoor temperature and tariff averaged; hours without
    readings stay absent. ``row_id`` counts hours since 1970 within each home.
    """
    rows = readings.where(F.col("ts").isNotNull() & F.col("kwh").isNotNull())
    hours = rows.groupBy("home_id", truncate_ts("ts", "hour").alias("ts")).agg(
        snap9(F.sum("kwh")).alias("kwh"), F.avg("outdoor_c").alias("temp_out_c"), F.avg("tariff").alias("tariff_usd_per_kwh"))
    return hours.withColumn("row_id", F.timestamp_diff("HOUR", ts_lit("1970-01-01"), F.col("ts")))


def training_rows(history: DataFrame) -> DataFrame:
    """Rows with a time and kWh. ``history`` has row_id, home_id, ts and kwh, and any of the columns OPTIONAL."""
    missing = [c for c in SERIES_COLUMNS if c not in history.columns and c not in OPTIONAL]
    if missing:
        raise ValueError(f"a training series needs the columns {missing}")
    return history.where(F.col("ts").isNotNull() & F.col("kwh").isNotNull()).select(*present(SERIES_COLUMNS, history))


def ingest_training_series(history: DataFrame) -> DataFrame:
    """The `training_rows` of a history, numbered per home in time order (seq from 0)."""
    return dense_position(training_rows(history), F.to_date("ts"), ["ts", "row_id"], "seq", "n_rows")


def calendar_columns(ts="ts"):
    hour = F.hour(ts)
    return [hour.alias("hour"), weekday0(ts).alias("dayofweek"),
            F.when((hour >= 15) & (hour <= 19), F.lit(1)).otherwise(F.lit(0)).alias("is_peak")]


def calendar_features(series: DataFrame) -> DataFrame:
    """Hour, Monday-based weekday and the 15:00-19:59 peak flag of each sample's own clock."""
    return series.select("row_id", "home_id", *calendar_columns())


ROLLING = {
    "ma3": lambda w: F.avg("kwh").over(w.rowsBetween(-2, 0)),
    "ma12": lambda w: F.avg("kwh").over(w.rowsBetween(-HALO_BACK, 0)),
}
LAGS = {
    "lag1": lambda w: F.lag("kwh", 1).over(w),
    "lag2": lambda w: F.lag("kwh", 2).over(w),
    "kwh_next": lambda w: F.lead("kwh", HALO_FORWARD).over(w),
}


def rolling_means(series: DataFrame) -> DataFrame:
    """Trailing 3- and 12-sample mean kWh, the sample included."""
    return framed(series.select("row_id", "home_id", "seq", "kwh"), "seq", ROLLING).select(
        "row_id", "home_id", "ma3", "ma12")


def lags_and_target(series: DataFrame) -> DataFrame:
    """kWh one and two samples back, and the next sample's kWh (the label)."""
    return framed(series.select("row_id", "home_id", "seq", "kwh"), "seq", LAGS).select(
        "row_id", "home_id", "lag1", "lag2", "kwh_next")


REQUIRED = ("kwh_next", "kwh", "ma3", "ma12", "lag1", "lag2", "temp_out_c", "humidity", "hour",
            "dayofweek", "is_peak", "baseline_kwh_per_hour", "tariff_usd_per_kwh", "home_size_sqft",
            "occupants", "season", "hvac_type", "comfort_level")

TABLE_COLUMNS = ("row_id", "home_id", "ts", "pos", "n", "kwh_next", "kwh", "ma3", "ma12", "lag1", "lag2",
                 "temp_out_c", "humidity", "hour", "dayofweek", "is_peak", "baseline_kwh_per_hour",
                 "tariff_usd_per_kwh", "home_size_sqft", "occupants", "season", "hvac_type",
                 "comfort_level")


def _complete(feats: DataFrame) -> Column:
    """Whether a row has a value in every column that a model needs."""
    return reduce(and_, [F.col(c).isNotNull() for c in present(REQUIRED, feats)])


def training_table(series: DataFrame) -> DataFrame:
    """Model-ready rows: features computed first, then every row with a missing value dropped."""
    feats = framed(series.select("*", *calendar_columns()), "seq", {**ROLLING, **LAGS})
    kept = dense_position(feats.where(_complete(feats)), F.floor(F.col("seq") / BLOCK), ["seq"], "pos", "n")
    return kept.select(*present(TABLE_COLUMNS, kept))


#: Rows of one home that may be sorted in one task: hourly rows of 14 years.
SHORT = 1 << 17


def all_short(history: DataFrame) -> bool:
    """Whether no home has more than SHORT rows."""
    return (history.groupBy("home_id").count().agg(F.max("count")).first()[0] or 0) <= SHORT


def whole_home_rows(history: DataFrame) -> DataFrame:
    """The rows of `training_table`, and those with a missing value, which have no ``pos``.

    For homes of at most about SHORT rows. Rows are shuffled once, by home.
    """
    rows = training_rows(history)
    home = Window.partitionBy("home_id")
    ordered = home.orderBy("ts", "row_id")
    feats = rows.select("*", *calendar_columns(), *[fn(ordered).alias(name) for name, fn in {**ROLLING, **LAGS}.items()])
    feats = feats.withColumn("_complete", _complete(feats))
    upto = F.count_if("_complete").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = feats.withColumns({"pos": F.when(F.col("_complete"), (upto - 1).cast("int")), "n": F.count_if("_complete").over(home)})
    return placed.select(*present(TABLE_COLUMNS, placed))


def _split_sizes(n):
    s = F.floor(n * F.lit(C.TRAIN_FRACTION))
    train = F.greatest(F.lit(0), s - C.SPLIT_GAP_ROWS)
    return s, train


def training_checks(series: DataFrame, table: DataFrame) -> DataFrame:
    """Whether each home can be trained: enough distinct targets, non-empty train and test."""
    homes = series.select("home_id").distinct()
    t = table.groupBy("home_id").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_distinct("kwh_next").alias("n_targets"))
    j = homes.join(t, "home_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    s, train = _split_sizes(n)
    test = n - s
    status = (F.when(F.coalesce("n_targets", F.lit(0)) <= 2, "constant_target")
              .when((train == 0) | (test == 0), "too_short").otherwise("ok"))
    return j.select("home_id", n.alias("n"), F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"),
                    train.cast("bigint").alias("train_rows"), test.cast("bigint").alias("test_rows"),
                    status.alias("status"))


def split_role() -> Column:
    """train below max(0, s - 12), a gap up to s, test from s, where s = floor(0.8 n)."""
    s, train = _split_sizes(F.col("n"))
    return F.when(F.col("pos") < train, "train").when(F.col("pos") < s, "gap").otherwise("test")


def time_split(table: DataFrame) -> DataFrame:
    """Each row's position in its home's table and its role in training."""
    return table.select("row_id", "home_id", "pos", split_role().alias("role"))


def sampling_cadence(table: DataFrame) -> DataFrame:
    """Forecast step (median gap in seconds, else 1 h) and the steps covering 48 hours."""
    prev = {"prev_ts": lambda w: F.lag("ts", 1).over(w)}
    gaps = framed(table.select("home_id", "pos", "ts"), "pos", prev).select(
        "home_id", seconds_between("ts", "prev_ts").alias("gap"))
    hist = gaps.where(F.col("gap").isNotNull()).groupBy("home_id", "gap").agg(F.count(F.lit(1)).alias("cnt"))
    agg = (table.select("home_id").distinct()
           .join(exact_median(hist, ["home_id"], "gap").withColumnRenamed("median", "m"), "home_id", "left")
           .join(hist.groupBy("home_id").agg(F.sum("cnt").alias("g")), "home_id", "left")
           .fillna(0, ["g"]))
    step = F.when((F.col("g") > 0) & (F.col("m") > 0), F.col("m")).otherwise(F.lit(C.DEFAULT_STEP_SECONDS))
    steps = F.floor(F.lit(float(C.FORECAST_HORIZON_SECONDS)) / step).cast("int")
    return agg.select("home_id", step.alias("step_seconds"),
                      F.when(steps == 0, F.lit(C.DEFAULT_STEPS)).otherwise(steps).alias("steps"))
