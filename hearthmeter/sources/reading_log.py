"""A durable table of current readings, kept as an append-only log of versions.

Every merge adds one batch of rows, partitioned by the day of the reading, and
never changes earlier ones. Repeating a batch writes the same rows again, so a
job that stops anywhere can be replayed.

A correction may move a reading to another day. Each batch therefore also adds
a marker (``gone``) to every other day that holds a version of the reading. The
rows of one day alone then tell which readings are current on it. A batch has
one row for each reading and day, so what a single batch holds needs no merging
when it is read.

Whole rows are shuffled once for each batch: they go to their day, large days
in slices by reading, and are merged there.

Two further parts keep the work of a batch and of a reader in proportion to
what they need, however long the log is:

- an index says on which days the versions of a reading lie. Each batch splits
  its part into buckets of reading ids, the more the larger it is, so a few
  corrections of old readings look into a few buckets and not into the log;
- a snapshot holds the current readings as of one batch, by day and sorted by
  home. Readers take it and add only later batches, and their filters on home
  reach its files. Nothing reads the batches behind the newest snapshot again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, StructField, StructType

from hearthmeter.sources.readings import READING_COLUMNS
from hearthmeter.sources.paths import numbered_folders, partition_values, path_exists

DAY, BATCH, BUCKETS, BUCKET, SLICE = "pday", "batch", "buckets", "bucket", "slice"
#: The partition of readings without a time.
NO_DAY = "none"
#: Buckets that a batch may have in the index, and delivered rows for which it gets another; powers of two.
MOST_BUCKETS, BUCKET_ROWS = 1 << 10, 1 << 17
#: A day of a batch gets another slice for so many readings.
SLICE_ROWS = 1 << 18
VALUES = [c for c in READING_COLUMNS if c != "reading_id"]


def day_of(ts: str | Column = "ts") -> Column:
    """The partition that a reading belongs to."""
    return F.coalesce(F.to_date(ts).cast("string"), F.lit(NO_DAY))


def bucket_of(buckets: int) -> Column:
    """The bucket that a reading belongs to. With half as many buckets, it is the rest of that number."""
    return F.pmod(F.xxhash64("reading_id"), F.lit(buckets))


def last_versions(rows: DataFrame, *places: str) -> DataFrame:
    """The row of each reading in each place that was received last, be it a version or a marker."""
    # A marker and the version that it announces have one time; on the version's own day there is no such marker.
    last = rows.groupBy(*places, "reading_id").agg(F.max_by(F.struct("gone", *VALUES), "received_at").alias("r"))
    return last.select(*places, "reading_id", "r.*")


def extended(schema: StructType, **added: DataType) -> StructType:
    """A schema with further columns."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in added.items())])


class ReadingLog:
    """Readings below ``path``: ``versions``, their ``index`` and ``snapshots``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path = spark, path
        self.readings = StructType([schema[c] for c in READING_COLUMNS])
        self.places = StructType([schema["reading_id"], schema["received_at"], StructField(DAY, StringType())])

    def _part(self, name: str, schema: StructType) -> DataFrame:
        if path_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        return self.spark.createDataFrame([], schema)

    def versions(self) -> DataFrame:
        return self._part("versions", extended(self.readings, gone=BooleanType(), **{BATCH: LongType(), DAY: StringType()}))

    def index(self) -> DataFrame:
        """Where each version lies: reading_id, received_at and day, by batch, its number of buckets and bucket."""
        return self._part("index", extended(self.places, **{BATCH: LongType(), BUCKETS: LongType(), BUCKET: LongType()}))

    def older_places(self, batch: int, found: list[Row]) -> DataFrame:
        """The part of the index that may know readings of the buckets ``found`` from earlier batches."""
        places = self.index().where(F.col(BATCH) < batch)
        if not found:
            return places.limit(0)
        sizes = [1 << k for k in range(MOST_BUCKETS.bit_length())]
        near = [(F.col(BUCKETS) == n) & F.col(BUCKET).isin(sorted({r[BUCKET] % n for r in found})) for n in sizes]
        # A bucket is sorted by id, so the lowest and highest ids skip row groups.
        return places.where(reduce(or_, near)).where(F.col("reading_id").between(min(r.low for r in found), max(r.high for r in found)))

    def append(self, deliveries: DataFrame, batch: int) -> None:
        """Add a batch of delivered rows. Only batches with a lower number count as earlier ones."""
        rows = deliveries.select(*READING_COLUMNS, day_of().alias(DAY), F.lit(False).alias("gone"))
        # At most one row for each possible bucket.
        found = deliveries.groupBy(bucket_of(MOST_BUCKETS).alias(BUCKET)).agg(
            F.min("reading_id").alias("low"), F.max("reading_id").alias("high"), F.count("*").alias("n")).collect()
        delivered = sum(r.n for r in found)
        buckets = min(MOST_BUCKETS, 1 << (delivered // BUCKET_ROWS).bit_length())
        # The index comes first: without versions of the same number it is written anew by the next batch.
        places = (rows.select(*self.places.names, bucket_of(buckets).alias(BUCKET)).repartition(buckets, BUCKET)
                  .groupBy(BUCKET, "reading_id", DAY).agg(F.max("received_at").alias("received_at")))
        (places.withColumn("days", F.count("*").over(Window.partitionBy(BUCKET, "reading_id"))).withColumn(BUCKETS, F.lit(buckets))
         .sortWithinPartitions(BUCKET, "reading_id")
         .write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(f"{self.path}/index/{BATCH}={batch}"))
        here = self._part(f"index/{BATCH}={batch}", extended(self.places, days=LongType()))
        rows = rows.unionByName(self._markers(here, self.older_places(batch, found)), allowMissingColumns=True)
        if max((r.n for r in found), default=0) > BUCKET_ROWS + 2 * delivered // max(len(found), 1):
            # Some reading was delivered very often: its rows are merged before they meet in one task.
            rows = last_versions(rows, DAY)
        # Only large days are listed; their number is bounded by the calendar.
        large = here.groupBy(DAY).agg((1 + F.floor(F.count("*") / SLICE_ROWS)).alias("slices")).where("slices > 1")
        rows = rows.join(F.broadcast(large), DAY, "left").withColumn(SLICE, F.pmod(F.xxhash64("reading_id"), F.coalesce("slices", F.lit(1))))
        (last_versions(rows.repartition(DAY, SLICE), DAY, SLICE).drop(SLICE)
         .write.mode("overwrite").partitionBy(DAY).parquet(f"{self.path}/versions/{BATCH}={batch}"))

    def _markers(self, here: DataFrame, older: DataFrame) -> DataFrame:
        """Markers for the days that readings of a batch have left, from their places in it and in earlier batches."""
        known = older.select("reading_id", F.struct("received_at", DAY).alias("before"))
        both = known.join(here, "reading_id").select("reading_id", F.inline(F.array("before", F.struct("received_at", DAY))))
        seen = both.unionByName(here.where("days > 1").select(*both.columns))
        last = seen.groupBy("reading_id").agg(F.max(F.struct("received_at", DAY)).alias("last"), F.collect_set(DAY).alias("days"))
        # A marker has the time of the version that it announces.
        return last.where(F.size("days") > 1).select(
            "reading_id", F.col("last.received_at").alias("received_at"),
            F.explode(F.array_remove("days", F.col(f"last.{DAY}"))).alias(DAY), F.lit(True).alias("gone"))

    def batches(self) -> list[int]:
        """The numbers of the finished batches."""
        return numbered_folders(self.spark, f"{self.path}/versions", BATCH)

    def merge(self, deliveries: DataFrame) -> None:
        """Add delivered rows as the next batch."""
        self.append(deliveries, max(self.batches(), default=-1) + 1)

    def compact(self) -> None:
        """Write the readings that are current now as the newest snapshot. Earlier parts stay as they are."""
        last = max(self.batches(), default=None)
        if last is None or last in self._snapshots():
            return
        rows = self.current(up_to=last).withColumn(DAY, day_of())
        (rows.hint("rebalance", DAY).sortWithinPartitions(DAY, "home_id", "ts")
         .write.mode("overwrite").partitionBy(DAY).parquet(f"{self.path}/snapshots/{BATCH}={last}"))

    def _snapshots(self) -> list[int]:
        return numbered_folders(self.spark, f"{self.path}/snapshots", BATCH)

    def days_of(self, batch: int) -> list[str]:
        """The days that a batch touched; their number is bounded by the calendar."""
        return partition_values(self.spark, f"{self.path}/versions/{BATCH}={batch}", DAY)

    def current(self, days: list[str] | None = None, up_to: int | None = None) -> DataFrame:
        """The latest version of each reading, on the given days and after the given batch (default: all)."""
        base = max((b for b in self._snapshots() if up_to is None or b <= up_to), default=-1)
        batches = [b for b in self.batches() if b > base and (up_to is None or b <= up_to)]

        def chosen(rows: DataFrame) -> DataFrame:
            return rows if days is None else rows.where(F.col(DAY).isin(days))

        # Batches that were not finished are left out.
        later = chosen(self.versions()).where(F.col(BATCH).isin(batches)).drop(BATCH)
        if base < 0:
            return later.where("not gone").select(*READING_COLUMNS) if len(batches) == 1 else self._latest(later)
        schema = extended(self.readings, **{DAY: StringType()})
        stored = chosen(self.spark.read.schema(schema).parquet(f"{self.path}/snapshots/{BATCH}={base}"))
        if not batches:
            return stored.select(*READING_COLUMNS)
        # Only readings that later batches name are compared; all others come straight from the snapshot.
        named = later.select(DAY, "reading_id").distinct()
        changed = self._latest(later.unionByName(stored.join(named, [DAY, "reading_id"], "left_semi").withColumn("gone", F.lit(False))))
        return stored.join(named, [DAY, "reading_id"], "left_anti").select(*READING_COLUMNS).unionByName(changed)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest version of each reading on each day, unless it has gone from there."""
        return last_versions(rows, DAY).where("not gone").select(*READING_COLUMNS)
