"""The durable readings table and the streams on it: moved corrections, repeated merges, stops and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hearthmeter.plans import usage_jobs
from hearthmeter.sources import reading_log
from hearthmeter.sources.reading_log import NO_DAY, ReadingLog, bucket_of, day_of
from hearthmeter.sources.readings import merge_reading_corrections
from hearthmeter.streaming import readings_stream as RS
from tests.helpers import assert_frames_match

RESULTS = {
    "daily": (RS.daily_totals_result, "day"),
    "hourly": (RS.hourly_usage_result, "hour_start"),
    "newest": (RS.newest_reading_result, "ts"),
}


def moved(spark, sf0001):
    """Three deliveries; the later ones move readings to other days and homes, and one older version comes last."""
    rows = spark.read.parquet(f"{sf0001}/meter_readings.parquet").where("ts >= '2024-12-20' and ts < '2024-12-24'")
    part = F.col("reading_id") % 4
    later = rows.withColumn("received_at", F.expr("received_at + interval 90 days"))
    return [
        rows.where(part < 3),
        later.where(part == 1).withColumn("ts", F.expr("ts - interval 2 days"))
        .unionByName(later.where(part == 2).withColumn("home_id", F.col("home_id") + 1))
        .unionByName(later.where(part == 3).withColumn("ts", F.lit(None).cast("timestamp_ntz"))),
        rows.where(part >= 2).unionByName(rows.where(part == 1).withColumn("ts", F.expr("ts + interval 1 day"))
                                          .withColumn("received_at", F.expr("received_at - interval 1 day"))),
    ]


def check(spark, state, deliveries):
    everything = deliveries[0]
    for more in deliveries[1:]:
        everything = everything.unionByName(more)
    current = merge_reading_corrections(everything)
    for name, keys in (("daily", ["home_id", "day"]), ("hourly", ["home_id", "hour_start"])):
        got = RS.read_result(spark, f"{state}/results/{name}")
        assert_frames_match(got.toPandas(), RESULTS[name][0](current).toPandas(), keys)
    got = RS.latest_state(RS.read_result(spark, f"{state}/results/newest"))
    assert_frames_match(got.toPandas(), RS.latest_state(current.where("home_id is not null and ts is not null")).toPandas(), ["home_id"])


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", [None, "daily", "hourly"])
def test_streams_follow_moved_readings_through_stops_and_replays(spark, sf0001, stop_at):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliveries = moved(spark, sf0001)

    def stopped(current):
        raise Stop

    for number, delivery in enumerate(deliveries):
        if stop_at:
            broken = RESULTS | {stop_at: (stopped, "day")}
            with pytest.raises(Stop):
                RS.CurrentReadingsUpsert(state, broken)(delivery, number)
        RS.CurrentReadingsUpsert(state, RESULTS)(delivery, number)
    check(spark, state, deliveries)


def test_merging_again_changes_nothing_and_the_order_does_not_matter(spark, sf0001):
    deliveries = moved(spark, sf0001)
    everything = deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2])
    want = merge_reading_corrections(everything).toPandas()
    for order in ((0, 1, 2, 1), (2, 1, 0)):
        log = ReadingLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings", deliveries[0].schema)
        for i in order:
            log.merge(deliveries[i])
        assert_frames_match(log.current().toPandas(), want, ["reading_id"])


def test_snapshots_change_no_result(spark, sf0001):
    """Compaction after any batch, on all and on some days, with later batches that move readings and bring old versions."""
    deliveries = moved(spark, sf0001)
    everything = deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2])
    want = merge_reading_corrections(everything)
    some = ["2024-12-20", "2024-12-21", NO_DAY]
    for compacted in ((0,), (1,), (0, 2)):
        log = ReadingLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings", deliveries[0].schema)
        for number, delivery in enumerate(deliveries):
            log.merge(delivery)
            if number in compacted:
                log.compact()
        assert_frames_match(log.current().toPandas(), want.toPandas(), ["reading_id"])
        assert_frames_match(log.current(some).toPandas(), want.where(day_of().isin(some)).toPandas(), ["reading_id"])
        assert_frames_match(log.current(up_to=0).toPandas(), merge_reading_corrections(deliveries[0]).toPandas(), ["reading_id"])


def test_readers_of_the_compacted_table_prune_their_scans(spark, sf0001):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings"
    usage_jobs.merge_reading_corrections(spark, sf0001, table, compact=True)
    home = spark.read.parquet(f"{sf0001}/meter_readings.parquet").where("home_id is not null").first().home_id
    rows = usage_jobs.energy_api_rows(spark, sf0001, home_id=home, table_dir=table)
    evening = usage_jobs.evening_metrics(spark, sf0001, table_dir=table)
    assert_frames_match(rows.toPandas(), usage_jobs.energy_api_rows(spark, sf0001).where(F.col("home_id") == str(home)).toPandas(), ["reading_id"])
    assert_frames_match(rows.toPandas(), usage_jobs.energy_api_rows(spark, sf0001, home_id=home).toPandas(), ["reading_id"])
    assert_frames_match(evening.toPandas(), usage_jobs.evening_metrics(spark, sf0001).toPandas(), ["home_id"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(home_id,{home})" in plan and "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(pday" in evening._jdf.queryExecution().executedPlan().toString()


def test_an_old_correction_reads_few_buckets_of_the_index(spark, sf0001, monkeypatch):
    monkeypatch.setattr(reading_log, "BUCKET_ROWS", 300)
    deliveries = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    log = ReadingLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings", deliveries.schema)
    log.merge(deliveries)
    buckets = 16
    assert {r.buckets for r in log.index().select("buckets").distinct().collect()} == {buckets}
    old = deliveries.orderBy("ts").where("ts is not null").limit(1).withColumn("received_at", F.expr("received_at + interval 99 days"))
    old = old.withColumn("ts", F.expr("ts + interval 40 days"))
    number, id_ = old.select(bucket_of(reading_log.MOST_BUCKETS), "reading_id").first()
    places = log.older_places(1, [Row(bucket=number, low=id_, high=id_)])
    assert [r.bucket for r in places.select("bucket").distinct().collect()] == [number % buckets]
    assert "PartitionFilters: [isnotnull(batch" in places._jdf.queryExecution().executedPlan().toString()
    log.merge(old)
    want = merge_reading_corrections(deliveries.unionByName(old))
    assert_frames_match(log.current().toPandas(), want.toPandas(), ["reading_id"])


def test_the_merge_job_keeps_its_table(spark, data_root):
    folder, table = f"{data_root}/odd", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings"
    first = usage_jobs.merge_reading_corrections(spark, folder, table).toPandas()
    again = usage_jobs.merge_reading_corrections(spark, folder, table).toPandas()
    want = merge_reading_corrections(spark.read.parquet(f"{folder}/meter_readings.parquet")).toPandas()
    assert_frames_match(first, want, ["reading_id"])
    assert_frames_match(again, want, ["reading_id"])


def test_a_batch_holds_one_row_for_each_reading_and_day(spark, sf0001, monkeypatch):
    """Also where large days are split into slices and some reading was delivered very often."""
    monkeypatch.setattr(reading_log, "SLICE_ROWS", 20)
    monkeypatch.setattr(reading_log, "BUCKET_ROWS", 50)
    deliveries = moved(spark, sf0001)
    often = deliveries[0].limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("copy")
    deliveries[0] = deliveries[0].unionByName(often)
    log = ReadingLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings", deliveries[0].schema)
    for delivery in deliveries:
        log.merge(delivery)
    assert log.versions().groupBy("batch", "pday", "reading_id").count().where("count > 1").count() == 0
    want = merge_reading_corrections(deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2]))
    assert_frames_match(log.current().toPandas(), want.toPandas(), ["reading_id"])


def test_a_single_batch_is_read_without_merging(spark, sf0001):
    log = ReadingLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings", spark.read.parquet(f"{sf0001}/meter_readings.parquet").schema)
    first = moved(spark, sf0001)
    everything = first[0].unionByName(first[1]).unionByName(first[2])
    log.merge(everything)
    assert "Exchange" not in log.current()._jdf.queryExecution().executedPlan().toString()
    assert_frames_match(log.current().toPandas(), merge_reading_corrections(everything).toPandas(), ["reading_id"])


def test_results_are_read_without_moving_their_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5.0, 0, "a"), (1, 6.0, 1, "a"), (2, 7.0, 0, "b"), (None, None, 1, "b"), (3, 8.0, 0, "c")],
                                 "home_id long, kwh double, batch long, pday string")
    rows.write.partitionBy("batch", "pday").parquet(f"{tmp_path}/results")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = RS.read_result(spark, f"{tmp_path}/results")
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, got.collect())) == [(1, 6.0), (3, 8.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
