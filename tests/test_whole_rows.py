"""Merging whole readings: rows are shuffled before they are sorted, unless a reading comes very often."""

from __future__ import annotations

from hearthmeter.sources import readings as R
from tests.helpers import assert_frames_match


def test_validation_does_not_sort_files_before_the_shuffle(spark, sf0001, monkeypatch):
    deliveries = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    homes = deliveries.select("home_id").where("home_id is not null").distinct().limit(5)
    plan = R.validate_readings(deliveries, homes)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    want = R.merge_reading_corrections(deliveries).toPandas()
    assert_frames_match(R.merge_whole_rows(deliveries).toPandas(), want, ["reading_id"])
    monkeypatch.setattr(R, "OFTEN", -1_000_000)
    often = R.merge_whole_rows(deliveries)
    assert "REPARTITION_BY_COL" not in often._jdf.queryExecution().executedPlan().toString()
    assert_frames_match(often.toPandas(), want, ["reading_id"])
