"""Jobs that start from files or meter readings alone, against plain loops over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthmeter.operators import calibration
from hearthmeter.operators import features as FE
from hearthmeter.plans import folder_jobs, store_jobs
from hearthmeter.sources.text_lines import file_numbers, read_lines
from tests.helpers import assert_frames_match

READING = "reading_id long, home_id long, ts timestamp_ntz, kwh double, outdoor_c double, tariff double"


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_lines_keep_their_numbers_across_splits(spark, tmp_path, small_splits):
    texts = {"9.csv": "".join(f"line {i}\r\n" for i in range(200)), "10.tsv": "\n\nä\rb\n" + "x" * 500 + "\nlast", "b.csv": "", "a.csv": "one\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    lines = read_lines(spark, str(tmp_path))
    got = {(r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect()}
    assert got == {(name, n, line) for name, text in texts.items() for n, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text}
    order = sorted((r.file_id, r.file.rsplit("/", 1)[1]) for r in file_numbers(lines).collect())
    assert order == [(0, "9.csv"), (1, "10.tsv"), (2, "a.csv")]


def test_folder_of_files_gives_dashboards_and_a_quarantine(spark, tmp_path, small_splits):
    head = "Home ID,Date,Time,Appliance Type,kWh,Tariff,Location City\n"
    (tmp_path / "in").mkdir()
    # Made-up uploads. The newest readings are equally new: the one in file 9 counts, as 9 comes before 10.
    (tmp_path / "in/10.csv").write_text(head + '1,12/31/24,18:00,AC,2.5,0.2,"Elm, East"\n2,12/31/24,7:05,TV,1,0.1,\n')
    (tmp_path / "in/9.csv").write_text(head + "1,12/31/24,18:00,AC,1.5,0.1,Elm\n1,12/31/24,18:00,AC,1.5,0.1,Elm\n\nx,12/31/24,1:00,AC,1,1,Elm\n1,13/31/24,1:00,AC,1,1,Elm\n1,2\n")
    (tmp_path / "in/bad.tsv").write_text("Home ID\tkWh\n1\t5\n")
    out = str(tmp_path / "out")
    got = {r.home_id: r for r in folder_jobs.load_reading_folder(spark, str(tmp_path / "in"), out_dir=out).collect()}
    assert {h: (r.n_readings, r.current_power_kw, r.today_usage_kwh, r.today_cost_usd) for h, r in got.items()} == {
        1: (3, 1.5, 5.5, 0.8), 2: (1, 1.0, 1.0, 0.1)}
    assert [tuple(e) for e in got[1].hourly_usage_24h] == [("18:00", 18, 5.5)]
    rejected = {(r.file.rsplit("/", 1)[1], r.line_no, r.line, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {("9.csv", 5, "x,12/31/24,1:00,AC,1,1,Elm", "bad_home_id"), ("9.csv", 6, "1,13/31/24,1:00,AC,1,1,Elm", "bad_time"),
                        ("9.csv", 7, "1,2", "field_count"), ("bad.tsv", 2, "1\t5", "bad_header")}
    assert spark.read.parquet(f"{out}/readings").where("reading_date = '2024-12-31'").count() == 4


def test_folder_without_an_accepted_line(spark, tmp_path):
    (tmp_path / "1.csv").write_text("kWh\n5\n")
    assert folder_jobs.load_reading_folder(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect() == []


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Three homes with readings at odd minutes, gaps and nulls; the last home has one temperature only."""
    rng, start, rows = np.random.default_rng(6), datetime(2024, 11, 1), []
    for home, days in ((1, 20), (2, 6), (3, 2)):
        for minute in range(0, days * 1440, 35):
            t = float(np.round(15 + 8 * rng.random(), 2)) if home < 3 else 20.0
            kwh = None if rng.random() < 0.1 else float(np.round(0.5 + 0.05 * t + 0.3 * rng.random(), 3))
            if rng.random() < 0.9:
                rows.append((len(rows), home, start + timedelta(minutes=minute), kwh, None if rng.random() < 0.2 else t, 0.1 * home))
    return rows + [(-1, 1, None, 5.0, 20.0, 0.1), (-2, 4, start, 5.0, 20.0, 0.1), (-3, 5, start, None, 20.0, 0.1)]


def hourly(readings):
    """{home: [(hour, kWh, mean outdoor temperature or None, tariff)]} of the hours with energy."""
    hours = defaultdict(list)
    for _, home, ts, kwh, t, tariff in readings:
        if ts and kwh is not None:
            hours[home, ts.replace(minute=0)].append((kwh, t, tariff))
    out = defaultdict(list)
    for (home, hour), rows in sorted(hours.items()):
        known = [t for _, t, _ in rows if t is not None]
        out[home].append((hour, sum(k for k, _, _ in rows), sum(known) / len(known) if known else None, rows[0][2]))
    return out


def test_training_without_optional_columns_matches_a_closed_form(spark, readings, tmp_path):
    series = FE.hourly_series(spark.createDataFrame(readings, READING))
    got = {r.home_id: r for r in store_jobs.train_and_store(series, str(tmp_path / "out")).collect()}
    assert {h: r.status for h, r in got.items()} == {1: "ok", 2: "ok", 3: "ok", 4: "constant_target"}
    for home, hours in hourly(readings).items():
        if home == 4:
            continue
        kwh, rows = [k for _, k, _, _ in hours], []
        for i in range(2, len(hours) - 1):
            ts, _, t, tariff = hours[i]
            if t is not None:
                mean3, mean12 = np.mean(kwh[max(0, i - 2) : i + 1]), np.mean(kwh[max(0, i - 11) : i + 1])
                rows.append([kwh[i], mean3, mean12, kwh[i - 1], kwh[i - 2], t, ts.hour, ts.weekday(), 15 <= ts.hour <= 19, tariff, kwh[i + 1]])
        table = np.array(rows, float)
        s = int(0.8 * len(table))
        train, test = table[: s - 12], table[s:]
        scale = train[:, :-1].std(0)
        scale[scale <= 1e-12] = 1
        mean, middle = train[:, :-1].mean(0), train[:, -1].mean()
        z = (train[:, :-1] - mean) / scale
        weights = np.linalg.solve(z.T @ z + 0.5 * np.eye(z.shape[1]), z.T @ (train[:, -1] - middle))
        error = np.abs(test[:, -1] - middle - (test[:, :-1] - mean) / scale @ weights)
        r = got[home]
        assert (r.train_rows, r.test_rows) == (len(train), len(test)) and r.forecast_steps > 0
        assert r.mae == pytest.approx(error.mean(), abs=1e-6)
    features = {r.feature for r in spark.read.parquet(str(tmp_path / "out/models")).select("feature").distinct().collect()}
    assert features == {"kwh", "ma3", "ma12", "lag1", "lag2", "temp_out_c", "hour", "dayofweek", "is_peak", "tariff_usd_per_kwh", "(intercept)"}


def test_training_computes_each_row_of_a_history_once(spark, readings, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(kwh):
        computed.add(1)
        return kwh

    series = FE.hourly_series(spark.createDataFrame(readings, READING)).localCheckpoint()
    history = series.withColumn("kwh", counted.asNondeterministic()("kwh"))
    got = store_jobs.train_and_store(history, str(tmp_path / "out")).toPandas()
    assert computed.value == series.count()
    in_blocks = store_jobs.train_and_store(series, str(tmp_path / "blocks"), short=False).toPandas()
    assert_frames_match(got, in_blocks, ["home_id"])


def test_short_homes_get_the_rows_of_the_training_table(spark, readings):
    rows = [(i, home, ts, kwh, t) for i, home, ts, kwh, t, _ in readings]
    # Two rows of one time stand in the order of their ids.
    rows += [(-i - 9, home, ts, 2.0, t) for i, home, ts, _, t in rows[:50]]
    history = spark.createDataFrame(rows, "row_id long, home_id long, ts timestamp_ntz, kwh double, humidity double")
    series = FE.ingest_training_series(history)
    every = FE.whole_home_rows(history).localCheckpoint()
    assert every.count() == series.count()
    expected, got = FE.training_table(series), every.where("pos is not null")
    assert got.dtypes == expected.dtypes
    assert_frames_match(got.toPandas(), expected.toPandas(), ["row_id"])


def test_series_must_have_its_required_columns(spark):
    with pytest.raises(ValueError, match="kwh"):
        FE.ingest_training_series(spark.createDataFrame([], "row_id long, home_id long, ts timestamp_ntz"))


def one_place(x: float) -> float:
    """Half-even rounding to one place, after snapping to nine."""
    return float(np.rint(np.rint(x * 1e9) / 1e8) / 10)


def test_load_model_matches_least_squares(spark, readings):
    homes = spark.createDataFrame([(1, "small"), (2, None), (3, "large"), (5, "small"), (6, "small")], "home_id long, home_size string")
    hours = calibration.metered_hours(spark.createDataFrame(readings, READING))
    got = {r.home_id: r for r in calibration.calibrate_load_model(hours, homes).collect()}
    assert set(got) == {1, 2, 3}
    sums = defaultdict(lambda: ([], []))
    for _, home, ts, kwh, t, _ in readings:
        if ts:
            sums[home, ts.replace(minute=0)][0].extend([kwh] if kwh is not None else [])
            sums[home, ts.replace(minute=0)][1].extend([t] if t is not None else [])
    for home, usual in ((1, 0.7), (2, 1.2), (3, 1.8)):
        found = [(sum(k), (one_place(sum(t) / len(t)) - 22) / 10) for (h, _), (k, t) in sums.items() if h == home and k and t]
        y, x = np.array(found).T
        baseline, response = ((y - x).mean(), 1.0) if home == 3 else np.linalg.lstsq(np.column_stack([np.ones_like(x), x]), y)[0]
        r = got[home]
        expected = (baseline, response, np.abs(y - np.maximum(0.1, baseline + response * x)).mean(), np.abs(y - np.maximum(0.1, usual + x)).mean())
        assert r.hours == len(x)
        assert (r.baseline_kwh, r.response, r.fitted_mae, r.default_mae) == pytest.approx(expected, abs=2e-6)
