"""Smaller jobs: tariff periods, peak share, device status, API rows, trailing history, sketched runtime."""

from __future__ import annotations

import datetime as dt
import math
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from hearthmeter.functions.exprs import date_lit
from hearthmeter.operators import seasonal as S
from hearthmeter.plans import usage_jobs
from hearthmeter.sources.readings import energy_api_rows
from tests.test_brute_force import current, table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def _peak(ts):
    local = pd.Timestamp(ts).tz_localize("UTC").tz_convert(ZoneInfo("America/Chicago"))
    return 15 <= local.hour < 19


def test_tariff_periods_and_peak_share(spark, folder):
    cur = current(folder)
    cur = cur[cur.ts.notna()].copy()
    cur["peak"] = cur.ts.map(_peak)
    got = {x.reading_id: (x.is_peak, x.cents_per_kwh) for x in usage_jobs.tariff_periods(spark, folder).collect()}
    assert got == {int(r.reading_id): (bool(r.peak), 32.0 if r.peak else 12.0) for r in cur.itertuples()}
    share = {x.home_id: x for x in usage_jobs.peak_cost_share(spark, folder).collect()}
    for home in table(folder, "home_profiles").home_id:
        g = cur[cur.home_id == home]
        cost = (g.kwh * g.tariff).dropna()
        peak_cost = (g.kwh * g.tariff)[g.peak].dropna()
        x = share[int(home)]
        assert x.total_kwh == pytest.approx(g.kwh.sum()) and x.peak_kwh == pytest.approx(g.kwh[g.peak].sum())
        assert x.total_cost_usd == pytest.approx(cost.sum()) and x.peak_cost_usd == pytest.approx(peak_cost.sum())
        if cost.sum() == 0:
            assert x.peak_share is None
        else:
            assert x.peak_share == pytest.approx(peak_cost.sum() / cost.sum())


def test_energy_api_rows_filters(spark):
    rows = [(1, 7, dt.datetime(2024, 1, 5, 7, 5), " Fridge ", 1.0, None, " Peak ", None, None, None, None, None,
             None, None, None, dt.datetime(2024, 1, 6)),
            (2, None, None, None, None, 0.12, None, None, None, 3.0, None, None, None, None, None,
             dt.datetime(2024, 1, 6)),
            (3, 7, dt.datetime(2024, 1, 5, 17, 30), "fridge", 2.0, 0.1, None, None, None, None, 20.0, None,
             None, None, None, dt.datetime(2024, 1, 6))]
    schema = ("reading_id bigint, home_id bigint, ts timestamp_ntz, appliance string, kwh double, tariff double, "
              "tou_period string, voltage_v double, current_a double, outdoor_c double, indoor_c double, "
              "smartness string, occupied boolean, city string, region string, received_at timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    everything = {x.reading_id: x for x in energy_api_rows(df).collect()}
    assert (everything[1].date, everything[1].time, everything[1].appliance, everything[1].tou_period) == \
        ("1/5/24", "7:05", "Fridge", "Peak")
    assert (everything[2].home_id, everything[2].date, everything[2].kwh, everything[2].outdoor_c) == ("", "", 0.0, 3.0)
    assert [x.reading_id for x in energy_api_rows(df, home_id=7, appliance=" Fridge").collect()] == [1]


def test_trailing_history_falls_back_to_all_days(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 12, 30), 1.0), (1, dt.date(2024, 10, 1), 2.0), (2, dt.date(2024, 9, 1), 3.0),
         (2, dt.date(2024, 8, 1), 4.0)], "home_id bigint, day date, kwh double")
    got = sorted((x.home_id, x.day, x.stale) for x in
                 S.trailing_history(daily, date_lit("2024-12-31"), 56).collect())
    assert got == [(1, dt.date(2024, 12, 30), False), (2, dt.date(2024, 8, 1), True), (2, dt.date(2024, 9, 1), True)]
