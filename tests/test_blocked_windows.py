"""Block-wise training windows give the same rows as whole-series windows.

The block size is shrunk so that series of the sf0.01 tables cross many
block edges, which exercises the halo rows.
"""

from __future__ import annotations

import pytest

from hearthmeter.operators import features as FE
from hearthmeter.plans import reference_sql as sql
from hearthmeter.sources.tables import Tables
from tests.helpers import assert_frames_match, duck


@pytest.fixture(params=[12, 13, 50])
def small_blocks(request, monkeypatch):
    monkeypatch.setattr(FE, "BLOCK", request.param)
    return request.param


def test_blocked_windows_match_whole_series(spark, sf001, small_blocks):
    history = Tables(spark, sf001).usage_history
    series = FE.ingest_training_series(history)
    con = duck(sf001)
    assert_frames_match(series.toPandas(), con.sql(sql.INGEST_TRAINING_SERIES_SQL).df(), ["row_id"])
    assert_frames_match(FE.rolling_means(series).toPandas(), con.sql(sql.ROLLING_MEANS_SQL).df(), ["row_id"])
    assert_frames_match(FE.lags_and_target(series).toPandas(), con.sql(sql.LAGS_AND_TARGET_SQL).df(), ["row_id"])
    blocked_table = FE.training_table(series).toPandas()
    blocked_cadence = FE.sampling_cadence(FE.training_table(series)).toPandas()
    FE.BLOCK = 4096
    whole = FE.ingest_training_series(history)
    assert_frames_match(blocked_table, FE.training_table(whole).toPandas(), ["row_id"])
    assert_frames_match(blocked_cadence, FE.sampling_cadence(FE.training_table(whole)).toPandas(), ["home_id"])


def test_block_must_exceed_the_back_reach(spark, sf001, monkeypatch):
    monkeypatch.setattr(FE, "BLOCK", FE.HALO_BACK)
    with pytest.raises(ValueError):
        FE.rolling_means(FE.ingest_training_series(Tables(spark, sf001).usage_history))
