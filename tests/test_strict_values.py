"""Text that is almost JSON, and jobs that have nothing to write."""

from __future__ import annotations

import tempfile

import pytest

from hearthmeter.operators.coaching import clean_replies
from hearthmeter.sources.forecasts import forecast_quarantine, read_stored_forecasts

#: Made-up replies as a language model may slip them, and the status each must get.
REPLIES = {
    '{"message": " a  b "}': ("ok", "a b"),
    "{'message':'hi'}": ("invalid_json", None),
    '{"message":"two\nlines"}': ("invalid_json", None),
    '{"message":"hi","score":NaN}': ("invalid_json", None),
    '{"message":"hi"} thanks': ("invalid_json", None),
    '{"message":"hi","message":"hi"}': ("ok", "hi"),
    '{"message":"caf\\u00e9"}': ("ok", "café"),
    '{"other":1}': ("empty", None),
}


def test_almost_json_replies_are_invalid(spark):
    rows = spark.createDataFrame([(i, 1, "nudge", t) for i, t in enumerate(REPLIES)], "reply_id int, request_id int, kind string, raw_text string")
    assert [(r.status, r.message) for r in clean_replies(rows).orderBy("reply_id").collect()] == list(REPLIES.values())


def test_almost_json_forecasts_are_quarantined(spark):
    bodies = ['[{"timestamp":"2024-12-31T01:00:00","predicted_kwh":1.5}]', "[{'timestamp':'2024-12-31T01:00:00','predicted_kwh':1.5}]", "[]"]
    stored = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(bodies)], "forecast_id int, home_id int, written_at timestamp_ntz, body string")
    assert [r.forecast_id for r in read_stored_forecasts(stored).collect()] == [0]
    assert [(r.forecast_id, r.reason) for r in forecast_quarantine(stored).collect()] == [(1, "invalid_json")]


@pytest.fixture
def folder(spark, sf0001):
    """Tables without readings, and one uploaded file without a usable line."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("meter_readings", "home_profiles"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.where("home_id is null and home_id is not null").coalesce(1).write.parquet(f"{out}/{name}.parquet")
    lines = spark.createDataFrame([(1, 1, "Home ID,kWh"), (1, 2, "5,5")], "file_id long, line_no int, line string")
    lines.write.parquet(f"{out}/upload_lines.parquet")
    return out
