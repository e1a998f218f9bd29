"""Parsing accepts exactly what it should: one JSON value, plain numbers, stated spellings."""

from __future__ import annotations

import datetime as dt

import pytest

from hearthmeter.operators.coaching import clean_replies
from hearthmeter.sources.forecasts import forecast_quarantine, read_stored_forecasts

# Made-up replies: (raw text, status, message).
REPLIES = [
    ('{"message":" a  b "}', "ok", "a b"), ('{"message":"a"} trailing', "invalid_json", None), ('{"message":"a"},{}', "invalid_json", None),
    ('{"message":"a","message":"b"}', "ok", "b"), ('{"message":5}', "invalid_json", None), ('{"message":null}', "invalid_json", None),
    ('{"other":1}', "empty", None), ("{}", "empty", None), ('{"message":"a"', "invalid_json", None), ("{} ] [ {}", "invalid_json", None), ("plain", "ok", "plain"),
]


def test_replies_hold_one_json_value(spark):
    rows = spark.createDataFrame([(i, i, "Nudge", r[0]) for i, r in enumerate(REPLIES)], "reply_id long, request_id long, kind string, raw_text string")
    assert [(r.status, r.message) for r in clean_replies(rows).orderBy("reply_id").collect()] == [r[1:] for r in REPLIES]


def test_forecast_files_hold_one_array(spark):
    step = '{"timestamp":"2025-01-01T00:00:00","predicted_kwh":1.5}'
    bodies = [f"[{step}]", f" [{step},{step}] ", f"[{step}] junk", f"[{step}", step, None, "[]"]
    at = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(i, 1, at, b) for i, b in enumerate(bodies)], "forecast_id long, home_id long, written_at timestamp_ntz, body string")
    assert sorted((r.forecast_id, r.step) for r in read_stored_forecasts(rows).collect()) == [(0, 1), (1, 1), (1, 2)]
    assert {r.forecast_id: r.reason for r in forecast_quarantine(rows).collect()} == {2: "invalid_json", 3: "invalid_json", 4: "not_array", 5: "null_body"}
