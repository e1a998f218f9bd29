"""Coaching jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmeter import config as C
from hearthmeter.operators import coaching as CO
from hearthmeter.sources.tables import Tables


def chat_context(spark, folder, limit: int = C.CHAT_HISTORY) -> DataFrame:
    return CO.chat_context(Tables(spark, folder).coach_requests, limit)


def clean_replies(spark, folder) -> DataFrame:
    return CO.clean_replies(Tables(spark, folder).coach_replies)
