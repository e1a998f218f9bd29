"""Stored hourly weather responses, zipped from parallel arrays into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmeter.functions.exprs import parse_local_ts


def ingest_weather_responses(responses: DataFrame) -> DataFrame:
    """One row per response and hour, cut to the shortest of the three arrays.

    A NULL struct or array gives no rows; NULL elements stay NULL.
    """
    h = "hourly"
    t, temp, hum = F.col(f"{h}.time"), F.col(f"{h}.temperature_2m"), F.col(f"{h}.relative_humidity_2m")
    usable = F.col(h).isNotNull() & t.isNotNull() & temp.isNotNull() & hum.isNotNull()
    n = F.least(F.size(t), F.size(temp), F.size(hum))
    rows = (responses.where(usable).withColumn("_n", n).where(F.col("_n") > 0)
            .withColumn("pos", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))))
    return rows.select(
        "response_id", "home_id", "fetched_at", "pos",
        parse_local_ts(t[F.col("pos")], with_seconds=False).alias("ts"),
        temp[F.col("pos")].alias("temp_c"), hum[F.col("pos")].alias("humidity"),
        t[F.col("pos")].alias("time_text"))
