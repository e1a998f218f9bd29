"""Reading the stored tables.

Each table is one Parquet dataset below a folder; the readers only name the
table, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "meter_readings", "home_profiles", "usage_history", "weather_responses",
    "stored_forecasts", "coach_requests", "coach_replies", "device_entries",
    "appliance_lookups", "upload_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: `Tables(spark, folder).meter_readings`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
