"""From a folder of uploaded reading files to the dashboard of every home in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.operators import usage
from hearthmeter.session import materialize, new_run_dir
from hearthmeter.sources import uploads as U
from hearthmeter.sources.paths import read_written
from hearthmeter.sources.text_lines import file_numbers, read_lines

#: Bits of a reading's id that hold its line number; the file's number stands above them.
LINE_BITS = 31


def load_reading_folder(spark: SparkSession, path: str, as_of=C.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Load all CSV and TSV files below ``path`` and return one dashboard record for each home in them.

    Accepted lines are written to ``readings`` below ``out_dir`` (default: a new
    folder), by reading date and with the path and line they came from;
    rejected ones go to ``quarantine`` with file, line number, text and reason.
    A file whose header lacks the home, a time or the energy is rejected whole.

    Every accepted line counts as one reading (``n_readings``). Where a result
    prefers the first of equal readings, files count in the order of their
    names, then lines in theirs.
    """
    out = out_dir or new_run_dir(spark, "reading-folder")
    lines = read_lines(spark, path)
    files = materialize(file_numbers(lines))
    parsed = materialize(U.parse_lines(lines.join(files, "file").drop("file"))).join(files, "file_id")
    reading_id = F.shiftleft(F.col("file_id"), LINE_BITS) + F.col("line_no")
    readings = parsed.where("reason is null").select(reading_id.alias("reading_id"), "file", *U.OUTPUT[1:])
    (readings.withColumn("reading_date", F.to_date("ts")).hint("rebalance", "reading_date")
     .write.mode("errorifexists").partitionBy("reading_date").parquet(f"{out}/readings"))
    parsed.where("reason is not null").select("file", "line_no", "line", "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    current = read_written(spark, f"{out}/readings", readings.schema)
    homes = current.groupBy("home_id").agg(F.count("*").alias("n_readings"))
    found = usage.dashboard_summary(current, homes, as_of).join(homes, "home_id")
    return found.select("home_id", "n_readings", *[c for c in found.columns if c not in ("home_id", "n_readings")])
