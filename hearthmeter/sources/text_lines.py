"""Lines of text files with their exact place in the file, however the files are split between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmeter.session import materialize, new_run_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) of every file below ``path``: UTF-8 text, lines ended by a line feed only.

    ``file`` is the file's path and ``line_no`` counts from 1. Spark reads a
    large file in several splits and knows where each begins, but not how many
    lines precede it. The lines are therefore stored once with their order
    within the split; the splits' line counts then give the first number of
    each. Only one row for each split is counted up.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    split = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin")]
    stored = new_run_dir(spark, "text-lines")
    # The id rises in reading order within a task, and a task reads a split without a break.
    text.select(*split, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).write.parquet(stored)
    lines = spark.read.parquet(stored)
    splits = lines.groupBy("file", "begin").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    shift = splits.select("file", "begin", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shift, ["file", "begin"]).select("file", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


def file_numbers(lines: DataFrame) -> DataFrame:
    """(file, file_id): files numbered from 0 in the order of their names, whole numbers first and by value.

    The files are sorted in ranges; only the ranges' sizes meet in one task.
    """
    name = F.regexp_extract("file", r"([^/]*?)(?:\.[^./]*)?$", 1)
    order = [F.when(name.rlike("^[0-9]{1,18}$"), name.cast("string").try_cast("bigint")).asc_nulls_last(), F.col("file")]
    files = lines.select("file").distinct()
    ranged = materialize(files.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("range", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(offsets, "range").select("file", (F.col("offset") + F.col("place")).alias("file_id"))
