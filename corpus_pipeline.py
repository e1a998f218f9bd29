"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder) and works on all that the one
before it kept. Its result is written as Parquet and read again, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm import decontamination, line_quality, near_duplicates, pseudonyms, sequence_packing
from hearthmeter.session import materialize, new_run_dir


def rows_with_text(docs: DataFrame) -> DataFrame:
    """The text an operator reads, and the other columns in ``_row``, safe from result columns of the same name."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("_row"), "text")


def whole_rows(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows of ``rows_with_text``."""
    return found.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = line_quality.fit_lines(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = line_quality.quality_rules(rows_with_text(docs), model, ["_row", "text"]).where("kept")
    return whole_rows(kept, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of a document that is repeated."""
    rows = near_duplicates.marked_rows(docs).where("n_shingles > 0").groupBy(F.col("key").alias("_key"))
    found = materialize(rows.agg(F.first("kept").alias("kept"), F.count("*").alias("n")).where("n > 1 or not kept"))
    keyed, repeated = docs.withColumn("_key", near_duplicates.row_key()), found.where("kept")
    left = keyed.join(found, "_key", "left_anti")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return left.select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    clean = decontamination.find_passages(rows_with_text(docs), benchmark, ["_row", "text"]).where("not contaminated")
    return whole_rows(clean, docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal values; ``n_chars`` follows the new text."""
    hidden = pseudonyms.pseudonymize(rows_with_text(docs), pseudonyms.session_key(spark))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return hidden.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return sequence_packing.pack(sequence_packing.cut_pieces(docs))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
