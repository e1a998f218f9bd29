"""Training jobs over a folder of tables: features, checks, ridge models and forecasts.

Jobs that encode or fit store their shared stages before they return.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmeter.operators import features as FE
from hearthmeter.operators import ridge as RG
from hearthmeter.session import materialize
from hearthmeter.sources.tables import Tables


def training(spark, folder) -> SimpleNamespace:
    """Every training stage for all homes of a folder."""
    return train(Tables(spark, folder).usage_history)


def checked_table(history: DataFrame, short: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored model-ready rows of a history, and whether each home can be trained.

    ``short`` tells whether every home has few rows (`features.SHORT`); by default they are counted.
    """
    if FE.all_short(history) if short is None else short:
        series = materialize(FE.whole_home_rows(history))
        table = series.where(F.col("pos").isNotNull())
    else:
        series = FE.ingest_training_series(history)
        table = materialize(FE.training_table(series))
    return table, materialize(FE.training_checks(series, table))


def encode(history: DataFrame, short: bool | None = None) -> SimpleNamespace:
    """The stages up to encoded rows; tables that later stages share are computed and stored at once."""
    table, checks = checked_table(history, short)
    rows = table.withColumn("role", RG.split_role())
    stats, levels = RG.train_statistics(rows)
    # Only homes that passed have statistics, so joins with these leave out the rows of all others.
    ok = checks.where(F.col("status") == "ok").select(F.col("home_id").alias("mk"))
    stats = materialize(stats.join(ok, "mk", "left_semi"))
    # Not stored: fitting reads the train rows and evaluation the test rows, so no row is encoded twice.
    vectors = RG.encoded_vectors(rows, stats, levels)
    return SimpleNamespace(table=table, checks=checks, rows=rows, stats=stats, levels=levels, vectors=vectors)


def train(history: DataFrame, short: bool | None = None) -> SimpleNamespace:
    """Every training stage: encoded rows, fitted coefficients and each home's sampling cadence."""
    t = encode(history, short)
    t.coef = materialize(RG.coefficients(RG.fit(t.vectors), t.stats, t.levels))
    t.cadence = FE.sampling_cadence(t.table)
    return t


def ingest_training_series(spark, folder) -> DataFrame:
    return FE.ingest_training_series(Tables(spark, folder).usage_history)


def calendar_features(spark, folder) -> DataFrame:
    return FE.calendar_features(ingest_training_series(spark, folder))


def rolling_means(spark, folder) -> DataFrame:
    return FE.rolling_means(ingest_training_series(spark, folder))


def lags_and_target(spark, folder) -> DataFrame:
    return FE.lags_and_target(ingest_training_series(spark, folder))


def training_table(spark, folder) -> DataFrame:
    return FE.training_table(ingest_training_series(spark, folder))


def training_checks(spark, folder) -> DataFrame:
    series = ingest_training_series(spark, folder)
    return FE.training_checks(series, FE.training_table(series))


def time_split(spark, folder) -> DataFrame:
    return FE.time_split(training_table(spark, folder))


def sampling_cadence(spark, folder) -> DataFrame:
    return FE.sampling_cadence(training_table(spark, folder))


def encode_features(spark, folder) -> DataFrame:
    t = encode(Tables(spark, folder).usage_history)
    return RG.encode_features(t.vectors, t.stats, t.levels)


def ridge_fit(spark, folder) -> DataFrame:
    t = training(spark, folder)
    return t.coef.select(F.col("mk").alias("home_id"), "feature", "mean", "scale", "weight")


def ridge_evaluate(spark, folder) -> DataFrame:
    t = training(spark, folder)
    return RG.ridge_evaluate(t.vectors, t.coef, t.checks)


def recursive_forecast(spark, folder) -> DataFrame:
    t = training(spark, folder)
    return RG.recursive_forecast(t.rows, t.coef, t.levels, t.cadence)


def pooled_ridge_fit(spark, folder) -> DataFrame:
    table, checks = checked_table(Tables(spark, folder).usage_history)
    return RG.pooled_ridge_fit(RG.ok_rows(table, checks))
