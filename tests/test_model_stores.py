"""Encoded features, evaluation, stored models and stored forecasts agree with plain computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from hearthmeter import config as C
from hearthmeter.functions.exprs import iso_text
from hearthmeter.operators import ridge as RG
from hearthmeter.plans import store_jobs, training_jobs


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return training_jobs.training(spark, sf0001)


@pytest.fixture(scope="module")
def plain(trained) -> pd.DataFrame:
    """Encoded values by row and feature, computed with pandas."""
    parts = []
    for _, home in trained.rows.toPandas().groupby("home_id"):
        train = home[home.role == "train"]
        out = pd.DataFrame(index=home.row_id)
        for f in C.NUMERIC_FEATURES:
            x, seen = home[f].astype(float), train[f].astype(float)
            sd = seen.std(ddof=0)
            out[f] = ((x - seen.mean()) / (sd if sd > 1e-9 else 1.0)).to_numpy()
        for c in C.CATEGORICAL_FEATURES:
            for level in train[c].unique():
                out[f"{c}={level}"] = (home[c] == level).astype(float).to_numpy()
        parts.append(out.stack())
    return pd.concat(parts).rename_axis(["row_id", "feature"]).rename("value").reset_index()


def test_encoded_features(trained, plain):
    got = RG.encode_features(trained.vectors, trained.stats, trained.levels).toPandas()
    both = got.merge(plain, on=["row_id", "feature"], how="outer", suffixes=("", "_want"))
    assert len(both) == len(got) == len(plain) > 0
    assert np.allclose(both.value, both.value_want, atol=1e-8)


def test_evaluation_and_reloaded_models_give_the_same_predictions(spark, trained, plain, tmp_path):
    weights = trained.coef.toPandas().rename(columns={"mk": "home_id"})
    rows = trained.rows.select("row_id", "home_id", "role", "kwh_next").toPandas()
    terms = plain.merge(rows, on="row_id").merge(weights[["home_id", "feature", "weight"]], on=["home_id", "feature"])
    dot = (terms.value * terms.weight).groupby(terms.row_id).sum()
    start = weights[weights.feature == C.INTERCEPT].set_index("home_id").weight
    rows["want"] = rows.row_id.map(dot) + rows.home_id.map(start)

    test = rows[rows.role == "test"]
    error = (test.kwh_next - test.want).abs()
    mae = error.groupby(test.home_id).mean()
    mape = (error / test.kwh_next.abs().clip(lower=np.finfo(float).eps)).groupby(test.home_id).mean()
    got = RG.ridge_evaluate(trained.vectors, trained.coef, trained.checks).toPandas().set_index("home_id")
    assert len(got) == len(mae) > 0
    assert np.allclose(got.mae, mae.loc[got.index]) and np.allclose(got.mape, mape.loc[got.index])

    stored = store_jobs.write_models(store_jobs.coefficient_table(trained.coef, trained.levels), str(tmp_path / "models"))
    scored = store_jobs.score_with_models(trained.rows, stored).toPandas().set_index("row_id").prediction
    assert len(scored) == len(rows)
    assert np.allclose(scored.loc[rows.row_id], rows.want)


def test_a_later_call_serves_computed_forecasts(spark, sf0001, tmp_path, monkeypatch):
    out, key = str(tmp_path / "forecasts"), ["source", "home_id", "step"]
    first = store_jobs.forecast_store(spark, sf0001, out_dir=out).toPandas().sort_values(key, ignore_index=True)
    assert set(first.source) == {"stored", "computed"}
    trained_homes, train = [], store_jobs.train

    def watched(history):
        trained_homes.extend(r.home_id for r in history.select("home_id").distinct().collect())
        return train(history)

    monkeypatch.setattr(store_jobs, "train", watched)
    second = store_jobs.forecast_store(spark, sf0001, out_dir=out).toPandas().sort_values(key, ignore_index=True)
    pd.testing.assert_frame_equal(first, second)
    assert not set(trained_homes) & set(first.home_id)


def test_time_text_in_a_skipped_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        rows = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (None,)], "ts timestamp_ntz")
        assert [r[0] for r in rows.select(iso_text("ts")).collect()] == ["2024-03-10T02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
