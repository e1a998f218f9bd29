"""Ridge regression per home (or pooled), evaluation and recursive forecasts.

Fitting is split in two. Tasks sum the products of each model's encoded rows
(XᵀX, Xᵀy, column sums, n, Σy) and Spark adds up these sums, so however many
rows a home has, only about F² numbers per model and task are shuffled. Then
each model's small F x F system (F is about twenty) is solved, one group per
model.

Forecasting folds over the step numbers with the built-in `aggregate` higher
order function, carrying the last twelve values as state, one row per home;
no step loop runs on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.operators.features import present, split_role

#: Features in model order; a model has those whose columns its rows have.
NUMERIC = C.NUMERIC_FEATURES
CATEGORICAL = C.CATEGORICAL_FEATURES
LEVELS = "array<struct<feature:string,source_column:string,level:string>>"


def _with_model_key(df: DataFrame, pooled: bool) -> DataFrame:
    return df.withColumn("mk", F.lit(0).cast("bigint") if pooled else F.col("home_id"))


def ok_rows(table: DataFrame, checks: DataFrame) -> DataFrame:
    """training_table rows of homes that passed the checks, with their split role."""
    ok = checks.where(F.col("status") == "ok").select("home_id")
    return table.join(ok, "home_id", "left_semi").withColumn("role", split_role())


def train_statistics(rows: DataFrame, pooled: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per model: mean and scale of each numeric feature, and the one-hot levels seen.

    scale is the population standard deviation over train rows, or 1 where it
    is zero up to rounding error.
    """
    train = _with_model_key(rows.where(F.col("role") == "train"), pooled)
    aggs, numeric, categorical = [], present(NUMERIC, rows), present(CATEGORICAL, rows)
    for f in numeric:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    wide = train.groupBy("mk").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                                 F.col(f"s_{f}").alias("sd")) for f in numeric])
    stats = wide.select("mk", F.inline(entries))
    tol = F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs("mean"))
    stats = stats.select("mk", "feature", "mean",
                         F.when(F.col("sd").isNull() | (F.col("sd") <= tol), F.lit(1.0)).otherwise(F.col("sd"))
                         .alias("scale"))
    values = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("level")) for c in categorical])
    levels = train.select("mk", F.inline(values.cast("array<struct<source_column:string,level:string>>")))
    levels = levels.distinct().withColumn("feature", F.concat_ws("=", "source_column", "level"))
    return stats, levels


def _wide_stats(stats: DataFrame, numeric: list[str]) -> DataFrame:
    aggs = []
    for f in numeric:
        aggs += [F.max(F.when(F.col("feature") == f, F.col("mean"))).alias(f"m_{f}"),
                 F.max(F.when(F.col("feature") == f, F.col("scale"))).alias(f"s_{f}")]
    return stats.groupBy("mk").agg(*aggs)


def _with_levels(models: DataFrame, levels: DataFrame) -> DataFrame:
    """Models with their one-hot levels ``lv``, in the order in which they stand in the vectors; there may be none."""
    lv = levels.groupBy("mk").agg(F.sort_array(F.collect_list(F.struct("feature", "source_column", "level"))).alias("lv"))
    return models.join(lv, "mk", "left").withColumn("lv", F.coalesce("lv", F.array().cast(LEVELS)))


def feature_names(stats: DataFrame, levels: DataFrame) -> DataFrame:
    """(mk, names): what the values of a model's vectors are, numeric features first."""
    place = F.array_position(F.array(*[F.lit(f) for f in NUMERIC]), F.col("feature"))
    numeric = stats.groupBy("mk").agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "feature"))).alias("n"))
    names = F.concat(F.transform("n", lambda e: e["feature"]), F.transform("lv", lambda e: e["feature"]))
    return _with_levels(numeric, levels).select("mk", names.alias("names"))


def values_by_column(df: DataFrame, names, kind: str) -> Column:
    """A map from those of the columns ``names`` that a table has to their values."""
    found = present(names, df)
    return F.map_from_arrays(F.array(*map(F.lit, found)).cast("array<string>"), F.array(*map(F.col, found)).cast(f"array<{kind}>"))


def encoded_vectors(rows: DataFrame, stats: DataFrame, levels: DataFrame, pooled: bool = False) -> DataFrame:
    """Each row with its encoded features as an array of numbers ``x``, in the order of `feature_names`.

    Numerics are z-scored with the model's train statistics; every one-hot
    level seen in training appears with 1 or 0, so unseen levels encode as all
    zeros.
    """
    features = present(NUMERIC, rows)
    models = _with_levels(_wide_stats(stats, features), levels)
    if pooled:
        # One model key: every row would meet the single row of statistics in
        # one task of a shuffle join. The row holds one entry per feature, and
        # the solve needs the square of their number in memory.
        models = F.broadcast(models)
    r = _with_model_key(rows, pooled).join(models, "mk")
    numeric = F.array(*[(F.col(f).cast("double") - F.col(f"m_{f}")) / F.col(f"s_{f}") for f in features])
    current = values_by_column(rows, CATEGORICAL, "string")
    onehot = F.transform("lv", lambda e: F.when(
        F.element_at(current, e["source_column"]) == e["level"], F.lit(1.0)).otherwise(F.lit(0.0)))
    return r.select("row_id", "home_id", "mk", "role", "kwh_next", F.concat(numeric, onehot).alias("x"))


def encode_features(vectors: DataFrame, stats: DataFrame, levels: DataFrame) -> DataFrame:
    """Long form: one row per row and feature."""
    named = vectors.join(feature_names(stats, levels), "mk").select(
        "row_id", "home_id", F.col("names").alias("feature"), F.col("x").alias("value"))
    return named.select("row_id", "home_id", F.inline(F.arrays_zip("feature", "value")))


def _make_summer(most_models: int = 4096):
    """Sums of products of (1, x, y) per model over the rows of a task, built as a closure for the workers."""

    def out(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        grams = pa.array([g.ravel() for g in sums.values()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), grams], ["mk", "gram"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, y = batch.column("mk").to_numpy(), batch.column("y").to_numpy()
            starts, values = batch.column("x").offsets.to_numpy(), batch.column("x").values.to_numpy()
            order = np.argsort(keys, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
                if not len(at):
                    continue
                width = starts[at[0] + 1] - starts[at[0]]
                z = np.column_stack([np.ones(len(at)), values[starts[at][:, None] + np.arange(width)], y[at]])
                key = int(keys[at[0]])
                sums[key] = sums.get(key, 0.0) + z.T @ z
            if len(sums) > most_models:
                yield out(sums)
                sums = {}
        if sums:
            yield out(sums)

    return summed


def _make_solver(alpha: float):
    """The per-model solve, built as a closure so workers receive it by value."""

    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        """Centred ridge normal equations for one model; the intercept comes last and is not penalised."""
        side = round(len(sums) ** 0.5)
        g = sums.sort_values("at")["value"].to_numpy().reshape(side, side)
        n, sx, sy = g[0, 0], g[0, 1:-1], g[0, -1]
        w = np.linalg.solve(g[1:-1, 1:-1] - np.outer(sx, sx) / n + alpha * np.eye(side - 2), g[1:-1, -1] - sx * sy / n)
        return pd.DataFrame({"mk": sums["mk"].iloc[0], "at": range(side - 1), "weight": [*w, (sy - sx @ w) / n]})

    return solve


def fit(vectors: DataFrame) -> DataFrame:
    """(mk, at, weight): each model's weights by place in its vectors, then the intercept.

    Every task sums the products of its train rows per model; only those sums,
    about F² numbers per model and task, are shuffled.
    """
    train = vectors.where(F.col("role") == "train").select("mk", F.col("kwh_next").cast("double").alias("y"), "x")
    sums = train.mapInArrow(_make_summer(), "mk bigint, gram array<double>")
    # A model's sums meet once: adding them up and solving follow in the same task.
    sums = sums.repartition("mk").select("mk", F.posexplode("gram").alias("at", "value"))
    sums = sums.groupBy("mk", "at").agg(F.sum("value").alias("value"))
    return sums.groupBy("mk").applyInPandas(_make_solver(float(C.RIDGE_ALPHA)), "mk bigint, at int, weight double")


def coefficients(weights: DataFrame, stats: DataFrame, levels: DataFrame) -> DataFrame:
    """Weights by feature name, with the numeric features' mean and scale (NULL for one-hot and intercept)."""
    names = feature_names(stats, levels).select(
        "mk", F.posexplode(F.array_append("names", F.lit(C.INTERCEPT))).alias("at", "feature"))
    return weights.join(names, ["mk", "at"]).join(stats, ["mk", "feature"], "left").select(
        "mk", "at", "feature", "mean", "scale", "weight")


def pooled_ridge_fit(rows: DataFrame) -> DataFrame:
    """One fleet-wide model over the train rows of all trainable homes together."""
    stats, levels = train_statistics(rows, pooled=True)
    vectors = encoded_vectors(rows, stats, levels, pooled=True)
    return coefficients(fit(vectors), stats, levels).drop("mk", "at")


def predictions(vectors: DataFrame, coef: DataFrame) -> DataFrame:
    """intercept + Σ weight x value for each encoded row."""
    weights = coef.groupBy("mk").agg(F.sort_array(F.collect_list(F.struct("at", "weight"))).alias("w"))
    terms = F.zip_with(F.array_append("x", F.lit(1.0)), "w", lambda x, w: x * w["weight"])
    return vectors.join(weights, "mk").select(
        "row_id", "home_id", "role", "kwh_next", F.aggregate(terms, F.lit(0.0), lambda total, t: total + t).alias("p"))


def ridge_evaluate(vectors: DataFrame, coef: DataFrame, checks: DataFrame) -> DataFrame:
    """Test-set MAE and MAPE (a fraction) per home."""
    p = predictions(vectors.where(F.col("role") == "test"), coef)
    err = F.abs(F.col("kwh_next") - F.col("p"))
    m = p.groupBy("home_id").agg(
        F.avg(err).alias("mae"),
        F.avg(err / F.greatest(F.abs("kwh_next"), F.lit(2.220446049250313e-16))).alias("mape"))
    return (checks.where(F.col("status") == "ok").select("home_id", "train_rows", "test_rows")
            .join(m, "home_id", "left"))


VARYING = ("kwh", "lag1", "lag2", "ma3", "ma12", "hour", "dayofweek", "is_peak")
#: Forecast steps gathered at a time.
STRETCH = 256


def recursive_forecast(rows: DataFrame, coef: DataFrame, levels: DataFrame, cadence: DataFrame) -> DataFrame:
    """Forecast each home step by step, feeding each prediction back as history.

    State per home: the last twelve kWh values. At step j the time advances
    by the home's step; kwh and lag1 are the newest value, lag2 the one
    before, ma3 and ma12 the means of the last 3 and 12; calendar features
    follow the new time; all other features stay at the last training row's
    values. Predictions are neither clamped nor rounded.
    """
    numeric, categorical = present(NUMERIC, rows), present(CATEGORICAL, rows)
    fixed = [f for f in numeric if f not in VARYING]
    last = rows.groupBy("home_id").agg(
        F.max_by(F.struct("ts", *fixed, *categorical), "pos").alias("L"),
        F.sort_array(F.collect_list(F.when(F.col("pos") >= F.col("n") - C.HISTORY_ROWS,
                                           F.struct("pos", "kwh")))).alias("hist"))
    last = last.select("home_id", "L.*", F.transform("hist", lambda e: e["kwh"]).alias("h"))
    c = coef.withColumnRenamed("mk", "home_id")
    piv = c.groupBy("home_id").agg(*[
        F.max(F.when(F.col("feature") == f, F.struct("weight", "mean", "scale"))).alias(f"c_{f}")
        for f in numeric], F.max(F.when(F.col("feature") == C.INTERCEPT, F.col("weight"))).alias("b"))
    lv = (levels.withColumnRenamed("mk", "home_id")
          .join(c.select("home_id", "feature", "weight"), ["home_id", "feature"]))
    st = last.join(piv, "home_id").join(cadence, "home_id")
    cat_w = (st.select("home_id", values_by_column(st, categorical, "string").alias("values")).join(lv, "home_id")
             .where(F.element_at("values", F.col("source_column")) == F.col("level"))
             .groupBy("home_id").agg(F.sum("weight").alias("cat_w")))
    st = st.join(cat_w, "home_id", "left")

    def term(f: str, x: Column) -> Column:
        cf = F.col(f"c_{f}")
        return cf["weight"] * ((x.cast("double") - cf["mean"]) / cf["scale"])

    const = F.col("b") + F.coalesce("cat_w", F.lit(0.0))
    for f in fixed:
        const = const + term(f, F.col(f))
    st = st.withColumn("const", const)

    def mean(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda s, v: s + v) / F.size(arr)

    def step(acc, j):
        h = acc["h"]
        t = F.col("ts") + F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), (j.cast("double") * F.col("step_seconds")).cast("decimal(18,6)"))
        hour = F.hour(t)
        newest = F.element_at(h, -1)
        tail3 = F.slice(h, F.greatest(F.size(h) - 2, F.lit(1)), 3)
        p = (F.col("const") + term("kwh", newest) + term("lag1", newest) + term("lag2", F.element_at(h, -2))
             + term("ma3", mean(tail3)) + term("ma12", mean(h)) + term("hour", hour)
             + term("dayofweek", F.weekday(t))
             + term("is_peak", F.when((hour >= 15) & (hour <= 19), F.lit(1)).otherwise(F.lit(0))))
        grown = F.array_append(h, p)
        kept = F.slice(grown, F.greatest(F.size(grown) - (C.HISTORY_ROWS - 1), F.lit(1)), C.HISTORY_ROWS)
        out = F.array_append(acc["out"], F.struct(j.alias("step"), t.alias("ts"), p.alias("predicted_kwh")))
        return F.struct(kept.alias("h"), out.alias("out"))

    out_type = "array<struct<step:int,ts:timestamp_ntz,predicted_kwh:double>>"

    def stretch(acc, first):
        """Appending copies an array, so steps are gathered in short arrays first."""
        steps = F.sequence(first, F.least(first + (STRETCH - 1), F.col("steps")))
        done = F.aggregate(steps, F.struct(acc["h"].alias("h"), F.array().cast(out_type).alias("out")), step)
        return F.struct(done["h"].alias("h"), F.array_append(acc["all"], done["out"]).alias("all"))

    init = F.struct(F.col("h").alias("h"), F.array().cast(f"array<{out_type}>").alias("all"))
    firsts = F.sequence(F.lit(1), F.col("steps"), F.lit(STRETCH))
    folded = st.select("home_id", F.aggregate(firsts, init, stretch, lambda acc: F.flatten(acc["all"])).alias("r"))
    return folded.select("home_id", F.inline("r"))
