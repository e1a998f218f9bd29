"""Each home's own load model, fitted to its metered hours, next to the defaults of its size class.

The model is that of the weather-driven estimate: hourly kWh are a baseline
plus a response for every ten degrees above the comfort temperature. The fit
needs only sums over hours, which Spark combines before it shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import baseline_for_size, rnd, truncate_ts


def metered_hours(readings: DataFrame) -> DataFrame:
    """(home_id, y, x): energy and tens of degrees above comfort, for hours in which a home reported both."""
    hours = readings.where(F.col("ts").isNotNull()).groupBy("home_id", truncate_ts("ts", "hour").alias("hour"))
    rows = hours.agg(F.sum("kwh").alias("y"), rnd(F.avg("outdoor_c"), 1).alias("t")).where("y is not null and t is not null")
    return rows.select("home_id", "y", ((F.col("t") - F.lit(C.COMFORT_TEMP_C)) / F.lit(10.0)).alias("x"))


def _error(baseline: Column, response: Column) -> Column:
    estimate = F.greatest(F.lit(C.MIN_ESTIMATE_KWH), baseline + response * F.col("x"))
    return F.avg(F.abs(F.col("y") - estimate))


def calibrate_load_model(hours: DataFrame, homes: DataFrame) -> DataFrame:
    """The least-squares baseline and response of every home with metered hours, and the mean error of both models.

    A home whose hours all had one temperature keeps the default response, and
    only its baseline is fitted.
    """
    default = F.lit(10 * C.KWH_PER_DEGREE)
    one_temperature = F.min("x") == F.max("x")
    fitted = hours.groupBy("home_id").agg(
        F.count("*").alias("hours"),
        F.when(one_temperature, F.avg(F.col("y") - default * F.col("x"))).otherwise(F.regr_intercept("y", "x")).alias("baseline"),
        F.when(one_temperature, default).otherwise(F.regr_slope("y", "x")).alias("response"))
    models = fitted.join(homes.select("home_id", baseline_for_size("home_size").alias("usual")), "home_id")
    errors = hours.join(models, "home_id").groupBy("home_id").agg(
        _error(F.col("baseline"), F.col("response")).alias("fitted_mae"), _error(F.col("usual"), default).alias("default_mae"))
    return models.join(errors, "home_id").select(
        "home_id", "hours", rnd("baseline", 6).alias("baseline_kwh"), rnd("response", 6).alias("response"),
        rnd("fitted_mae", 6).alias("fitted_mae"), rnd("default_mae", 6).alias("default_mae"))
