"""Groups of homes whose days have the same shape, however much they use."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmeter.session import materialize

#: How much nearer another group's centre may be to a home than its own.
SLACK = 5e-4
#: Shapes closer than this are the same; sums differ so much with the order of adding.
SAME = 1e-9


def home_shapes(current: DataFrame) -> DataFrame:
    """The share of each home's energy that falls in each hour of the day."""
    used = current.where(F.col("ts").isNotNull() & (F.col("kwh") > 0))
    by_hour = [F.coalesce(F.sum(F.when(F.hour("ts") == h, F.col("kwh"))), F.lit(0.0)) for h in range(24)]
    sums = used.groupBy("home_id").agg(F.sum("kwh").alias("total"), F.array(*by_hour).alias("hours"))
    return sums.select("home_id", F.transform("hours", lambda kwh: kwh / F.col("total")).alias("shape"))


def nearest(centres: np.ndarray, own: np.ndarray | None = None) -> Column:
    """The nearest centre of each shape, its distance, and how much farther the nearest of ``own`` now is.

    ``own`` are the centres that formed the groups of which ``centres`` are the means.
    """

    def distances(shapes: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.stack([np.sqrt(((shapes - p) ** 2).sum(1)) for p in points], 1)

    def find(shapes: pd.Series) -> pd.DataFrame:
        rows = np.stack(shapes.to_list()) if len(shapes) else np.zeros((0, 24))
        far = distances(rows, centres)
        best = far.argmin(1)
        group = best if own is None else distances(rows, own).argmin(1)
        at = np.arange(len(rows))
        return pd.DataFrame({"group": best, "was": group, "distance": far[at, group], "excess": far[at, group] - far[at, best]})

    return F.pandas_udf(find, "group int, was int, distance double, excess double")("shape")


def means(shapes: DataFrame, group: Column) -> np.ndarray:
    """The mean shape of each group that has a home, in the order of the groups' numbers."""
    rows = shapes.groupBy(group.alias("g")).agg(F.array(*(F.avg(F.col("shape")[h]) for h in range(24))).alias("centre")).orderBy("g").collect()
    return np.array([r.centre for r in rows])


def group_load_shapes(shapes: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Put every home in one of ``k`` groups (fewer only where there are fewer different shapes).

    Spark's k-means gives the first centres. Rounds of assigning homes and
    averaging groups go on until no home has a nearer centre by more than SLACK.
    A missing group starts at the home farthest from its centre. Only the
    centres, ``k`` rows of 24 numbers, pass through the driver.
    """
    shapes = materialize(shapes)
    names = ["home_id", "group_no", "shape", "centre", "distance", "n_homes"]
    if shapes.isEmpty():
        return shapes.selectExpr("home_id", "0 group_no", "shape", "shape centre", "0D distance", "0L n_homes")
    centres = means(shapes, F.lit(0))
    if k > 1:
        model = KMeans(k=k, seed=seed, maxIter=20).fit(shapes.select(array_to_vector("shape").alias("features")))
        centres = np.array(model.clusterCenters())
    while True:
        new = means(shapes, nearest(centres)["group"])
        if len(new) < len(centres):
            # Some centre was nobody's nearest.
            centres = new
            continue
        found = shapes.select("shape", nearest(new, centres).alias("n"))
        worst = found.agg(F.max("n.excess").alias("excess"), F.max(F.struct("n.distance", "shape")).alias("far")).first()
        if len(new) < k and worst.far.distance > SAME:
            centres = np.vstack([new, worst.far.shape])
        elif worst.excess <= SLACK:
            break
        else:
            centres = new
    grouped = materialize(shapes.select("home_id", "shape", nearest(new, centres).alias("n")))
    centre = F.array(*(F.array(*map(F.lit, row)) for row in new.tolist()))
    counts = grouped.groupBy("n.was").agg(F.count(F.lit(1)).alias("n_homes"))
    return grouped.select("home_id", "shape", "n.was", "n.distance").join(counts, "was").select(
        "home_id", (F.col("was") + 1).alias("group_no"), "shape", F.get(centre, F.col("was")).alias("centre"), "distance", "n_homes").select(*names)
