"""The history behind trend charts, by place and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import blank_to_null
from hearthmeter.sources.readings import dated

ALL, UNKNOWN = "All", "Unknown"
SUMS = ("kwh", "cost_usd")


def home_days(current: DataFrame) -> DataFrame:
    """Energy and cost of every home and day; readings without a tariff cost nothing."""
    return dated(current).groupBy("home_id", "day").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"), F.coalesce(F.sum(F.col("kwh") * F.col("tariff")), F.lit(0.0)).alias("cost_usd"))


def usage_history_trends(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Energy, cost and CO2 of the fleet, each region and each city by day, week and month, next to the period before.

    Every step works on the sums of the one before it: a home's days, a home's
    periods, a city's periods, and last the regions and the fleet. A home lives
    in one place, so homes are counted as rows and never compared.
    """
    place = {c: F.coalesce(blank_to_null(c), F.lit(UNKNOWN)).alias(c) for c in ("region", "city")}
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), start.alias("start_date")) for p, start in starts.items())))
    when = ["period", "start_date"]
    by_home = (home_days(current).select("home_id", *SUMS, periods.alias("p")).groupBy("home_id", "p.period", "p.start_date")
               .agg(*(F.sum(c).alias(c) for c in SUMS)))
    located = by_home.join(homes.select("home_id", *place.values()), "home_id", "left").fillna(UNKNOWN, ["region", "city"])
    by_city = located.groupBy("region", "city", *when).agg(F.count(F.lit(1)).alias("n_homes"), *(F.sum(c).alias(c) for c in SUMS))

    def level(name, region, city):
        return F.struct(F.lit(name).alias("level"), region.alias("region"), city.alias("city"))

    region, city, every = F.col("region"), F.col("city"), F.lit(ALL)
    levels = F.explode(F.array(level("city", region, city), level("region", region, every), level("fleet", every, every)))
    where = ["level", "region", "city"]
    totals = (by_city.select(levels.alias("l"), *when, "n_homes", *SUMS).groupBy(*(F.col(f"l.{c}") for c in where), *when)
              .agg(*(F.sum(c).alias(c) for c in ("n_homes", *SUMS))).withColumn("kwh_per_home", F.col("kwh") / F.col("n_homes")))
    line = Window.partitionBy(*where, "period").orderBy("start_date")
    before = (F.when(F.col("period") == "day", F.date_sub("start_date", 1)).when(F.col("period") == "week", F.date_sub("start_date", 7))
              .otherwise(F.add_months("start_date", -1)))
    previous = F.when(F.lag("start_date").over(line) == before, F.lag("kwh_per_home").over(line))
    return totals.select(*where, *when, "n_homes", *SUMS, (F.col("kwh") * C.GRID_KG_PER_KWH).alias("co2_kg"), "kwh_per_home",
                         previous.alias("previous_kwh_per_home"))
