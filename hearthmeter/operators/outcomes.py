"""What homes really used, against their own past, their baseline and their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import date_lit, rnd, truncate_ts
from hearthmeter.operators.events import home_baseline
from hearthmeter.operators.seasonal import daily_usage

PERIOD_DAYS = 28


def neighborhood_leaderboard(current: DataFrame, locations: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """CO2 that each home saved in the last four weeks against the four before, ranked within its city and region.

    Places are counted over distinct savings, so no task sorts all homes of a
    large city. Homes without both periods or without a full location are left out.
    """
    today = date_lit(as_of)
    age = F.date_diff(today, F.col("day"))
    recent, earlier = age.between(1, PERIOD_DAYS), age.between(PERIOD_DAYS + 1, 2 * PERIOD_DAYS)

    def co2(period):
        return rnd(F.avg(F.when(period, F.col("kwh"))) * F.lit(C.GRID_KG_PER_KWH), 3)

    saved = (daily_usage(current).where(recent | earlier).groupBy("home_id")
             .agg(co2(earlier).alias("earlier_co2_kg"), co2(recent).alias("recent_co2_kg"))
             .where(F.col("earlier_co2_kg").isNotNull() & F.col("recent_co2_kg").isNotNull())
             .withColumn("saved_co2_kg", rnd(F.col("earlier_co2_kg") - F.col("recent_co2_kg"), 3)))
    area = ["city", "region"]
    homes = saved.join(locations.select("home_id", *area).dropna(subset=area), "home_id")
    counts = homes.groupBy(*area, "saved_co2_kg").agg(F.count(F.lit(1)).alias("n"))
    everyone = Window.partitionBy(*area)
    better = everyone.orderBy(F.desc("saved_co2_kg")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(everyone)
    places = counts.select(
        *area, "saved_co2_kg", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("place"), total.alias("n_homes"),
        rnd(F.sum(F.col("n") * F.col("saved_co2_kg")).over(everyone) / total, 3).alias("average_saved_co2_kg"))
    return homes.join(places, [*area, "saved_co2_kg"]).select(
        "home_id", *area, "earlier_co2_kg", "recent_co2_kg", "saved_co2_kg", "place", "n_homes", "average_saved_co2_kg")


def usage_spike_episodes(current: DataFrame, homes: DataFrame) -> DataFrame:
    """Unbroken runs of hours in which a home used at least a fifth more than its baseline, and the appliance behind each."""
    used = current.where(F.col("ts").isNotNull() & F.col("kwh").isNotNull())
    by_label = used.groupBy("home_id", truncate_ts("ts", "hour").alias("hour"), "appliance").agg(F.sum("kwh").alias("k"))
    hours = (by_label.groupBy("home_id", "hour").agg(rnd(F.sum("k"), 3).alias("u"))
             .join(home_baseline(homes).select("home_id", "baseline_kwh"), "home_id", "left")
             .withColumn("b", F.coalesce("baseline_kwh", F.lit(C.BASELINE_DEFAULT))))
    over = rnd((F.col("u") - F.col("b")) / F.greatest(F.lit(0.1), F.col("b")), 6) >= C.SPIKE_THRESHOLD
    number = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour"))
    # Within a run, the hour and its rank among the spike hours rise together.
    rank = F.row_number().over(Window.partitionBy("home_id").orderBy("hour"))
    spikes = hours.where(over).select("home_id", "hour", "u", "b", (number - rank).alias("run"))
    episodes = spikes.groupBy("home_id", "run").agg(
        F.min("hour").alias("start_ts"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("end_ts"),
        F.count(F.lit(1)).alias("hours"), rnd(F.sum("u"), 3).alias("kwh"), rnd(F.sum(F.col("u") - F.col("b")), 3).alias("excess_kwh"))
    labels = (by_label.where(F.col("appliance").isNotNull()).join(spikes.select("home_id", "hour", "run"), ["home_id", "hour"])
              .groupBy("home_id", "run", "appliance").agg(rnd(F.sum("k"), 3).alias("k"))
              .groupBy("home_id", "run").agg(F.min_by("appliance", F.struct(-F.col("k"), "appliance")).alias("top_appliance")))
    return episodes.join(labels, ["home_id", "run"], "left").drop("run")


def forecast_accuracy_by_home(steps: DataFrame, current: DataFrame) -> DataFrame:
    """Forecast steps of each home against the energy reported later for the same time.

    A step lasts until the next one of its file, the last as long as the one
    before it or an hour. Steps meet readings by home and day, so a home with a
    long history is spread over many tasks.
    """
    file = Window.partitionBy("forecast_id").orderBy("ts")
    times = steps.where(F.col("ts").isNotNull()).select("forecast_id", "home_id", "written_at", "ts").distinct()
    last_length = F.coalesce(F.col("ts") - F.lag("ts").over(file), F.expr("INTERVAL 1 HOUR"))
    spans = times.withColumn("until", F.coalesce(F.lead("ts").over(file), F.col("ts") + last_length))
    readings = current.where(F.col("kwh").isNotNull() & F.col("ts").isNotNull()).select(
        "home_id", F.to_date("ts").alias("day"), F.col("ts").alias("at"), "kwh", "received_at")
    known = readings.groupBy("home_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    begin, end = F.greatest(F.to_date("ts"), "first"), F.least(F.to_date("until"), "last")
    days = spans.join(known, "home_id").where(begin <= end).withColumn("day", F.explode(F.sequence(begin, end)))
    met = days.join(readings, ["home_id", "day"]).where(
        (F.col("at") >= F.col("ts")) & (F.col("at") < F.col("until")) & (F.col("received_at") > F.col("written_at")))
    outcomes = met.groupBy("forecast_id", "ts").agg(F.sum("kwh").alias("actual"))
    scored = F.col("predicted_kwh").isNotNull() & F.col("actual").isNotNull()
    return steps.where(F.col("home_id").isNotNull()).join(outcomes, ["forecast_id", "ts"], "left").groupBy("home_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(scored).alias("scored_steps"),
        F.sum(F.when(scored, F.col("predicted_kwh"))).alias("predicted_kwh"),
        F.sum(F.when(scored, F.col("actual"))).alias("actual_kwh"),
        F.avg(F.when(scored, F.abs(F.col("predicted_kwh") - F.col("actual")))).alias("mae"))


def nudge_effect(nudges: DataFrame, daily: DataFrame, n_days: int = 7) -> DataFrame:
    """How each nudged home's mean daily kWh changed, next to homes without a nudge at the time.

    ``nudges`` has reply_id, home_id and day; ``daily`` is `daily_usage`. The
    ``n_days`` days before and after a nudge are compared, without its own day.
    Every home's means around all days with a nudge come from one window over
    its days; peers are summed by day, so homes are never paired.
    """
    days = nudges.select("day").distinct()
    span = daily.groupBy("home_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = F.explode(F.sequence(F.date_sub("first", n_days), F.date_add("last", n_days)))
    asked = span.select("home_id", calendar.alias("day")).join(days, "day", "left_semi").withColumn("asked", F.lit(True))
    order = Window.partitionBy("home_id").orderBy("at")
    rows = daily.select("home_id", "day", "kwh").unionByName(asked, allowMissingColumns=True).withColumn("at", F.unix_date("day"))
    around = rows.select(
        "home_id", "day", "asked", F.avg("kwh").over(order.rangeBetween(-n_days, -1)).alias("before"),
        F.avg("kwh").over(order.rangeBetween(1, n_days)).alias("after")).where("asked").drop("asked")
    near = F.explode(F.sequence(F.date_sub("day", n_days), F.date_add("day", n_days)))
    nudged = nudges.select("home_id", near.alias("day")).distinct()
    change = F.col("after") - F.col("before")
    peers = (around.where(change.isNotNull()).join(nudged, ["home_id", "day"], "left_anti")
             .groupBy("day").agg(F.count(F.lit(1)).alias("n_peers"), F.avg(change).alias("peer_change")))
    found = nudges.join(around, ["home_id", "day"], "left").join(peers, "day", "left")
    return found.select(
        "reply_id", "home_id", "day", rnd("before", 6).alias("before_kwh"), rnd("after", 6).alias("after_kwh"),
        F.coalesce("n_peers", F.lit(0)).alias("n_peers"), rnd("peer_change", 6).alias("peer_change_kwh"),
        rnd(change - F.col("peer_change"), 6).alias("effect_kwh"))
