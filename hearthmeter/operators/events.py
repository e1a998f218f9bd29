"""Analysis of each home's next 12 hours: load estimate, events, savings and report.

Per home the horizon is at most 12 rows, so once the weather hours and stored
forecast steps are joined on (home_id, step), every later step is a
projection or an aggregate over a dozen rows per home.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmeter import config as C
from hearthmeter.functions.exprs import baseline_for_size, blank_to_null, is_tariff_peak, rnd, truncate_ts


def home_baseline(homes: DataFrame) -> DataFrame:
    """Hourly baseline kWh from the home's exact size class, 1.2 otherwise."""
    return homes.select("home_id", "home_size", baseline_for_size("home_size").alias("baseline_kwh"))


def weather_horizon(homes: DataFrame, responses: DataFrame, hours: DataFrame) -> DataFrame:
    """Twelve hours of each home's newest weather response, from three hours past the next hour.

    k is the first position strictly after the request minute (0 if none);
    the start is max(0, min(k + 3, len - 12)).
    """
    latest = (responses.join(homes.select("home_id"), "home_id", "left_semi")
              .groupBy("home_id").agg(F.max_by("response_id", F.struct("fetched_at", "response_id"))
                                      .alias("response_id")))
    req = homes.select("home_id", truncate_ts("requested_at", "minute").alias("t"))
    h = hours.drop("home_id").join(latest, "response_id").join(req, "home_id")
    bounds = h.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("len"),
        F.coalesce(F.min(F.when(F.col("ts") > F.col("t"), F.col("pos"))), F.lit(0)).alias("k"))
    start = F.greatest(F.lit(0), F.least(F.col("k") + C.HORIZON_LEAD_HOURS, F.col("len") - C.HORIZON_HOURS))
    b = bounds.select("home_id", start.alias("start"))
    kept = h.join(b, "home_id").where(
        (F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("start") + C.HORIZON_HOURS))
    return kept.select("home_id", (F.col("pos") - F.col("start") + 1).cast("int").alias("step"), "ts",
                       "time_text", "temp_c", "humidity")


def weather_load_estimate(horizon: DataFrame, baseline: DataFrame) -> DataFrame:
    """max(0.1, R(baseline + (temp - 22) / 10, 3)); NULL without a temperature."""
    j = horizon.join(baseline.select("home_id", "baseline_kwh"), "home_id")
    est = F.greatest(F.lit(C.MIN_ESTIMATE_KWH),
                     rnd(F.col("baseline_kwh") + (F.col("temp_c") - F.lit(C.COMFORT_TEMP_C)) * F.lit(C.KWH_PER_DEGREE), 3))
    return j.select("home_id", "step", "baseline_kwh", "temp_c",
                    F.when(F.col("temp_c").isNotNull(), est).alias("estimated_kwh"))


def horizon_series(horizon: DataFrame, baseline: DataFrame, steps: DataFrame,
                   latest_files: DataFrame) -> DataFrame:
    """Pair each horizon hour with the stored forecast step of the same position.

    `steps` are the readable forecast rows and `latest_files` each home's
    newest readable file; where the forecast has fewer steps, the weather
    estimate fills in.
    """
    est = weather_load_estimate(horizon, baseline)
    mine = steps.join(latest_files, ["home_id", "forecast_id"])
    m = latest_files.join(mine.groupBy("forecast_id").agg(F.max("step").alias("m")), "forecast_id", "left") \
        .select("home_id", F.coalesce("m", F.lit(0)).alias("m"))
    j = (horizon.join(est.select("home_id", "step", "baseline_kwh", "estimated_kwh"), ["home_id", "step"])
         .join(mine.select("home_id", "step", F.col("predicted_kwh").alias("fc")), ["home_id", "step"], "left")
         .join(m, "home_id", "left"))
    from_fc = F.col("step") <= F.coalesce("m", F.lit(0))
    pred = F.when(from_fc, F.coalesce("fc", "baseline_kwh")).otherwise(F.col("estimated_kwh"))
    return j.select("home_id", "step", "ts", "time_text", rnd(pred, 3).alias("predicted_kwh"),
                    rnd("baseline_kwh", 3).alias("baseline_kwh"),
                    F.when(from_fc, "forecast").otherwise("weather").alias("source"))


def detect_events(series: DataFrame) -> DataFrame:
    """SPIKE (>= 20% above baseline), else PEAK (local tariff peak), else NORMAL."""
    dev = (F.col("predicted_kwh") - F.col("baseline_kwh")) / F.greatest(F.lit(0.1), F.col("baseline_kwh"))
    peak = is_tariff_peak("ts")
    spike = dev >= C.SPIKE_THRESHOLD
    is_peak = F.coalesce(peak, F.lit(False))
    kind = F.when(spike, "SPIKE").when(is_peak, "PEAK").otherwise("NORMAL")
    suggestion = F.when(spike, "RAISE_THERM").when(is_peak, "SHIFT_APPLIANCE").otherwise("NONE")
    pct = (dev * F.lit(100.0)).cast("bigint")
    reason = (F.when(spike, F.concat(F.lit("Predicted usage "), pct.cast("string"), F.lit("% above baseline")))
              .when(is_peak, "Peak tariff window").otherwise("Within expected range"))
    return series.select("home_id", "step", F.col("time_text").alias("at"), peak.alias("is_peak"),
                         dev.alias("dev"), kind.alias("type"), suggestion.alias("suggestion"),
                         reason.alias("reason"), "predicted_kwh")


def event_savings(events: DataFrame) -> DataFrame:
    """kWh, grams of CO2 and dollars saved by following each event's suggestion."""
    p = F.col("predicted_kwh")
    spike_kwh = rnd(p * F.lit(C.HVAC_SHARE) * F.lit(C.SAVING_PER_DEGREE_F) * F.lit(float(C.THERMOSTAT_DELTA_F)), 3)
    t = F.col("type")
    kwh = F.when(t == "SPIKE", spike_kwh).when(t == "PEAK", F.lit(C.SHIFTED_CYCLE_KWH)).otherwise(F.lit(0.0))
    cents = F.when(t == "PEAK", F.lit(C.PEAK_CENTS)).when(
        F.coalesce("is_peak", F.lit(False)), F.lit(C.PEAK_CENTS)).otherwise(F.lit(C.OFFPEAK_CENTS))
    normal = t == "NORMAL"
    co2 = F.when(normal, F.lit(0)).otherwise(rnd(kwh * F.lit(C.GRID_KG_PER_KWH) * F.lit(1000.0), 0).cast("bigint"))
    cost = F.when(normal, F.lit(0.0)).otherwise(rnd(kwh * cents / F.lit(100.0), 2))
    return events.select("home_id", "step", "type", kwh.alias("kwh"), co2.cast("bigint").alias("co2_g"),
                         cost.alias("cost_usd"))


def savings_summary(series: DataFrame, savings: DataFrame) -> DataFrame:
    """Horizon kWh and the kWh the non-NORMAL events could save, per home."""
    pred = series.groupBy("home_id").agg(rnd(F.coalesce(F.sum("predicted_kwh"), F.lit(0.0)), 2).alias("today_kwh"))
    active = F.col("type") != "NORMAL"
    ev = savings.groupBy("home_id").agg(
        rnd(F.coalesce(F.sum(F.when(active, F.col("kwh"))), F.lit(0.0)), 2).alias("potential_savings_kwh"),
        F.count_if(active).alias("n_events"))
    return pred.join(ev, "home_id", "left").select(
        "home_id", "today_kwh", F.coalesce("potential_savings_kwh", F.lit(0.0)).alias("potential_savings_kwh"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


def top_event(events: DataFrame, savings: DataFrame) -> DataFrame:
    """Each home's event saving the most kWh; non-NORMAL wins ties, then the lowest step."""
    j = events.drop("predicted_kwh").join(savings.drop("type"), ["home_id", "step"])
    cols = ["step", "at", "type", "suggestion", "reason", "is_peak", "kwh", "co2_g", "cost_usd"]
    order = F.struct(F.col("kwh"), (F.col("type") != "NORMAL").alias("active"), (-F.col("step")).alias("neg_step"))
    return (j.groupBy("home_id").agg(F.max_by(F.struct(*cols), order).alias("t"))
            .select("home_id", *[F.col(f"t.{c}").alias(c) for c in cols]))


def analysis_report(series: DataFrame, events: DataFrame, savings: DataFrame,
                    summary: DataFrame, top: DataFrame) -> DataFrame:
    """One nested record per home: 12-hour series, events with savings, summary and top step."""
    s = series.groupBy("home_id").agg(F.sort_array(F.collect_list(F.struct(
        "step", F.col("time_text").alias("ts"), "predicted_kwh", "baseline_kwh"))).alias("s"))
    ev = events.join(savings.drop("type"), ["home_id", "step"])
    e = ev.groupBy("home_id").agg(F.sort_array(F.collect_list(F.struct(
        "step", "type", "at", "suggestion",
        F.struct("kwh", "co2_g", "cost_usd").alias("savings"), "reason"))).alias("e"))
    series_col = F.transform("s", lambda x: F.struct(x["ts"].alias("ts"), x["predicted_kwh"].alias("predicted_kwh"),
                                                      x["baseline_kwh"].alias("baseline_kwh")))
    events_col = F.transform("e", lambda x: F.struct(
        x["type"].alias("type"), x["at"].alias("at"), x["suggestion"].alias("suggestion"),
        x["savings"].alias("savings"), x["reason"].alias("reason")))
    return (s.join(e, "home_id").join(summary, "home_id").join(top.select("home_id", F.col("step").alias("top")), "home_id")
            .select("home_id", F.lit(C.HORIZON_HOURS * 60).alias("horizon_minutes"),
                    series_col.alias("series"), events_col.alias("events"),
                    F.struct(F.col("today_kwh").alias("todayKwh"),
                             F.col("potential_savings_kwh").alias("potentialSavingsKwh")).alias("summary"),
                    F.col("top").cast("int").alias("top")))


def fleet_savings_by_region(homes: DataFrame, summary: DataFrame, top: DataFrame) -> DataFrame:
    """Per region: homes analysed, horizon kWh, potential savings and top-event counts."""
    region = F.coalesce(blank_to_null("region"), F.lit("Unknown"))
    j = (summary.join(homes.select("home_id", region.alias("region")), "home_id")
         .join(top.select("home_id", F.col("type").alias("top_type")), "home_id", "left"))
    return j.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_homes"), F.sum("today_kwh").alias("horizon_kwh"),
        F.sum("potential_savings_kwh").alias("potential_savings_kwh"),
        F.count_if(F.col("top_type") == "SPIKE").alias("n_spike_top"),
        F.count_if(F.col("top_type") == "PEAK").alias("n_peak_top"))


def nudge_payloads(homes: DataFrame, top: DataFrame, summary: DataFrame) -> DataFrame:
    """JSON payload a coaching nudge is written from: persona, top event, summary, tariff, city."""
    h = homes.select("home_id", F.coalesce("persona", F.lit("eco")).alias("persona"),
                     blank_to_null("city").alias("city"))
    j = top.join(summary, "home_id", "left").join(h, "home_id", "left")
    payload = F.struct(
        F.col("persona"),
        F.struct("type", "suggestion", F.struct("kwh", "co2_g", "cost_usd").alias("savings"),
                 "reason", "at").alias("top_event"),
        F.struct(F.col("today_kwh").alias("todayKwh"),
                 F.col("potential_savings_kwh").alias("potentialSavingsKwh")).alias("summary"),
        F.struct(F.col("is_peak")).alias("tariff"),
        F.struct(F.col("city")).alias("location"))
    return j.select("home_id", "persona", "city", "is_peak",
                    F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))
