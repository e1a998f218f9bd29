"""DuckDB statements that state what some jobs return, used to test them.

They run over the tables registered as views under their own names. R(x, d)
is written out as half-even rounding after snapping to 9 places, the same
rule the Spark jobs apply.
"""

from __future__ import annotations


def _r(x: str, d: int) -> str:
    return f"(round_even(round_even(({x}) * 1e9, 0) / 1e{9 - d}, 0) / 1e{d} + 0.0)"


def _trim(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '')"


# Current readings: the latest delivered version of each reading, with a home,
# and with appliance, city and region trimmed (blank as NULL).
CURRENT_READINGS = f"""
cur AS (
  SELECT reading_id, home_id, ts, {_trim('appliance')} AS appliance, kwh, tariff, tou_period, voltage_v,
         current_a, outdoor_c, indoor_c, smartness, occupied, {_trim('city')} AS city,
         {_trim('region')} AS region, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn
        FROM meter_readings)
  WHERE rn = 1 AND home_id IS NOT NULL)"""

DAILY_USAGE_SQL = f"""WITH {CURRENT_READINGS}
SELECT home_id, CAST(ts AS DATE) AS day, coalesce(sum(kwh), 0.0) AS kwh
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2"""

DAILY_TOTALS_SQL = f"""WITH {CURRENT_READINGS}
SELECT home_id, CAST(ts AS DATE) AS day,
  {_r('coalesce(sum(kwh), 0.0)', 3)} AS kwh,
  {_r('coalesce(sum(kwh * tariff), 0.0)', 2)} AS cost_usd,
  {_r('coalesce(sum(kwh * 0.45e0), 0.0)', 3)} AS co2_kg,
  count(*) AS n_readings
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2"""

DAILY_TEMPERATURE_SQL = f"""WITH {CURRENT_READINGS}
SELECT home_id, CAST(ts AS DATE) AS day, avg(outdoor_c) AS temp_c, count(outdoor_c) AS n_values
FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2"""

HOME_BASELINE_SQL = """
SELECT home_id, home_size,
  CASE home_size WHEN 'small' THEN 0.7e0 WHEN 'medium' THEN 1.2e0 WHEN 'large' THEN 1.8e0 ELSE 1.2e0 END
    AS baseline_kwh
FROM home_profiles"""

_LATEST = f"""WITH {CURRENT_READINGS},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY ts DESC, reading_id ASC) AS rn
                 FROM cur WHERE ts IS NOT NULL) WHERE rn = 1)"""

CURRENT_POWER_SQL = f"""{_LATEST}
SELECT h.home_id,
  coalesce({_r('l.voltage_v * l.current_a / 1000e0', 1)}, {_r('l.kwh', 1)}, 0.0) AS current_power_kw
FROM home_profiles h LEFT JOIN latest l ON h.home_id = l.home_id"""

LATEST_WEATHER_SQL = f"""{_LATEST}
SELECT home_id,
  CAST({_r('outdoor_c * 9e0 / 5e0 + 32e0', 0)} AS BIGINT) AS temperature_f,
  {_r('outdoor_c', 1)} AS temperature_c, {_r('indoor_c', 1)} AS indoor_temperature_c,
  CAST(NULL AS DOUBLE) AS humidity, CAST(NULL AS DOUBLE) AS wind_speed
FROM latest"""

HOME_CATALOG_SQL = f"""WITH {CURRENT_READINGS},
firsts AS (SELECT * FROM (SELECT home_id, city, row_number() OVER (PARTITION BY home_id ORDER BY reading_id) AS rn
                          FROM cur) WHERE rn = 1),
counts AS (SELECT home_id, count(*) AS data_points FROM cur GROUP BY 1)
SELECT c.home_id, 'Home ' || c.home_id || ' - ' || coalesce(f.city, 'Unknown') AS name,
  coalesce(f.city, 'Unknown') AS location, c.data_points
FROM counts c JOIN firsts f ON c.home_id = f.home_id"""

_AS_OF = "TIMESTAMP '2024-12-31 20:00:00'"

REPORTING_DAY_SQL = f"""WITH {CURRENT_READINGS},
days AS (SELECT home_id, CAST(ts AS DATE) AS day, count(*) AS n FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2),
pick AS (SELECT home_id,
           coalesce(max(day) FILTER (WHERE day = CAST({_AS_OF} AS DATE)), max(day)) AS reporting_date
         FROM days GROUP BY 1)
SELECT p.home_id, p.reporting_date, p.reporting_date <> CAST({_AS_OF} AS DATE) AS is_fallback, d.n AS n_rows
FROM pick p JOIN days d ON p.home_id = d.home_id AND p.reporting_date = d.day"""

TODAY_STATS_SQL = f"""WITH {CURRENT_READINGS},
days AS (SELECT home_id, CAST(ts AS DATE) AS day, sum(kwh) AS k, sum(kwh * tariff) AS c
         FROM cur WHERE ts IS NOT NULL GROUP BY 1, 2),
pick AS (SELECT home_id,
           coalesce(max(day) FILTER (WHERE day = CAST({_AS_OF} AS DATE)), max(day)) AS reporting_date
         FROM days GROUP BY 1),
today AS (SELECT p.home_id, p.reporting_date, d.k, d.c FROM pick p
          JOIN days d ON p.home_id = d.home_id AND p.reporting_date = d.day)
SELECT h.home_id, t.reporting_date,
  {_r('coalesce(t.k, 0.0)', 1)} AS today_usage_kwh,
  {_r('coalesce(t.c, 0.0)', 2)} AS today_cost_usd,
  {_r(_r('coalesce(t.k, 0.0)', 1) + ' * 0.45e0', 1)} AS today_co2_kg
FROM home_profiles h LEFT JOIN today t ON h.home_id = t.home_id"""

EVENING_METRICS_SQL = f"""WITH {CURRENT_READINGS},
ev AS (SELECT home_id, sum(kwh) AS k FROM cur
       WHERE ts >= TIMESTAMP '2024-12-31 17:00:00' AND ts < TIMESTAMP '2024-12-31 22:00:00' GROUP BY 1)
SELECT h.home_id, coalesce(ev.k, 0.0) AS evening_kwh, coalesce(ev.k, 0.0) * 0.12e0 AS evening_cost_usd,
  coalesce(ev.k, 0.0) * 0.45e0 AS evening_co2_kg
FROM home_profiles h LEFT JOIN ev ON h.home_id = ev.home_id"""

DEVICE_PERIOD_USAGE_SQL = f"""WITH {CURRENT_READINGS},
d AS (SELECT home_id, appliance, CAST(ts AS DATE) AS day, ts, kwh FROM cur
      WHERE appliance IS NOT NULL AND ts IS NOT NULL),
last AS (SELECT home_id, appliance, max(day) AS latest_date FROM d GROUP BY 1, 2)
SELECT l.home_id, l.appliance, l.latest_date,
  {_r('coalesce(sum(kwh) FILTER (WHERE d.day = l.latest_date), 0.0)', 3)} AS daily_kwh,
  {_r("coalesce(sum(kwh) FILTER (WHERE date_trunc('month', d.day) = date_trunc('month', l.latest_date)), 0.0)", 3)}
    AS monthly_kwh
FROM last l JOIN d ON l.home_id = d.home_id AND l.appliance = d.appliance
GROUP BY 1, 2, 3"""

_SERIES = """
series AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY home_id ORDER BY ts, row_id) - 1 AS INTEGER) AS seq,
         count(*) OVER (PARTITION BY home_id) AS n_rows
  FROM usage_history WHERE ts IS NOT NULL AND kwh IS NOT NULL)"""

INGEST_TRAINING_SERIES_SQL = f"""WITH {_SERIES}
SELECT row_id, home_id, ts, kwh, temp_out_c, humidity, baseline_kwh_per_hour, tariff_usd_per_kwh,
  home_size_sqft, occupants, season, hvac_type, comfort_level, seq, n_rows FROM series"""

CALENDAR_FEATURES_SQL = f"""WITH {_SERIES}
SELECT row_id, home_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
  CASE WHEN hour(ts) BETWEEN 15 AND 19 THEN 1 ELSE 0 END AS is_peak
FROM series"""

ROLLING_MEANS_SQL = f"""WITH {_SERIES}
SELECT row_id, home_id,
  avg(kwh) OVER (PARTITION BY home_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
  avg(kwh) OVER (PARTITION BY home_id ORDER BY seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma12
FROM series"""

LAGS_AND_TARGET_SQL = f"""WITH {_SERIES}
SELECT row_id, home_id,
  lag(kwh, 1) OVER (PARTITION BY home_id ORDER BY seq) AS lag1,
  lag(kwh, 2) OVER (PARTITION BY home_id ORDER BY seq) AS lag2,
  lead(kwh, 1) OVER (PARTITION BY home_id ORDER BY seq) AS kwh_next
FROM series"""

REFERENCE_SQL = {
    "daily_usage": DAILY_USAGE_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "daily_temperature": DAILY_TEMPERATURE_SQL,
    "home_baseline": HOME_BASELINE_SQL,
    "current_power": CURRENT_POWER_SQL,
    "latest_weather": LATEST_WEATHER_SQL,
    "home_catalog": HOME_CATALOG_SQL,
    "reporting_day": REPORTING_DAY_SQL,
    "today_stats": TODAY_STATS_SQL,
    "evening_metrics": EVENING_METRICS_SQL,
    "ingest_training_series": INGEST_TRAINING_SERIES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "rolling_means": ROLLING_MEANS_SQL,
    "lags_and_target": LAGS_AND_TARGET_SQL,
}

USAGE_HISTORY_TRENDS_SQL = f"""WITH {CURRENT_READINGS},
placed AS (
  SELECT c.home_id, CAST(c.ts AS DATE) AS day, c.kwh, c.kwh * c.tariff AS cost,
    coalesce({_trim('h.region')}, 'Unknown') AS r, coalesce({_trim('h.city')}, 'Unknown') AS t
  FROM cur c LEFT JOIN home_profiles h USING (home_id) WHERE c.ts IS NOT NULL),
leveled AS (
  SELECT *, 'fleet' AS level, 'All' AS region, 'All' AS city FROM placed
  UNION ALL SELECT *, 'region', r, 'All' FROM placed
  UNION ALL SELECT *, 'city', r, t FROM placed),
periods AS (
  SELECT *, p AS period, CAST(date_trunc(p, day) AS DATE) AS start_date
  FROM leveled, (VALUES ('day'), ('week'), ('month')) AS v(p)),
totals AS (
  SELECT level, region, city, period, start_date, count(DISTINCT home_id) AS n_homes,
    coalesce(sum(kwh), 0.0) AS kwh, coalesce(sum(cost), 0.0) AS cost_usd
  FROM periods GROUP BY ALL)
SELECT a.*, a.kwh * 0.45 AS co2_kg, a.kwh / a.n_homes AS kwh_per_home, b.kwh / b.n_homes AS previous_kwh_per_home
FROM totals a LEFT JOIN totals b ON a.level = b.level AND a.region = b.region AND a.city = b.city AND a.period = b.period
  AND b.start_date = CAST(a.start_date - CASE a.period WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END AS DATE)"""
