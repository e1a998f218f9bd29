"""Constants shared by the jobs.

The numeric values define the published results (tariffs, emission factor,
baselines, thresholds), so they are kept in one place and passed as literals
into Spark expressions, where Catalyst folds them.
"""

import datetime as _dt

# Default reporting clock used when a job is not given an explicit as_of.
DEFAULT_AS_OF = _dt.datetime(2024, 12, 31, 20, 0, 0)

# Grid emission factor, kg CO2 per kWh.
GRID_KG_PER_KWH = 0.45

# Hourly baseline kWh by home size class; anything else gets the default.
BASELINE_BY_SIZE = {"small": 0.7, "medium": 1.2, "large": 1.8}
BASELINE_DEFAULT = 1.2

# Weather response of household load: +1 kWh per 10 degrees C above 22 C, floored.
COMFORT_TEMP_C = 22.0
KWH_PER_DEGREE = 0.1
MIN_ESTIMATE_KWH = 0.1

# Thermostat advice: HVAC share of load, saving per degree F, degrees raised.
HVAC_SHARE = 0.7
SAVING_PER_DEGREE_F = 0.03
THERMOSTAT_DELTA_F = 2
# Energy of one shifted appliance cycle, kWh.
SHIFTED_CYCLE_KWH = 1.0

# Relative deviation above baseline that counts as a usage spike.
SPIKE_THRESHOLD = 0.20

# Time-of-use tariff: local peak window [15:00, 19:00) in this zone, in cents.
TARIFF_ZONE = "America/Chicago"
PEAK_START_HOUR = 15
PEAK_END_HOUR = 19
PEAK_CENTS = 32.0
OFFPEAK_CENTS = 12.0

# Flat tariff used when a home's readings carry none, $/kWh.
FALLBACK_TARIFF = 0.12

# Look-backs in days.
SEASONAL_DAYS = 56
TREND_DAYS = 28
PEAK_HOUR_DAYS = 30

# A reading above this many kWh counts as the appliance running.
ACTIVE_KWH = 0.01
# A device seen within this many hours is online.
ONLINE_HOURS = 24
# Manually added devices seen within this many hours are 'unknown', older 'offline'.
UNKNOWN_HOURS = 72

# Ridge regression settings.
RIDGE_ALPHA = 0.5
TRAIN_FRACTION = 0.8
SPLIT_GAP_ROWS = 12
FORECAST_HORIZON_SECONDS = 48 * 3600
DEFAULT_STEP_SECONDS = 3600.0
DEFAULT_STEPS = 48
HISTORY_ROWS = 12

# Evening window for the evening metrics, [17:00, 22:00).
EVENING_START_HOUR = 17
EVENING_END_HOUR = 22

# Weather horizon: hours kept and hours skipped after the next hour.
HORIZON_HOURS = 12
HORIZON_LEAD_HOURS = 3

# Coaching chat history length.
CHAT_HISTORY = 10

# Smartness values a device may report; anything else is shown as Unknown.
SMARTNESS_VALUES = ("Smart", "Not Smart", "Unknown")

# Numeric and categorical model features, in model order.
NUMERIC_FEATURES = (
    "kwh", "ma3", "ma12", "lag1", "lag2", "temp_out_c", "humidity", "hour",
    "dayofweek", "is_peak", "baseline_kwh_per_hour", "tariff_usd_per_kwh",
    "home_size_sqft", "occupants",
)
CATEGORICAL_FEATURES = ("season", "hvac_type", "comfort_level")
INTERCEPT = "(intercept)"
