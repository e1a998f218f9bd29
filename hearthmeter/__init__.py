"""hearthmeter: household energy analytics as Spark DataFrame jobs.

Every job takes and returns DataFrames and works on all homes at once: usage,
cost and CO2 metrics, appliance statistics, seasonal and ridge-regression
forecasts, and spike and peak-tariff events with savings estimates.
"""

__version__ = "0.1.0"
