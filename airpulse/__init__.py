"""airpulse: air-quality analytics on Spark.

Hourly sensor readings and daily monitoring-site snapshots are cleaned, scored on the
Air Quality Index (AQI), joined to site and metro-area dimensions and rolled up to
site-hour and metro-day tables, all as DataFrame operators over Parquet.
"""

__version__ = "0.6.0"
