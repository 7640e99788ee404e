"""Gaps and runs in time: outage intervals, bad-air episodes and bad-day streaks.

All three are gaps-and-islands problems solved with one ordered window per series.
Every series is bounded by the length of the history (one row per hour or per day),
whatever the volume of raw data behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.time import HOUR_MICROS, epoch_micros, from_epoch_micros


def _gaps(steps: DataFrame, keys: list[str]) -> DataFrame:
    """The missing hours between ``_prev`` and ``_t``, two reported hours in microseconds."""
    return steps.select(
        *keys,
        from_epoch_micros(F.col("_prev") + F.lit(HOUR_MICROS)).alias("gap_start"),
        from_epoch_micros(F.col("_t") - F.lit(HOUR_MICROS)).alias("gap_end"),
        ((F.col("_t") - F.col("_prev")) / F.lit(HOUR_MICROS) - 1).cast("long").alias("missing_hours"))


def reporting_gaps(hours: DataFrame, keys: list[str], ts: str = "observed_at") -> DataFrame:
    """Maximal runs of missing whole hours between a series' first and last hour.

    ``hours`` holds one row per (keys, hour). Each row is compared with the previous one
    of its series; a step of more than one hour leaves the hours in between missing.
    """
    t = epoch_micros(F.col(ts))
    w = Window.partitionBy(*keys).orderBy("_t")
    steps = (hours.select(*keys, t.alias("_t"))
             .withColumn("_prev", F.lag("_t").over(w))
             .where(F.col("_t") - F.col("_prev") > HOUR_MICROS))
    return _gaps(steps, keys)


def site_outage_intervals(clean: DataFrame) -> DataFrame:
    """Gaps in each site's hourly reporting of each parameter."""
    hours = (clean.where(F.col("site_id").isNotNull())
             .select("site_id", "parameter_name", "observed_at").distinct())
    return reporting_gaps(hours, ["site_id", "parameter_name"])


def reported_runs(runs: DataFrame) -> DataFrame:
    """Join stretches of reported hours (``site_id``, ``parameter_name``, ``first_at``, ``last_at``) that overlap or
    follow each other within an hour. A single hour is a stretch of its own."""
    series = Window.partitionBy("site_id", "parameter_name").orderBy("_first", "_last")
    timed = runs.select("site_id", "parameter_name", epoch_micros(F.col("first_at")).alias("_first"), epoch_micros(F.col("last_at")).alias("_last"))
    reached = F.max("_last").over(series.rowsBetween(Window.unboundedPreceding, -1))
    opens = timed.withColumn("_opens", F.coalesce(F.col("_first") - reached > HOUR_MICROS, F.lit(True)).cast("int"))
    return opens.withColumn("_run", F.sum("_opens").over(series.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "site_id", "parameter_name", "_run").agg(from_epoch_micros(F.min("_first")).alias("first_at"),
                                                 from_epoch_micros(F.max("_last")).alias("last_at")).drop("_run")


def outages_between(runs: DataFrame) -> DataFrame:
    """The gaps between the runs of each series, as ``site_outage_intervals`` finds them in the readings."""
    before = F.lag(epoch_micros(F.col("last_at"))).over(Window.partitionBy("site_id", "parameter_name").orderBy("first_at"))
    steps = runs.select("site_id", "parameter_name", epoch_micros(F.col("first_at")).alias("_t"), before.alias("_prev"))
    return _gaps(steps.where(F.col("_prev").isNotNull()), ["site_id", "parameter_name"])


def metro_bad_air_episodes(metro_hours: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Maximal runs of consecutive hours whose metro mean AQI is above ``threshold``."""
    bad = metro_hours.where(F.col("mean_observed_aqi") > F.lit(float(threshold))).withColumn(
        "_t", epoch_micros(F.col("observed_at")))
    w = Window.partitionBy("msa_code").orderBy("_t")
    islands = bad.withColumn("_island", F.col("_t") - F.row_number().over(w) * F.lit(HOUR_MICROS))
    return (islands.groupBy("msa_code", "_island")
            .agg(F.min("observed_at").alias("start_at"), F.max("observed_at").alias("end_at"),
                 F.count(F.lit(1)).alias("hours"),
                 F.max("mean_observed_aqi").alias("peak_mean_aqi"),
                 F.max("max_observed_aqi").alias("peak_max_aqi"))
            .drop("_island"))


def metro_exceedance_streaks(days: DataFrame) -> DataFrame:
    """Longest run of consecutive bad-air days per metro (0 and NULL when none)."""
    bad = days.where(F.col("hours_mean_above_aqi_threshold") > 0).select("msa_code", "observed_date")
    w = Window.partitionBy("msa_code").orderBy("observed_date")
    runs = (bad.withColumn("_island", F.unix_date("observed_date") - F.row_number().over(w))
            .groupBy("msa_code", "_island")
            .agg(F.count(F.lit(1)).alias("len"), F.min("observed_date").alias("start")))
    best = runs.groupBy("msa_code").agg(
        F.min(F.struct((-F.col("len")).alias("neg"), F.col("start"))).alias("_b"),
        F.sum("len").cast("long").alias("bad_days"))
    allm = days.select("msa_code").distinct()
    out = allm.join(best, "msa_code", "left")
    return out.select("msa_code",
                      F.coalesce("bad_days", F.lit(0).cast("long")).alias("bad_days"),
                      F.coalesce(-F.col("_b.neg"), F.lit(0).cast("long")).alias("longest_streak_days"),
                      F.col("_b.start").alias("streak_start"))
