"""Site-hour facts, metro hours and metro days."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.functions.keys import surrogate_key, timestamp_key_text

DEFAULT_THRESHOLD = 90.0


def site_hours(clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Nested site-hour facts: every reading of the hour, the hour's AQI (its worst
    pollutant) and the site's current record. Hours of sites without a record drop out.

    Readings are aggregated before the join, so the join sees one row per site-hour. A column of
    ``clean`` that holds the month is kept, so that readings dealt out by month stay where they are.
    The site leads the grouping: its hours then lie together, and its repeated record compresses well when they move.
    """
    month = [c for c in clean.columns if c == "observed_month"]
    obs = F.struct(*[F.col(c) for c in schemas.OBSERVATION_FIELDS])
    hours = (clean.groupBy(*month, "site_id", "observed_date", "observed_at")
             .agg(F.sort_array(F.collect_list(obs)).alias("observations"),
                  F.max("observed_aqi").alias("observed_aqi")))
    site_data = F.struct(*[F.col(c) for c in schemas.SITE_DATA_FIELDS]).alias("site_data")
    joined = hours.join(site_dim, "site_id", "inner")
    return joined.select(
        surrogate_key(F.col("site_id"), timestamp_key_text(F.col("observed_at"))).alias("id"),
        "observed_at", "observed_date", "site_id", site_data, "observations", "observed_aqi", *month)


def metro_site_hours(facts: DataFrame) -> DataFrame:
    """Site-hour facts that count for a metro: the metro name must be known, and the
    metro code is lifted out of the site record."""
    return (facts.where(F.col("site_data.msa_name").isNotNull())
            .withColumn("msa_code", F.col("site_data.msa_code")))


def metro_hours(facts: DataFrame) -> DataFrame:
    """Mean and max AQI across a metro's sites per hour, and the number of site rows."""
    return (metro_site_hours(facts)
            .groupBy("msa_code", "observed_at", "observed_date")
            .agg(F.avg("observed_aqi").alias("mean_observed_aqi"),
                 F.max("observed_aqi").alias("max_observed_aqi"),
                 F.count(F.lit(1)).alias("number_of_sites"))
            .select("msa_code", "observed_at", "observed_date", "mean_observed_aqi",
                    "max_observed_aqi", "number_of_sites"))


def daily_from_hours(hours: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Day figures from metro hours: mean of hourly means, max of hourly maxima, peak
    hourly site count, and the hours strictly above ``threshold``."""
    t = F.lit(float(threshold))
    return (hours.groupBy("msa_code", "observed_date")
            .agg(F.avg("mean_observed_aqi").alias("mean_observed_aqi"),
                 F.max("max_observed_aqi").alias("max_observed_aqi"),
                 F.max("number_of_sites").alias("number_of_sites"),
                 F.count_if(F.col("mean_observed_aqi") > t).alias("hours_mean_above_aqi_threshold"),
                 F.count_if(F.col("max_observed_aqi") > t).alias("hours_max_above_aqi_threshold")))


def metro_bad_air_hours(facts: DataFrame, metro_dim: DataFrame | None,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flat answer to the flagship question: per metro and day, hours above threshold.

    Only metro codes present in the metro dimension appear (a semi join, so the
    dimension is only probed, never widened). When the facts and the metro dimension
    come from the same site dimension, pass ``metro_dim=None``: every non-NULL code of the
    facts then has a metro record, so a NULL filter does the same without computing the
    site dimension a second time."""
    daily = daily_from_hours(metro_hours(facts), threshold)
    if metro_dim is None:
        kept = daily.where(F.col("msa_code").isNotNull())
    else:
        kept = daily.join(metro_dim.select("msa_code"), "msa_code", "left_semi")
    return kept.select(
        "msa_code", "observed_date", "mean_observed_aqi", "max_observed_aqi",
        "number_of_sites", "hours_mean_above_aqi_threshold", "hours_max_above_aqi_threshold")


def _mean(values: Column) -> Column:
    """The mean of an array's values, NULLs left out."""
    known = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, x: total + x) / F.size(known))


def metro_days(facts: DataFrame, metro_dim: DataFrame, threshold: float = DEFAULT_THRESHOLD,
               deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The metro-day mart: day figures, the hourly profile in time order, every site
    entry and reading of the day, and the metro's name, centroid and elevation.

    The site-hours move once, to their metro's day, or as ``deal`` says, which may add their month. A site's
    record is held once a day with the number of its hours, and repeated only in the finished row."""
    t = F.lit(float(threshold))
    known = metro_site_hours(facts).where(F.col("msa_code").isNotNull()).select(
        "msa_code", "observed_date", "observed_at", "observed_aqi", "site_data", "observations")
    dealt = deal(known) if deal else known.repartition("msa_code", "observed_date")
    added = [c for c in dealt.columns if c not in known.columns]
    site_days = dealt.groupBy(*added, "msa_code", "observed_date", "site_data").agg(
        F.collect_list(F.struct("observed_at", "observed_aqi")).alias("aqis"), F.flatten(F.collect_list("observations")).alias("readings"))
    days = (site_days.groupBy(*added, "msa_code", "observed_date")
            .agg(F.flatten(F.collect_list("aqis")).alias("site_aqis"),
                 F.sort_array(F.collect_list(F.struct("site_data", F.size("aqis").alias("n")))).alias("visits"),
                 F.sort_array(F.flatten(F.collect_list("readings"))).alias("observations"))
            .withColumn("sites", F.flatten(F.transform("visits", lambda v: F.array_repeat(v["site_data"], v["n"])))))

    # The day's few hours are told apart within its row, so that the nested readings move only once.
    def of_hour(hour: Column) -> Column:
        return F.filter("site_aqis", lambda x: x["observed_at"] == hour)

    def entry(rows: Column) -> Column:
        aqis = F.transform(rows, lambda x: x["observed_aqi"])
        return F.struct(F.hour(rows[0]["observed_at"]).cast("long").alias("hour_of_day"), _mean(aqis).alias("mean_observed_aqi"),
                        F.array_max(aqis).alias("max_observed_aqi"), F.size(rows).cast("long").alias("number_of_sites"))
    hours = F.array_distinct(F.transform("site_aqis", lambda x: x["observed_at"]))
    hourly = days.withColumn("hours", F.sort_array(F.transform(F.transform(hours, of_hour), entry)))
    above = lambda c: F.size(F.filter("hours", lambda h: F.coalesce(h[c] > t, F.lit(False)))).cast("long")
    daily = hourly.select(
        *added, "msa_code", "observed_date", "sites", "observations", _mean(F.col("hours.mean_observed_aqi")).alias("mean_observed_aqi"),
        F.array_max("hours.max_observed_aqi").alias("max_observed_aqi"), F.array_max("hours.number_of_sites").alias("number_of_sites"),
        F.transform("hours", lambda h: h.dropFields("number_of_sites")).alias("hourly_observed_aqis"),
        above("mean_observed_aqi").alias("hours_mean_above_aqi_threshold"), above("max_observed_aqi").alias("hours_max_above_aqi_threshold"))
    joined = daily.join(metro_dim, "msa_code", "inner")
    return joined.select(
        surrogate_key(F.col("msa_name"), F.col("observed_date").cast("string")).alias("id"),
        *[c for c in schemas.METRO_DAYS_COLUMNS if c != "id"], *added)
