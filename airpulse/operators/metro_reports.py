"""Metro-area reports over site-hour facts, metro hours and metro days.

Reports that look inside the readings of a metro use :func:`metro_readings`, which
joins each clean reading to its site's metro directly; this is the same set of entries
as exploding the facts' nested readings, without building and unpacking the arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.geo import centroid_from_sums, centroid_sums, point_geohash
from airpulse.functions.time import month_start
from airpulse.operators.rollups import metro_site_hours


def metro_sites(site_dim: DataFrame) -> DataFrame:
    """Site records that count for a metro (metro name known): site_id, msa_code, geo."""
    return site_dim.where(F.col("msa_name").isNotNull()).select("site_id", "msa_code", "geo")


def metro_readings(clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Each clean reading once per metro record of its site (a site mapped twice counts
    twice, as its facts do)."""
    return clean.join(metro_sites(site_dim).drop("geo"), "site_id", "inner")


def metro_days_flat(hours_daily: DataFrame, metro_dim: DataFrame) -> DataFrame:
    """Day figures joined to the metro's name and centroid."""
    return hours_daily.join(metro_dim, "msa_code", "inner")


def msa_monthly_aqi_trend(days: DataFrame) -> DataFrame:
    return (days.withColumn("month", month_start(F.col("observed_date")))
            .groupBy("msa_code", "month")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("mean_observed_aqi").alias("mean_daily_aqi"),
                 F.max("max_observed_aqi").alias("max_aqi"),
                 F.count_if(F.col("hours_mean_above_aqi_threshold") > 0).alias("bad_air_days"),
                 F.sum("hours_mean_above_aqi_threshold").cast("long").alias("bad_air_hours")))


def msa_pollutant_daily_max(readings: DataFrame) -> DataFrame:
    return (readings.where(F.col("observed_aqi").isNotNull())
            .groupBy("msa_code", "observed_date", "parameter_name")
            .agg(F.max("observed_aqi").alias("max_aqi"),
                 F.count(F.lit(1)).alias("scored_readings")))


def msa_diurnal_profile(hours: DataFrame) -> DataFrame:
    return (hours.withColumn("hour_of_day", F.hour("observed_at").cast("int"))
            .groupBy("msa_code", "hour_of_day")
            .agg(F.count("mean_observed_aqi").alias("hours"),
                 F.avg("mean_observed_aqi").alias("mean_aqi"),
                 F.max("max_observed_aqi").alias("max_aqi")))


def top_bad_air_metro_days(days: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` metro-days with the most bad-air hours (a top-k: each task keeps its own
    best ``n`` before a single small merge)."""
    order = [F.col("hours_mean_above_aqi_threshold").desc(),
             F.col("max_observed_aqi").desc_nulls_last(),
             F.col("msa_code").asc_nulls_last(), F.col("observed_date").asc()]
    top = days.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "msa_code", "observed_date", "hours_mean_above_aqi_threshold",
                         "hours_max_above_aqi_threshold", "max_observed_aqi", "msa_name")


def msa_daily_centroid(facts: DataFrame) -> DataFrame:
    """Centroid of the sites that reported in a metro on a day (each site point once)."""
    pts = (metro_site_hours(facts)
           .select("msa_code", "observed_date", "site_id", F.col("site_data.geo").alias("geo"))
           .dropDuplicates())
    agg = (pts.groupBy("msa_code", "observed_date")
           .agg(F.count_distinct("site_id").alias("sites"), *centroid_sums(F.col("geo"))))
    c = centroid_from_sums(F.col("_cx"), F.col("_cy"), F.col("_cz"))
    return agg.select("msa_code", "observed_date", "sites", c.alias("centroid"),
                      point_geohash(c, 6).alias("centroid_geohash"))


def msa_site_counts_daily(facts: DataFrame) -> DataFrame:
    rows = metro_site_hours(facts).select("msa_code", "observed_date", "observed_at", "site_id")
    per_hour = rows.groupBy("msa_code", "observed_date", "observed_at").agg(
        F.count(F.lit(1)).alias("n"))
    distinct = (rows.dropDuplicates(["msa_code", "observed_date", "observed_at", "site_id"])
                .groupBy("msa_code", "observed_date")
                .agg(F.count_distinct("site_id").alias("distinct_sites"),
                     F.count(F.lit(1)).alias("site_hours")))
    peak = per_hour.groupBy("msa_code", "observed_date").agg(F.max("n").alias("peak_hourly_sites"))
    same = distinct["msa_code"].eqNullSafe(peak["msa_code"]) & (distinct["observed_date"] == peak["observed_date"])
    return distinct.join(peak, same).select(
        distinct["msa_code"], distinct["observed_date"], "distinct_sites", "site_hours", "peak_hourly_sites")


def approx_msa_month_aqi_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of site-hour AQI per metro and month
    (a mergeable sketch per group, rank error about n / accuracy)."""
    rows = (metro_site_hours(facts).where(F.col("observed_aqi").isNotNull())
            .withColumn("month", month_start(F.col("observed_date"))))
    q = F.percentile_approx("observed_aqi", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("msa_code", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("msa_code", "month", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def geohash_cell_daily_aqi(clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Daily AQI per 5-character geohash cell (about 5 km)."""
    from airpulse.operators.site_reports import distinct_site_hours
    rows = distinct_site_hours(clean, site_dim).withColumn("cell", point_geohash(F.col("geo"), 5))
    return (rows.groupBy("cell", "observed_date")
            .agg(F.count_distinct("site_id").alias("sites"),
                 F.count(F.lit(1)).alias("site_hours"),
                 F.max("observed_aqi").alias("max_aqi"),
                 F.avg("observed_aqi").alias("mean_aqi")))


def metro_pollutant_trend(readings: DataFrame) -> DataFrame:
    """Least-squares slope (per 30 days) of each pollutant's daily mean AQI per metro.

    The slope is cov(x, y) / var(x) with x the day number, which does not depend on where
    the days are counted from, so it is computed in one aggregation over the daily means.
    """
    daily = (readings.where(F.col("observed_aqi").isNotNull())
             .groupBy("msa_code", "parameter_name", "observed_date")
             .agg(F.avg("observed_aqi").alias("daily_mean"))
             .withColumn("x", F.unix_date("observed_date").cast("double")))
    out = daily.groupBy("msa_code", "parameter_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
        F.avg("daily_mean").alias("mean_daily_aqi"),
        F.covar_pop("x", "daily_mean").alias("_cov"),
        F.var_pop("x").alias("_var"))
    slope = F.when((F.col("n_days") >= 2) & (F.col("_var") > 0),
                   F.lit(30.0) * F.col("_cov") / F.col("_var"))
    return out.select("msa_code", "parameter_name", "n_days", "first_date", "last_date",
                      "mean_daily_aqi", slope.alias("slope_per_30_days"))


def metro_livability_ranking(days: DataFrame) -> DataFrame:
    """Metros ranked by their share of days with any bad-air hour (then bad hours).

    The final ranking sorts one row per metro area, a set bounded by geography."""
    per = days.groupBy("msa_code").agg(
        F.min("msa_name").alias("msa_name"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("hours_mean_above_aqi_threshold") > 0).alias("bad_days"),
        F.sum("hours_mean_above_aqi_threshold").cast("long").alias("bad_hours"),
        F.avg("mean_observed_aqi").alias("mean_daily_aqi"))
    per = per.withColumn("bad_day_share", F.col("bad_days") / F.col("days"))
    w = Window.orderBy(F.col("bad_day_share").desc(), F.col("bad_hours").desc())
    return per.select("msa_code", "msa_name", "days", "bad_days", "bad_day_share", "bad_hours",
                      "mean_daily_aqi", F.rank().over(w).cast("int").alias("rank"))


def ozone_temperature_correlation(clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Pearson correlation of ozone (PPB) and temperature at the same site-hour, per
    metro and month."""
    pairs = (clean.where(F.col("observed_value").isNotNull()
                         & (((F.col("parameter_name") == "OZONE") & (F.col("reporting_units") == "PPB"))
                            | (F.col("parameter_name") == "TEMP")))
             .groupBy("site_id", "observed_at", "observed_date")
             .agg(F.max(F.when(F.col("parameter_name") == "OZONE", F.col("observed_value"))).alias("x"),
                  F.max(F.when(F.col("parameter_name") == "TEMP", F.col("observed_value"))).alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    rows = pairs.join(metro_sites(site_dim).drop("geo"), "site_id").withColumn(
        "month", month_start(F.col("observed_date")))
    out = rows.groupBy("msa_code", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_ozone"), F.avg("y").alias("mean_temp"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    # Pearson's r from population moments; the built-in corr divides by zero (an error
    # under ANSI mode) when a variance is 0, so the division is only reached when both are
    # positive.
    corr = F.when((F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return out.select("msa_code", "month", "n", "mean_ozone", "mean_temp", corr.alias("corr"))


def weather_adjusted_ozone_trend(readings: DataFrame) -> DataFrame:
    """Change of ozone AQI per 30 days and metro, plain and with the effect of temperature taken out.

    ``readings`` are clean readings with their metro. Daily means of ozone are fitted by least
    squares on the day, then on day and temperature. Slopes that the days cannot tell are NULL.
    """
    value = lambda name, column: F.avg(F.when(F.col("parameter_name") == name, F.col(column)))
    days = (readings.where(F.col("parameter_name").isin("OZONE", "TEMP")).groupBy("msa_code", "observed_date")
            .agg(value("OZONE", "observed_aqi").alias("o"), value("TEMP", "observed_value").alias("w"))
            .where("o IS NOT NULL AND w IS NOT NULL").withColumn("t", F.unix_date("observed_date").cast("double")))
    fits = days.groupBy("msa_code").agg(
        F.count(F.lit(1)).alias("n_days"), (F.max("w") - F.min("w")).alias("_range"),
        *[F.covar_pop(a, b).alias(f"_{a}{b}") for a, b in ("tt", "ww", "tw", "to", "wo")])
    tt, ww, tw, to, wo = (F.col(f"_{c}") for c in ("tt", "ww", "tw", "to", "wo"))
    # Nested, so that no division is reached whose divisor may be 0.
    told_apart = lambda x: F.when((F.col("n_days") >= 4) & (F.col("_range") > 1e-9), F.when(
        tw * tw <= (1 - 1e-9) * tt * ww, x / (tt * ww - tw * tw)))
    return fits.select(
        "msa_code", "n_days", F.when(F.col("n_days") >= 2, 30 * to / tt).alias("plain_slope_per_30_days"),
        (30 * told_apart(to * ww - wo * tw)).alias("adjusted_slope_per_30_days"),
        told_apart(wo * tt - to * tw).alias("aqi_per_degree"))


def weekday_weekend_ozone(readings: DataFrame) -> DataFrame:
    rows = readings.where((F.col("parameter_name") == "OZONE") & F.col("observed_aqi").isNotNull())
    weekend = F.dayofweek("observed_date").isin(1, 7)
    out = rows.groupBy("msa_code").agg(
        F.count_if(~weekend).alias("weekday_n"), F.count_if(weekend).alias("weekend_n"),
        F.avg(F.when(~weekend, F.col("observed_aqi"))).alias("weekday_mean"),
        F.avg(F.when(weekend, F.col("observed_aqi"))).alias("weekend_mean"))
    return out.withColumn("weekend_minus_weekday", F.col("weekend_mean") - F.col("weekday_mean"))


def metro_day_peak_contributors(readings: DataFrame, days: DataFrame) -> DataFrame:
    """The reading that set each metro-day's worst AQI: earliest hour, then smallest
    site and parameter among the readings equal to the day's maximum."""
    peak_days = days.where(F.col("max_observed_aqi").isNotNull()).select(
        "msa_code", "observed_date", "max_observed_aqi")
    cand = (readings.join(peak_days, ["msa_code", "observed_date"])
            .where(F.col("observed_aqi") == F.col("max_observed_aqi")))
    order = [F.col("observed_at").alias("t"), F.col("site_id").alias("s"),
             F.col("parameter_name").alias("p"), F.col("observed_value").alias("v")]
    packed = F.struct(*order)
    out = cand.groupBy("msa_code", "observed_date", "max_observed_aqi").agg(
        F.min(packed).alias("_pk"), F.count(F.lit(1)).alias("tied_readings"))
    return out.select("msa_code", "observed_date", "max_observed_aqi",
                      F.col("_pk.t").alias("peak_at"), F.col("_pk.s").alias("peak_site_id"),
                      F.col("_pk.p").alias("peak_parameter"), F.col("_pk.v").alias("peak_value"),
                      "tied_readings")


