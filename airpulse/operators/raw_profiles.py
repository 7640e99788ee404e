"""Profiles of the raw tables: faults, duplicates, volumes and the cleaning funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse import schemas
from airpulse.functions.scoring import CURVES, clean_value, is_pollutant, is_scored_pair
from airpulse.functions.time import month_start
from airpulse.operators.cleaning import READING_KEY, SITE_KEY, is_valid_reading


def invalid_reading():
    """Rows the clean readings drop as invalid (value NULL, NaN or negative, not TEMP)."""
    return ~is_valid_reading(F.col("value"), F.col("parameter_name"))


def agency_monthly_volume(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("month", month_start(F.col("observed_at")))
            .groupBy("data_source_agency", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("site_id").alias("sites"),
                 F.count_if(invalid_reading()).alias("invalid_rows")))


def approx_daily_distinct_sites(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per day and an approximate distinct-site count (HyperLogLog++, ~1% error)."""
    return (raw.groupBy(F.to_date("observed_at").alias("observed_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("site_id", rsd).cast("double").alias("approx_sites")))


def parameter_unit_catalog(raw: DataFrame) -> DataFrame:
    v = clean_value(F.col("value"))
    return (raw.groupBy("parameter_name", "reporting_units")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("site_id").alias("sites"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"))
            .withColumn("scored", is_scored_pair(F.col("parameter_name"), F.col("reporting_units"))))


def duplicate_reading_keys(raw: DataFrame) -> DataFrame:
    """Reading keys with two or more raw rows, split into exact repeats and conflicts.

    Whole rows are first collapsed by a grouping over all eight columns (map-side
    combined, so a key with very many copies never lands whole in one task)."""
    whole = raw.groupBy(*schemas.READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*READING_KEY).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count_distinct(clean_value(F.col("value"))).alias("distinct_values"),
        F.count(F.lit(1)).alias("_rows"))
    return (per_key.where(F.col("copies") >= 2)
            .select(*READING_KEY, "copies", "distinct_values",
                    (F.col("copies") - F.col("_rows")).alias("exact_repeats")))


def raw_fault_profile(raw: DataFrame, raw_sites: DataFrame) -> DataFrame:
    """Counts of the known kinds of raw faults, one row per fault."""
    v = clean_value(F.col("value"))
    p = F.col("parameter_name")
    u = F.col("reporting_units")
    own_unit = F.when(p == "OZONE", F.lit(CURVES["OZONE"][0])).otherwise(F.lit(CURVES["PM10"][0]))
    pol = F.coalesce(is_pollutant(p), F.lit(False))
    temp = F.coalesce(p == "TEMP", F.lit(False))
    faults = {
        "negative_non_temp": (v < 0) & ~temp,
        "negative_temp": temp & (v < 0),
        "null_temp": temp & v.isNull(),
        "nan_values": F.isnan(F.col("value")),
        "wrong_unit": pol & (v >= 0) & u.isNotNull() & (u != own_unit),
        "null_unit": pol & (v >= 0) & u.isNull(),
        "pollutant_above_604": pol & (v > 604),
    }
    counts = raw.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in faults.items()])
    entries = ", ".join(f"'{k}', {k}" for k in faults)
    parts = [counts.selectExpr(f"stack({len(faults)}, {entries}) as (fault, failures)")]
    dup_keys = (raw.groupBy(*READING_KEY).count().where(F.col("count") >= 2)
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit("duplicated_reading_keys").alias("fault"), "failures"))
    known = raw_sites.select("site_id").where(F.col("site_id").isNotNull()).distinct()
    # Counted per site before the join, so that a site with very many readings is one row there.
    per_site = raw.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = (per_site.join(known, "site_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
               .select(F.lit("readings_unknown_site").alias("fault"), "failures"))
    dup_sites = (raw_sites.groupBy(*SITE_KEY).count().where(F.col("count") >= 2)
                 .agg(F.count(F.lit(1)).alias("failures"))
                 .select(F.lit("duplicated_site_keys").alias("fault"), "failures"))
    moe = (raw_sites.agg(F.count_if(F.coalesce((F.col("data_source_id") == "MOE")
                                               & F.col("country_code").isNull(), F.lit(False)))
                         .alias("failures"))
           .select(F.lit("moe_no_country").alias("fault"), "failures"))
    out = parts[0]
    for part in [dup_keys, unknown, dup_sites, moe]:
        out = out.unionByName(part)
    return out.select("fault", F.col("failures").cast("long"))


def daily_cleaning_funnel(raw: DataFrame, clean: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Per day: raw rows, invalid rows, duplicates removed, clean rows, clean rows of
    unknown sites, and site-hours that reach the facts."""
    raw_day = (raw.groupBy(F.to_date("observed_at").alias("observed_date"))
               .agg(F.count(F.lit(1)).alias("raw_rows"),
                    F.count_if(invalid_reading()).alias("invalid_rows")))
    known = site_dim.select("site_id").where(F.col("site_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    tagged = clean.join(known, "site_id", "left")
    clean_day = tagged.groupBy("observed_date").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("_known").isNull()).alias("unknown_site_rows"),
        F.count_distinct(F.when(F.col("_known"), F.struct("site_id", "observed_at")))
        .alias("site_hours"))
    out = raw_day.join(clean_day, "observed_date", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "observed_date", "raw_rows", "invalid_rows",
        (F.col("raw_rows") - F.col("invalid_rows") - F.coalesce("clean_rows", zero)).alias("duplicate_rows"),
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("unknown_site_rows", zero).alias("unknown_site_rows"),
        F.coalesce("site_hours", zero).alias("site_hours"))


def mapping_vs_feed_msa(seed: DataFrame, latest_sites: DataFrame) -> DataFrame:
    """Each mapping row against the feed's own metro for its site."""
    feed = latest_sites.where(F.col("site_id").isNotNull()).select(
        "site_id", F.col("msa_code").alias("feed_msa_code"),
        F.col("msa_name").alias("feed_msa_name"), F.lit(True).alias("_known"))
    rows = seed.select("site_id", F.col("msa_code").alias("seed_msa_code"),
                       F.col("msa_name").alias("seed_msa_name")).join(feed, "site_id", "left")
    outcome = (F.when(F.col("_known").isNull(), "unknown_site")
               .when(F.col("feed_msa_code").isNull(), "fills_gap")
               .when(F.col("feed_msa_code") == F.col("seed_msa_code"), "agrees")
               .otherwise("overridden"))
    return rows.select("site_id", "seed_msa_code", "seed_msa_name", "feed_msa_code",
                       "feed_msa_name", outcome.alias("outcome"))
