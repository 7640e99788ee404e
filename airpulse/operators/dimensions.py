"""Site and metro-area dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.geo import centroid_from_sums, centroid_sums, geo_point, geohash
from airpulse.operators.ordering import pick_first

SITE_ATTRIBUTES = ["observed_date", "site_name", "data_source_id", "data_source_agency",
                   "latitude", "longitude", "elevation", "epa_region", "country_code",
                   "msa_code", "msa_name", "state_code", "state_name", "county_code",
                   "county_name", "parameter_name"]

COMPLETE_SITE_COLUMNS = ["observed_date", "parameter_name", "site_name", "latitude",
                         "longitude", "country_code"]


def latest_complete_sites(clean_sites: DataFrame) -> DataFrame:
    """Per site_id, its latest complete snapshot row (ties: smallest parameter name).

    Every attribute comes from that one row, NULLs included.
    """
    complete = clean_sites
    for c in COMPLETE_SITE_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    order = [(-F.unix_date(F.col("observed_date"))).alias("age"),
             F.col("parameter_name").alias("param")]
    payload = [c for c in SITE_ATTRIBUTES]
    return pick_first(complete, ["site_id"], order, payload)


def site_dimension(clean_sites: DataFrame, mapping: DataFrame) -> DataFrame:
    """The current record of each site, metro filled from the mapping (the feed wins)."""
    latest = latest_complete_sites(clean_sites)
    seed = mapping.select("site_id", F.col("msa_code").alias("seed_msa_code"),
                          F.col("msa_name").alias("seed_msa_name"))
    joined = latest.join(seed, "site_id", "left")
    return joined.select(
        "site_id",
        F.col("observed_date").alias("last_observed_date"),
        "site_name", "data_source_id", "data_source_agency",
        geo_point(F.col("longitude"), F.col("latitude")).alias("geo"),
        "elevation", "epa_region", "country_code",
        F.coalesce("msa_code", "seed_msa_code").alias("msa_code"),
        F.coalesce("msa_name", "seed_msa_name").alias("msa_name"),
        "state_code", "state_name", "county_code", "county_name",
        geohash(F.col("longitude"), F.col("latitude"), 8).alias("geohash"),
    )


def metro_dimension(site_dim: DataFrame) -> DataFrame:
    """One row per metro code: a name, the spherical centroid of its sites, the
    centroid's 6-character geohash and the mean site elevation."""
    agg = (site_dim.where(F.col("msa_code").isNotNull())
           .groupBy("msa_code")
           .agg(F.min("msa_name").alias("msa_name"),
                *centroid_sums(F.col("geo")),
                F.avg("elevation").alias("msa_elevation")))
    centroid = centroid_from_sums(F.col("_cx"), F.col("_cy"), F.col("_cz"))
    return agg.select(
        "msa_code", "msa_name", centroid.alias("msa_centroid"),
        geohash(centroid.getField("longitude"), centroid.getField("latitude"), 6)
        .alias("msa_centroid_geohash"),
        "msa_elevation")
