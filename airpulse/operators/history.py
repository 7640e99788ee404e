"""Versioned site history (validity intervals) and as-of lookups against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.operators.ordering import asc_nulls_last, pick_first

TRACKED = ["site_name", "data_source_agency", "latitude", "longitude", "elevation",
           "country_code", "msa_code", "msa_name"]
HISTORY_COLUMNS = ["site_id", "valid_from", "valid_to", "is_current", *TRACKED]


def daily_site_states(clean_sites: DataFrame) -> DataFrame:
    """One state per (site_id, observed_date): the row with the smallest parameter name."""
    rows = clean_sites.where(F.col("site_id").isNotNull())
    return pick_first(rows, ["site_id", "observed_date"],
                      asc_nulls_last(F.col("parameter_name"), "p"), TRACKED)


def _versions(states: DataFrame) -> DataFrame:
    """Collapse dated states (site_id, observed_date, tracked...) into versions.

    A new version starts whenever any tracked value differs from the previous date's
    (NULL equal to NULL). The window per site is bounded by its number of snapshot days.
    """
    w = Window.partitionBy("site_id").orderBy("observed_date")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    flagged = states.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    numbered = flagged.withColumn("_v", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("site_id", "_v").agg(
        F.min("observed_date").alias("valid_from"),
        *[F.first(c, ignorenulls=False).alias(c) for c in TRACKED])
    # first() inside a version is safe: all of its dates carry the same values.
    wv = Window.partitionBy("site_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(wv))
    return out.select("site_id", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def build_history(clean_sites: DataFrame) -> DataFrame:
    return _versions(daily_site_states(clean_sites))


def merge_history(history: DataFrame, clean_sites: DataFrame) -> DataFrame:
    """Bring the history up to date with ``clean_sites``, which hold every snapshot day so far.

    Days may have arrived in any order. A site is versioned anew if one of its days is not
    covered by a version with that day's values; all other sites keep their versions.
    """
    states = daily_site_states(clean_sites)
    h = history.select(*[F.col(c).alias(f"_h_{c}") for c in ["site_id", "valid_from", "valid_to", *TRACKED]])
    covered = ((F.col("site_id") == F.col("_h_site_id")) & (F.col("observed_date") >= F.col("_h_valid_from"))
               & (F.col("_h_valid_to").isNull() | (F.col("observed_date") < F.col("_h_valid_to"))))
    for c in TRACKED:
        covered = covered & F.col(c).eqNullSafe(F.col(f"_h_{c}"))
    touched = states.join(h, covered, "left_anti").select("site_id").distinct()
    redone = _versions(states.join(touched, "site_id", "left_semi"))
    return history.join(touched, "site_id", "left_anti").select(*HISTORY_COLUMNS).unionByName(
        redone.select(*HISTORY_COLUMNS))


def attach_site_as_of(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading with its site's metro and location as of the reading's day.

    Versions are expanded into one row per day they cover (up to the last reading day
    for open versions), then joined on (site_id, day) by equality, so no reading is
    paired with versions of other days.
    """
    # The last reading day is one value; it is passed to the plan as a literal.
    last_day = clean.agg(F.max("observed_date")).first()[0]
    last = F.lit(last_day).cast("date") if last_day is not None else F.col("valid_from")
    days = (history
            .select("site_id", "msa_code", "msa_name", "latitude", "longitude",
                    F.explode(F.sequence(
                        F.col("valid_from"),
                        F.coalesce(F.date_sub("valid_to", 1), F.greatest(last, F.col("valid_from")))))
                    .alias("observed_date"))
            .where(F.col("observed_date").isNotNull()))
    joined = clean.join(days, ["site_id", "observed_date"], "left")
    return joined.select("id", "observed_at", "site_id", "parameter_name", "observed_aqi",
                         "msa_code", "msa_name", "latitude", "longitude")


def metro_site_hours_as_of(clean: DataFrame, history_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Site-hours with the metro their site belonged to on the reading's day.

    The metro comes from the site's history version of that day, each part filled from
    the hand-kept mapping when the version has none (as the current site record does); a
    site listed twice in the mapping counts once per listing. Hours of sites without a
    metro name that day are left out.
    """
    as_of = attach_site_as_of(clean, history_df)
    seed = mapping.select("site_id", F.col("msa_code").alias("seed_code"),
                          F.col("msa_name").alias("seed_name"))
    rows = as_of.join(seed, "site_id", "left").select(
        "site_id", "observed_at", "observed_aqi",
        F.coalesce("msa_code", "seed_code").alias("msa_code"),
        F.coalesce("msa_name", "seed_name").alias("msa_name"), "seed_code")
    # One row per site-hour and mapping listing, like the facts of the current record.
    hours = (rows.where(F.col("site_id").isNotNull())
             .groupBy("site_id", "observed_at", "msa_code", "msa_name", "seed_code")
             .agg(F.max("observed_aqi").alias("observed_aqi")))
    return hours.where(F.col("msa_name").isNotNull()).withColumn("observed_date", F.to_date("observed_at"))
