"""Bad-air events that spread over neighbouring metro areas and successive days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from airpulse.operators.graph import connected_components
from airpulse.sinks.staged import stage


def neighbouring_metros(metros: DataFrame, max_km: float) -> DataFrame:
    """Pairs (a, b), a < b, of metros whose centroids are at most ``max_km`` apart.

    Centroids are put on a grid in space with cells of ``max_km``. A straight line is shorter than
    the way over ground, so neighbours lie in the same or in adjoining cells.
    """
    side = max_km * 1.000001 / EARTH_RADIUS_KM
    cells = [F.floor(x / F.lit(side)).alias(n) for x, n in zip(unit_vector(F.col("msa_centroid")), "xyz")]
    placed = metros.where("msa_centroid IS NOT NULL").select(
        "msa_code", F.col("msa_centroid.longitude").alias("lon"), F.col("msa_centroid.latitude").alias("lat"), *cells)
    around = placed.select(F.col("msa_code").alias("b"), F.col("lon").alias("blon"), F.col("lat").alias("blat"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    near = great_circle_km(F.col("lon"), F.col("lat"), F.col("blon"), F.col("blat")) <= F.lit(max_km)
    return placed.join(around, ["x", "y", "z"]).where((F.col("msa_code") < F.col("b")) & near).select(
        F.col("msa_code").alias("a"), "b")


def regional_bad_air_events(days: DataFrame, metros: DataFrame, max_km: float = 150.0) -> DataFrame:
    """Group bad metro-days that follow one another in a metro or meet in neighbouring ones.

    ``days`` are flat metro-days; those with an hour above the threshold count. Events are linked
    transitively, so one may travel. Each is named by its first day and, of the metros it began in,
    the smallest code.
    """
    node = F.concat_ws(" ", F.col("observed_date").cast("string"), F.col("msa_code"))
    bad = stage(days.where("hours_mean_above_aqi_threshold > 0").select(
        node.alias("node"), "msa_code", "observed_date", F.col("hours_mean_above_aqi_threshold").alias("hours")), "bad-metro-days")
    at = lambda end: bad.select(F.col("node").alias(f"{end}_node"), F.col("msa_code").alias(end), "observed_date")
    nearby = stage(neighbouring_metros(metros, max_km), "neighbouring-metros")
    same_day = at("a").join(nearby, "a").join(at("b"), ["b", "observed_date"]).select("a_node", "b_node")
    next_day = at("a").withColumn("observed_date", F.date_add("observed_date", 1)).join(
        at("b").withColumnRenamed("b", "a"), ["a", "observed_date"]).select("a_node", "b_node")
    alone = bad.select(F.col("node").alias("a_node"), F.col("node").alias("b_node"))
    labels = connected_components(same_day.unionByName(next_day).unionByName(alone).toDF("a", "b"))
    return bad.join(labels.withColumnRenamed("id", "node"), "node").groupBy("label").agg(
        F.min("observed_date").alias("start_date"), F.max("observed_date").alias("end_date"),
        F.countDistinct("msa_code").alias("metros"), F.count(F.lit(1)).alias("metro_days"),
        F.sum("hours").alias("bad_hours"),
    ).select("start_date", F.expr("substring(label, 12)").alias("start_msa_code"), "end_date", "metros", "metro_days", "bad_hours")
