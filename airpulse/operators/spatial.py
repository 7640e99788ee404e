"""Spatial reports: nearest metro for unmapped sites, groups of co-located sites, a map of bad air."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.geo import EARTH_RADIUS_KM, geohash, great_circle_km
from airpulse.operators.graph import connected_components

# Finest grid cell of the nearest-metro search, as a side on the unit sphere (about 64 km).
NEAREST_BASE_CELL = 0.01


def _unit(lon, lat):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _cells(x, y, z, side):
    return [F.floor(c / side).cast("long") for c in (x, y, z)]


def nearest_metro(sites: DataFrame, metros: DataFrame, base_cell: float = NEAREST_BASE_CELL) -> DataFrame:
    """For each site (site_id, lon, lat) the nearest metro (msa_code, lon, lat) by
    great-circle distance, ties to the smallest code. Exact, with no all-pairs step.

    Points are placed on the unit sphere and bucketed on grids of side base_cell * 2^L.
    Chord length grows with great-circle distance, and two points a chord ``c`` apart
    differ by at most floor(c / side) + 1 cells along each axis. Each site first takes
    the finest level whose 27 neighbouring cells hold a metro; the best of those bounds
    the chord to the answer by 2 * sqrt(3) * side, so the site then meets the metros of
    at most 9 x 9 x 9 cells of that level, and keeps the nearest.
    """
    levels = list(range(int(math.ceil(math.log2(2.0 / base_cell))) + 1))
    sides = F.array(*[F.lit(base_cell * 2 ** L) for L in levels])
    mx, my, mz = _unit(F.col("lon"), F.col("lat"))
    m = metros.select("msa_code", F.col("lon").alias("mlon"), F.col("lat").alias("mlat"),
                      mx.alias("mx"), my.alias("my"), mz.alias("mz"))
    m_cells = m.select("*", F.explode(F.array(*[F.lit(L) for L in levels])).alias("level"))
    m_cells = m_cells.withColumn("_side", F.element_at(sides, F.col("level") + 1))
    m_cells = m_cells.select("*", *[c.alias(n) for c, n in zip(
        _cells(F.col("mx"), F.col("my"), F.col("mz"), F.col("_side")), ["cx", "cy", "cz"])])
    occupied = m_cells.select("level", "cx", "cy", "cz").distinct()

    sx, sy, sz = _unit(F.col("lon"), F.col("lat"))
    s = sites.select("site_id", "lon", "lat", sx.alias("sx"), sy.alias("sy"), sz.alias("sz"))

    def around(df, radius_col):
        """Rows of ``df`` once per cell within ``radius_col`` cells of the site's cell."""
        side = F.element_at(sides, F.col("level") + 1)
        base = df.select("*", *[c.alias(n) for c, n in zip(
            _cells(F.col("sx"), F.col("sy"), F.col("sz"), side), ["hx", "hy", "hz"])])
        rng = F.sequence(-F.col(radius_col), F.col(radius_col))
        return (base.select("*", F.explode(rng).alias("dx")).select("*", F.explode(rng).alias("dy"))
                .select("*", F.explode(rng).alias("dz"))
                .select("*", (F.col("hx") + F.col("dx")).alias("cx"), (F.col("hy") + F.col("dy")).alias("cy"),
                        (F.col("hz") + F.col("dz")).alias("cz")))

    # 1. Finest level with a metro among the 27 neighbouring cells.
    per_level = s.select("*", F.explode(F.array(*[F.lit(L) for L in levels])).alias("level")) \
        .withColumn("_r", F.lit(1))
    hit = around(per_level, "_r").join(occupied, ["level", "cx", "cy", "cz"], "left_semi")
    level = hit.groupBy("site_id").agg(F.min("level").alias("level"))
    s_l = s.join(level, "site_id")

    def chord(df):
        return F.sqrt(F.pow(F.col("sx") - F.col("mx"), 2) + F.pow(F.col("sy") - F.col("my"), 2)
                      + F.pow(F.col("sz") - F.col("mz"), 2))

    # 2. Best chord among those cells bounds the search radius at that level.
    near = around(s_l.withColumn("_r", F.lit(1)), "_r").join(m_cells, ["level", "cx", "cy", "cz"])
    bound = near.groupBy("site_id").agg(F.min(chord(near)).alias("_c"))
    s_r = s_l.join(bound, "site_id").withColumn(
        "_r", (F.floor(F.col("_c") / F.element_at(sides, F.col("level") + 1)) + 1).cast("int"))
    # 3. Every metro within that radius competes on great-circle distance.
    cand = around(s_r, "_r").join(m_cells, ["level", "cx", "cy", "cz"])
    d = great_circle_km(F.col("lon"), F.col("lat"), F.col("mlon"), F.col("mlat"))
    best = cand.groupBy("site_id").agg(F.min(F.struct(d.alias("d"), F.col("msa_code").alias("code"))).alias("_m"))
    return best.select("site_id", F.col("_m.code").alias("msa_code"), F.col("_m.d").alias("distance_km"))


def nearest_metro_for_unmapped_sites(site_dim: DataFrame, metro_dim: DataFrame) -> DataFrame:
    sites = (site_dim.where(F.col("msa_code").isNull() & F.col("geo").isNotNull())
             .select("site_id", F.col("geo.longitude").alias("lon"), F.col("geo.latitude").alias("lat"))
             .dropDuplicates(["site_id"]))
    metros = metro_dim.where(F.col("msa_centroid").isNotNull()).select(
        "msa_code", F.col("msa_centroid.longitude").alias("lon"),
        F.col("msa_centroid.latitude").alias("lat"))
    return nearest_metro(sites, metros)


def _ecef_cell(lon, lat, side_m: float, radius_m: float):
    la, lo = F.radians(lat), F.radians(lon)
    x = F.lit(radius_m) * F.cos(la) * F.cos(lo)
    y = F.lit(radius_m) * F.cos(la) * F.sin(lo)
    z = F.lit(radius_m) * F.sin(la)
    return [F.floor(c / F.lit(side_m)).cast("long") for c in (x, y, z)]


def colocated_site_groups(site_dim: DataFrame, max_m: float = 100.0,
                          radius_m: float = EARTH_RADIUS_KM * 1000.0) -> DataFrame:
    """Sites within ``max_m`` metres of each other, linked transitively.

    Candidates come from a grid on Earth-centred coordinates: any two points within
    ``max_m`` lie within two cells of each other along every axis, so each site is only
    compared with sites of nearby cells, then the exact great-circle distance decides.
    Sites sharing one cell (diagonal below ``max_m``) are linked to the cell's first site
    without pairing them all.
    """
    side = (max_m * 0.999) / math.sqrt(3.0)
    sites = (site_dim.where(F.col("geo").isNotNull()
                            & ~((F.col("geo.longitude") == 0) & (F.col("geo.latitude") == 0)))
             .select("site_id", F.col("geo.longitude").alias("lon"), F.col("geo.latitude").alias("lat"))
             .dropDuplicates(["site_id"]))
    cx, cy, cz = _ecef_cell(F.col("lon"), F.col("lat"), side, radius_m)
    cells = sites.select("site_id", "lon", "lat", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
    # Within a cell: a star around the cell's smallest site.
    heads = cells.groupBy("cx", "cy", "cz").agg(F.min("site_id").alias("head"))
    star = cells.join(heads, ["cx", "cy", "cz"]).where(F.col("site_id") != F.col("head")).select(
        F.col("head").alias("a"), F.col("site_id").alias("b"))
    # Across cells: each site is offered to the cells within two steps, forward only.
    offsets = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3)
               if (i, j, k) > (0, 0, 0)]
    off = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                              for i, j, k in offsets])).alias("o")
    shifted = cells.select("site_id", "lon", "lat", "cx", "cy", "cz", off).select(
        F.col("site_id").alias("b"), F.col("lon").alias("blon"), F.col("lat").alias("blat"),
        (F.col("cx") - F.col("o.i")).alias("cx"), (F.col("cy") - F.col("o.j")).alias("cy"),
        (F.col("cz") - F.col("o.k")).alias("cz"))
    cand = cells.select(F.col("site_id").alias("a"), F.col("lon").alias("alon"),
                        F.col("lat").alias("alat"), "cx", "cy", "cz").join(shifted, ["cx", "cy", "cz"])
    near = cand.where(great_circle_km(F.col("alon"), F.col("alat"), F.col("blon"), F.col("blat"),
                                      radius=radius_m) <= F.lit(max_m)).select("a", "b")
    edges = star.unionByName(near)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("site_id"),
                                              F.col("label").alias("group_id"), "group_size")


def bad_air_map(daily: DataFrame, site_dim: DataFrame, reach_km: float = 25.0) -> DataFrame:
    """Daily hours of bad air at every place within ``reach_km`` of a site that reports AQI.

    Places are 5-character geohash cells, taken at their centre. A cell's estimate for a day is the mean
    of ``hours_above_90`` over the sites in reach that were scored that day (``daily`` as from
    ``site_daily_aqi``), weighted by 1 / (1 + km²). Sites without usable coordinates, or at (0, 0), are
    left out.

    Each site lists the cells around it from its own latitude and longitude, so no site meets
    cells out of reach, and distances are computed once per site and cell, not per day.

    Returns per cell: ``cell``, ``longitude`` and ``latitude`` of its centre, ``sites`` and ``days`` behind
    its estimates, and ``bad_hours_per_day``, their plain mean.
    """
    columns, side = 8192, 360.0 / 8192  # cells are as high as wide, in degrees
    lon, lat = F.col("geo.longitude"), F.col("geo.latitude")
    sites = site_dim.where(lat.between(-90, 90) & lon.between(-180, 180) & ~((lon == 0) & (lat == 0))).select(
        "site_id", lon.alias("lon"), lat.alias("lat")).dropDuplicates(["site_id"])
    angle = reach_km / EARTH_RADIUS_KM
    up = math.degrees(angle)
    # Meridians converge: near a pole every longitude is in reach.
    aside = F.when(F.abs("lat") + up >= 90, 180.0).otherwise(F.degrees(F.asin(math.sin(angle) / F.cos(F.radians("lat")))))
    first = F.floor((F.col("lon") - aside + 180) / side) - 1
    last = F.least(F.floor((F.col("lon") + aside + 180) / side) + 1, first + columns - 1)
    rows = F.sequence(F.greatest(F.floor((F.col("lat") - up + 90) / side), F.lit(0)),
                      F.least(F.floor((F.col("lat") + up + 90) / side), F.lit(columns // 2 - 1)))
    centre = (F.col("column") + 0.5) * side - 180, (F.col("row") + 0.5) * side - 90
    km = great_circle_km(F.col("lon"), F.col("lat"), *centre)
    around = (sites.withColumn("row", F.explode(rows)).withColumn("column", F.explode(F.sequence(first, last)))
              .withColumn("column", F.pmod("column", F.lit(columns))).withColumn("km", km).where(F.col("km") <= reach_km)
              .select("site_id", "row", "column", (1 / (1 + F.col("km") * F.col("km"))).alias("weight")))
    # A site counts once for a cell: on its first scored day.
    scored = daily.where("scored_hours > 0").select("site_id", "observed_date", "hours_above_90", (
        F.col("observed_date") == F.min("observed_date").over(Window.partitionBy("site_id"))).cast("int").alias("new"))
    days = scored.join(around, "site_id").groupBy("row", "column", "observed_date").agg(
        (F.sum(F.col("weight") * F.col("hours_above_90")) / F.sum("weight")).alias("hours"), F.sum("new").alias("new"))
    return days.groupBy("row", "column").agg(
        F.sum("new").alias("sites"), F.count(F.lit(1)).alias("days"), F.avg("hours").alias("bad_hours_per_day")).select(
        geohash(*centre, 5).alias("cell"), centre[0].alias("longitude"), centre[1].alias("latitude"), "sites", "days", "bad_hours_per_day")
