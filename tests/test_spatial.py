"""Spatial grouping against a brute-force pairwise version on hand-made and real sites."""

import math

from pyspark.sql import functions as F

from airpulse.operators.spatial import bad_air_map, colocated_site_groups
from airpulse.plans.models import Models
from tests.conftest import data_dir

R = 6371008.8


def _dist(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[0] - a[0])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def _brute(points):
    ids = sorted(points)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    linked = set()
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if _dist(points[a], points[b]) <= 100.0:
                linked |= {a, b}
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in linked:
        groups.setdefault(find(s), []).append(s)
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def _dim(spark, pts):
    rows = [(k, v[0], v[1]) for k, v in pts.items()]
    return spark.createDataFrame(rows, "site_id string, lon double, lat double").select(
        "site_id", F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude")).alias("geo"))


def test_chain_and_cells(spark):
    # Made-up points: a chain of sites 80 m apart (ends 240 m apart), a far pair, a
    # loner, and two sites at (0, 0), which are left out.
    step = 80.0 / 111195.0
    pts = {"a1": (-105.0, 40.0), "a2": (-105.0, 40.0 + step), "a3": (-105.0, 40.0 + 2 * step),
           "a4": (-105.0, 40.0 + 3 * step), "b1": (10.0, -33.0), "b2": (10.0005, -33.0),
           "c1": (100.0, 10.0), "z1": (0.0, 0.0), "z2": (0.0, 0.0)}
    got = {r.site_id: (r.group_id, r.group_size) for r in colocated_site_groups(_dim(spark, pts)).collect()}
    want = _brute({k: v for k, v in pts.items() if v != (0.0, 0.0)})
    assert got == want
    assert got["a4"] == ("a1", 4)


def test_real_sites(spark):
    dim = Models(spark, data_dir("sf0.1")).site_dimension
    pts = {r.site_id: (r.geo.longitude, r.geo.latitude) for r in dim.select("site_id", "geo").distinct().collect()
           if r.geo is not None and (r.geo.longitude, r.geo.latitude) != (0.0, 0.0)}
    got = {r.site_id: (r.group_id, r.group_size) for r in colocated_site_groups(dim).collect()}
    assert got == _brute(pts)


def test_nearest_metro_edge_cases(spark):
    import random

    from airpulse.operators.spatial import nearest_metro
    rnd = random.Random(7)
    # Made-up metros and sites: random points plus the antimeridian, both poles, a site far
    # from every metro, and a site exactly between two metros (a tie).
    metros = [(f"M{i:03d}", rnd.uniform(-180, 180), rnd.uniform(-60, 70)) for i in range(40)]
    metros += [("M900", 179.9, 10.0), ("M901", -179.9, 10.0), ("M902", 0.0, 89.9), ("M903", 10.0, 0.0),
               ("M904", 12.0, 0.0)]
    sites = [(f"S{i:03d}", rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(60)]
    sites += [("S900", 180.0, 10.0), ("S901", 45.0, 90.0), ("S902", 11.0, 0.0), ("S903", -170.0, -89.0)]
    m = spark.createDataFrame(metros, "msa_code string, lon double, lat double")
    s = spark.createDataFrame(sites, "site_id string, lon double, lat double")
    got = {r.site_id: (r.msa_code, r.distance_km) for r in nearest_metro(s, m).collect()}

    def km(a, b):
        return _dist((a[0], a[1]), (b[0], b[1])) / 1000.0
    for sid, lon, lat in sites:
        dists = sorted((round(km((lon, lat), (mlon, mlat)), 9), code) for code, mlon, mlat in metros)
        best = dists[0]
        assert got[sid][0] in {c for d, c in dists if abs(d - best[0]) < 1e-9}, sid
        assert abs(got[sid][1] - best[0]) < 1e-6, sid
    assert got["S902"][0] == "M903"


def test_bad_air_map_at_the_edges_of_the_world(spark):
    # Made-up sites: on the antimeridian, at and near the poles, two beside each other, and three without a usable place.
    pts = {"a": (180.0, 10.0), "b": (-179.95, 10.02), "c": (30.0, 90.0), "d": (-100.0, -89.9), "e": (7.0, 51.0), "z": (0.0, 0.0),
           "y": (10.0, 95.0), "x": (float("nan"), 1.0)}
    hours = {("a", 1): 4, ("b", 1): 10, ("b", 2): 1, ("c", 1): 2, ("d", 2): 0, ("e", 3): 5, ("z", 1): 9, ("y", 1): 9, ("x", 1): 9}
    daily = spark.createDataFrame([(s, d, 24, h) for (s, d), h in hours.items()] + [("a", 2, 0, 0)],
                                  "site_id string, day int, scored_hours long, hours_above_90 long").select(
        "*", F.make_date(F.lit(2024), F.lit(1), F.col("day")).alias("observed_date"))
    got = {(r.longitude, r.latitude): (r.sites, r.days, round(r.bad_hours_per_day, 6)) for r in bad_air_map(daily, _dim(spark, pts)).collect()}
    side, want = 360 / 8192, {}
    for row in {k for s in "abcde" for k in range(4096) if abs((k + 0.5) * side - 90 - pts[s][1]) < 0.3}:
        for column in range(8192):
            at = ((column + 0.5) * side - 180, (row + 0.5) * side - 90)
            near = {s: _dist(pts[s], at) / 1000 for s in "abcde" if abs(pts[s][1] - at[1]) < 0.3}
            near = {s: 1 / (1 + km * km) for s, km in near.items() if km <= 25}
            days = [{s: w for s, w in near.items() if (s, d) in hours} for d in (1, 2, 3)]
            means = [sum(w * hours[s, d] for s, w in day.items()) / sum(day.values()) for d, day in enumerate(days, 1) if day]
            if means:
                want[at] = len(near), len(means), round(sum(means) / len(means), 6)
    assert got == want
