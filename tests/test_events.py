"""Regional events against a brute-force grouping."""

import math
import random

from airpulse.operators.events import regional_bad_air_events


def _km(a, b):
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_events_against_brute_force(spark):
    rng = random.Random(5)
    metros = {f"{i:03}": (rng.uniform(178, 184), rng.uniform(-3, 3)) for i in range(30)}
    metros = {c: ((lon + 180) % 360 - 180, lat) for c, (lon, lat) in metros.items()} | {"none": None}
    days = [(c, d, rng.randint(0, 2)) for c in metros for d in range(1, 29) if rng.random() < 0.35]
    bad = {(d, c): h for c, d, h in days if h > 0}
    label = {n: n for n in bad}
    changed = True
    while changed:
        changed = False
        for d, c in bad:
            for e, f in bad:
                near = d == e and metros[c] and metros[f] and _km(metros[c], metros[f]) <= 150
                if (near or (c == f and abs(d - e) == 1)) and label[e, f] < label[d, c]:
                    label[d, c], changed = label[e, f], True
    want = set()
    for first in set(label.values()):
        group = [n for n in bad if label[n] == first]
        want.add((*first, max(d for d, _ in group), len({c for _, c in group}), len(group), sum(bad[n] for n in group)))
    day_rows = spark.createDataFrame([(c, f"2024-02-{d:02}", h) for c, d, h in days], "msa_code string, d string, hours_mean_above_aqi_threshold long")
    got = regional_bad_air_events(
        day_rows.selectExpr("msa_code", "CAST(d AS date) AS observed_date", "hours_mean_above_aqi_threshold"),
        spark.createDataFrame(list(metros.items()), "msa_code string, msa_centroid struct<longitude:double,latitude:double>")).collect()
    assert {(r.start_date.day, r.start_msa_code, r.end_date.day, r.metros, r.metro_days, r.bad_hours) for r in got} == want
    assert len(got) == len(want)
