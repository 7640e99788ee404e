-- Hours of bad air a day at every geohash cell near a site, by comparing each site with all cells (DuckDB dialect).
-- reads: site_hours, site_dimension
WITH h AS (SELECT DISTINCT site_id, observed_at, observed_date, observed_aqi FROM site_hours),
d AS (SELECT site_id, observed_date, count(*) FILTER (observed_aqi > 90) AS hours FROM h
      GROUP BY ALL HAVING count(observed_aqi) > 0),
s AS (SELECT DISTINCT site_id, geo.longitude AS lon, geo.latitude AS lat FROM site_dimension
      WHERE abs(geo.longitude) <= 180 AND abs(geo.latitude) <= 90 AND (geo.longitude <> 0 OR geo.latitude <> 0)),
r AS (SELECT range AS cy, (range + 0.5) * 180 / 4096 - 90 AS clat FROM range(4096)),
c AS (SELECT range AS cx, (range + 0.5) * 360 / 8192 - 180 AS clon FROM range(8192)),
p AS (SELECT site_id, cx, cy, clon, clat,
             2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(clat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(clat)) * pow(sin(radians(clon - lon) / 2), 2)))) AS km
      FROM s JOIN r ON abs(clat - lat) < 0.3 CROSS JOIN c WHERE km <= 25),
e AS (SELECT cx, cy, clon, clat, observed_date, sum(hours / (1 + km * km)) / sum(1 / (1 + km * km)) AS hours,
             list(site_id) AS ids
      FROM p JOIN d USING (site_id) GROUP BY ALL),
m AS (SELECT cx, cy, clon, clat, len(list_distinct(flatten(list(ids)))) AS sites, count(*) AS days, avg(hours) AS mean
      FROM e GROUP BY ALL),
b AS (SELECT *, list_transform(range(25), lambda i: CASE WHEN i % 2 = 0 THEN (cx >> (12 - i // 2)) & 1
                                                         ELSE (cy >> (11 - i // 2)) & 1 END) AS bits FROM m)
SELECT array_to_string(list_transform(range(5), lambda k: substr('0123456789bcdefghjkmnpqrstuvwxyz',
         (1 + 16 * bits[5 * k + 1] + 8 * bits[5 * k + 2] + 4 * bits[5 * k + 3] + 2 * bits[5 * k + 4] + bits[5 * k + 5])::BIGINT, 1)), '') AS cell,
       clon AS longitude, clat AS latitude, sites::BIGINT AS sites, days::BIGINT AS days, mean AS bad_hours_per_day
FROM b
