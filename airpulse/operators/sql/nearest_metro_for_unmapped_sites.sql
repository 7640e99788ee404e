-- Nearest metro centroid for sites without a metro, by brute force (DuckDB dialect).
-- reads: site_dimension, metro_dimension
WITH s AS (SELECT DISTINCT site_id, geo.longitude AS lon, geo.latitude AS lat FROM site_dimension
           WHERE msa_code IS NULL AND geo IS NOT NULL),
m AS (SELECT msa_code, msa_centroid.longitude AS lon, msa_centroid.latitude AS lat FROM metro_dimension
      WHERE msa_centroid IS NOT NULL),
d AS (SELECT s.site_id, m.msa_code,
             2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(m.lat) - radians(s.lat)) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(m.lat)) * pow(sin((radians(m.lon) - radians(s.lon)) / 2), 2)))) AS km
      FROM s, m)
SELECT site_id, msa_code, km AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY km, msa_code) = 1
