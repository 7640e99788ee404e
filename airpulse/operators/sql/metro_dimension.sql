-- One record per metro code (DuckDB dialect; reads site_dimension).
-- The centroid geohash uses 15 longitude and 15 latitude bits.
WITH s AS (
  SELECT msa_code, min(msa_name) AS msa_name,
         sum(cos(radians(geo.latitude)) * cos(radians(geo.longitude))) AS x,
         sum(cos(radians(geo.latitude)) * sin(radians(geo.longitude))) AS y,
         sum(sin(radians(geo.latitude))) AS z,
         avg(elevation) AS msa_elevation
  FROM site_dimension WHERE msa_code IS NOT NULL GROUP BY msa_code
), c AS (
  SELECT *, CASE WHEN abs(x) <= 1e-12 AND abs(y) <= 1e-12 AND abs(z) <= 1e-12 THEN NULL
                 ELSE degrees(atan2(y, x)) END AS lon,
            CASE WHEN abs(x) <= 1e-12 AND abs(y) <= 1e-12 AND abs(z) <= 1e-12 THEN NULL
                 ELSE degrees(atan2(z, sqrt(x * x + y * y))) END AS lat
  FROM s
), q AS (
  SELECT *, least(greatest(floor((lon + 180.0) / 360.0 * 32768)::BIGINT, 0), 32767) AS qx,
            least(greatest(floor((lat + 90.0) / 180.0 * 32768)::BIGINT, 0), 32767) AS qy
  FROM c
)
SELECT msa_code, msa_name,
       CASE WHEN lon IS NULL THEN NULL ELSE struct_pack(longitude := lon, latitude := lat) END AS msa_centroid,
       CASE WHEN lon IS NULL THEN NULL ELSE array_to_string(list_transform(range(6), lambda c:
         substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + (
             (CASE WHEN (5 * c) % 2 = 0 THEN (qx >> (14 - (5 * c) // 2)) ELSE (qy >> (14 - (5 * c) // 2)) END & 1) * 16
           + (CASE WHEN (5 * c + 1) % 2 = 0 THEN (qx >> (14 - (5 * c + 1) // 2)) ELSE (qy >> (14 - (5 * c + 1) // 2)) END & 1) * 8
           + (CASE WHEN (5 * c + 2) % 2 = 0 THEN (qx >> (14 - (5 * c + 2) // 2)) ELSE (qy >> (14 - (5 * c + 2) // 2)) END & 1) * 4
           + (CASE WHEN (5 * c + 3) % 2 = 0 THEN (qx >> (14 - (5 * c + 3) // 2)) ELSE (qy >> (14 - (5 * c + 3) // 2)) END & 1) * 2
           + (CASE WHEN (5 * c + 4) % 2 = 0 THEN (qx >> (14 - (5 * c + 4) // 2)) ELSE (qy >> (14 - (5 * c + 4) // 2)) END & 1)
         )::INTEGER, 1)), '') END AS msa_centroid_geohash,
       msa_elevation
FROM q
