-- Current record of each site (DuckDB dialect; reads clean_site_snapshots, site_mapping).
-- The geohash uses 20 longitude and 20 latitude bits interleaved, longitude first.
WITH latest AS (
  SELECT * FROM clean_site_snapshots
  WHERE observed_date IS NOT NULL AND parameter_name IS NOT NULL AND site_name IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND country_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY observed_date DESC, parameter_name) = 1
), q AS (
  SELECT l.*, m.msa_code AS seed_code, m.msa_name AS seed_name,
         least(greatest(floor((longitude + 180.0) / 360.0 * 1048576)::BIGINT, 0), 1048575) AS qx,
         least(greatest(floor((latitude + 90.0) / 180.0 * 1048576)::BIGINT, 0), 1048575) AS qy
  FROM latest l LEFT JOIN site_mapping m ON l.site_id = m.site_id
)
SELECT site_id, observed_date AS last_observed_date, site_name, data_source_id, data_source_agency,
       struct_pack(longitude := longitude, latitude := latitude) AS geo,
       elevation, epa_region, country_code,
       coalesce(msa_code, seed_code) AS msa_code, coalesce(msa_name, seed_name) AS msa_name,
       state_code, state_name, county_code, county_name,
       array_to_string(list_transform(range(8), lambda c:
         substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + (
             (CASE WHEN (5 * c) % 2 = 0 THEN (qx >> (19 - (5 * c) // 2)) ELSE (qy >> (19 - (5 * c) // 2)) END & 1) * 16
           + (CASE WHEN (5 * c + 1) % 2 = 0 THEN (qx >> (19 - (5 * c + 1) // 2)) ELSE (qy >> (19 - (5 * c + 1) // 2)) END & 1) * 8
           + (CASE WHEN (5 * c + 2) % 2 = 0 THEN (qx >> (19 - (5 * c + 2) // 2)) ELSE (qy >> (19 - (5 * c + 2) // 2)) END & 1) * 4
           + (CASE WHEN (5 * c + 3) % 2 = 0 THEN (qx >> (19 - (5 * c + 3) // 2)) ELSE (qy >> (19 - (5 * c + 3) // 2)) END & 1) * 2
           + (CASE WHEN (5 * c + 4) % 2 = 0 THEN (qx >> (19 - (5 * c + 4) // 2)) ELSE (qy >> (19 - (5 * c + 4) // 2)) END & 1)
         )::INTEGER, 1)), '') AS geohash
FROM q
