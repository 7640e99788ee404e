-- Site-hours and AQI per 5-character geohash cell and day, keyed by the site's 8-character geohash
-- prefix (DuckDB dialect).
-- reads: site_hours, site_dimension
WITH h AS (SELECT DISTINCT s.site_id, s.observed_at, s.observed_date, s.observed_aqi, substr(d.geohash, 1, 5) AS cell
           FROM site_hours s JOIN (SELECT DISTINCT site_id, geohash FROM site_dimension) d ON s.site_id = d.site_id)
SELECT cell, observed_date, count(DISTINCT site_id)::BIGINT AS sites, count(*)::BIGINT AS site_hours,
       max(observed_aqi) AS max_aqi, avg(observed_aqi) AS mean_aqi
FROM h GROUP BY 1, 2
