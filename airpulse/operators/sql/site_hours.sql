-- Site-hour facts, flattened to their scalar columns (DuckDB dialect; reads clean_readings,
-- site_dimension). One row per site-hour and matching site record.
WITH h AS (
  SELECT observed_at, observed_date, site_id, max(observed_aqi) AS observed_aqi,
         count(*) AS readings
  FROM clean_readings GROUP BY observed_at, observed_date, site_id
)
SELECT md5(concat_ws('-', coalesce(h.site_id, ''),
                     coalesce(strftime(h.observed_at, '%Y-%m-%d %H:%M:%S') || '+00', ''))) AS id,
       h.observed_at, h.observed_date, h.site_id, h.observed_aqi, h.readings,
       d.site_name, d.data_source_agency, d.msa_code, d.msa_name, d.geo, d.elevation, d.country_code
FROM h JOIN site_dimension d ON h.site_id = d.site_id
