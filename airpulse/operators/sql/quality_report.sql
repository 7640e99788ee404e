-- The 46 declared checks over the model tables (DuckDB dialect).
-- reads: clean_readings, clean_site_snapshots, site_mapping, site_dimension, metro_dimension, site_hours, metro_days_ids
SELECT 'clean_readings' AS table_name, 'unique' AS "check", 'id' AS column_name,
       (SELECT count(*) FROM (SELECT id FROM clean_readings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL SELECT 'clean_readings', 'not_null', 'id', (SELECT count(*) FROM clean_readings WHERE id IS NULL)
UNION ALL SELECT 'clean_readings', 'not_null', 'site_id', (SELECT count(*) FROM clean_readings WHERE site_id IS NULL)
UNION ALL SELECT 'clean_readings', 'not_null', 'parameter_name', (SELECT count(*) FROM clean_readings WHERE parameter_name IS NULL)
UNION ALL SELECT 'clean_readings', 'not_null', 'observed_value', (SELECT count(*) FROM clean_readings WHERE observed_value IS NULL)
UNION ALL SELECT 'clean_readings', 'not_null', 'observed_aqi', (SELECT count(*) FROM clean_readings WHERE parameter_name IN ('OZONE', 'PM2.5', 'PM10') AND observed_aqi IS NULL)
UNION ALL SELECT 'clean_readings', 'nonnegative', 'observed_value', (SELECT count(*) FROM clean_readings WHERE parameter_name <> 'TEMP' AND observed_value < 0)
UNION ALL SELECT 'clean_readings', 'expression', 'observed_aqi', (SELECT count(*) FROM clean_readings WHERE NOT (observed_aqi >= 0 AND observed_aqi <= 500))
UNION ALL SELECT 'clean_site_snapshots', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM clean_site_snapshots WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'clean_site_snapshots', 'not_null', 'id', (SELECT count(*) FROM clean_site_snapshots WHERE id IS NULL)
UNION ALL SELECT 'clean_site_snapshots', 'not_null', 'observed_date', (SELECT count(*) FROM clean_site_snapshots WHERE observed_date IS NULL)
UNION ALL SELECT 'clean_site_snapshots', 'not_null', 'parameter_name', (SELECT count(*) FROM clean_site_snapshots WHERE parameter_name IS NULL)
UNION ALL SELECT 'clean_site_snapshots', 'not_null', 'site_id', (SELECT count(*) FROM clean_site_snapshots WHERE site_id IS NULL)
UNION ALL SELECT 'clean_site_snapshots', 'not_null', 'latitude', (SELECT count(*) FROM clean_site_snapshots WHERE latitude IS NULL)
UNION ALL SELECT 'clean_site_snapshots', 'not_null', 'longitude', (SELECT count(*) FROM clean_site_snapshots WHERE longitude IS NULL)
UNION ALL SELECT 'site_mapping', 'unique', 'site_id', (SELECT count(*) FROM (SELECT site_id FROM site_mapping WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) > 1))
UNION ALL SELECT 'site_mapping', 'not_null', 'site_id', (SELECT count(*) FROM site_mapping WHERE site_id IS NULL)
UNION ALL SELECT 'site_mapping', 'not_null', 'msa_code', (SELECT count(*) FROM site_mapping WHERE msa_code IS NULL)
UNION ALL SELECT 'site_mapping', 'not_null', 'msa_name', (SELECT count(*) FROM site_mapping WHERE msa_name IS NULL)
UNION ALL SELECT 'site_dimension', 'unique', 'site_id', (SELECT count(*) FROM (SELECT site_id FROM site_dimension WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) > 1))
UNION ALL SELECT 'site_dimension', 'not_null', 'site_id', (SELECT count(*) FROM site_dimension WHERE site_id IS NULL)
UNION ALL SELECT 'site_dimension', 'not_null', 'site_name', (SELECT count(*) FROM site_dimension WHERE site_name IS NULL)
UNION ALL SELECT 'site_dimension', 'not_null', 'data_source_agency', (SELECT count(*) FROM site_dimension WHERE data_source_agency IS NULL)
UNION ALL SELECT 'site_dimension', 'not_null', 'msa_name', (SELECT count(*) FROM site_dimension WHERE msa_code IS NOT NULL AND msa_name IS NULL)
UNION ALL SELECT 'metro_dimension', 'unique', 'msa_code', (SELECT count(*) FROM (SELECT msa_code FROM metro_dimension WHERE msa_code IS NOT NULL GROUP BY msa_code HAVING count(*) > 1))
UNION ALL SELECT 'metro_dimension', 'not_null', 'msa_code', (SELECT count(*) FROM metro_dimension WHERE msa_code IS NULL)
UNION ALL SELECT 'metro_dimension', 'not_null', 'msa_name', (SELECT count(*) FROM metro_dimension WHERE msa_name IS NULL)
UNION ALL SELECT 'metro_dimension', 'not_null', 'msa_centroid', (SELECT count(*) FROM metro_dimension WHERE msa_centroid IS NULL)
UNION ALL SELECT 'metro_dimension', 'not_null', 'msa_centroid_geohash', (SELECT count(*) FROM metro_dimension WHERE msa_centroid_geohash IS NULL)
UNION ALL SELECT 'metro_dimension', 'not_null', 'msa_elevation', (SELECT count(*) FROM metro_dimension WHERE msa_elevation IS NULL)
UNION ALL SELECT 'site_hours', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM site_hours WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'site_hours', 'not_null', 'id', (SELECT count(*) FROM site_hours WHERE id IS NULL)
UNION ALL SELECT 'site_hours', 'not_null', 'site_id', (SELECT count(*) FROM site_hours WHERE site_id IS NULL)
UNION ALL SELECT 'site_hours', 'not_null', 'site_data.site_name', (SELECT count(*) FROM site_hours WHERE site_name IS NULL)
UNION ALL SELECT 'site_hours', 'not_null', 'site_data.data_source_agency', (SELECT count(*) FROM site_hours WHERE data_source_agency IS NULL)
UNION ALL SELECT 'site_hours', 'not_null', 'site_data.geo', (SELECT count(*) FROM site_hours WHERE geo IS NULL)
UNION ALL SELECT 'site_hours', 'not_null', 'site_data.elevation', (SELECT count(*) FROM site_hours WHERE elevation IS NULL)
UNION ALL SELECT 'site_hours', 'not_null', 'site_data.country_code', (SELECT count(*) FROM site_hours WHERE country_code IS NULL)
UNION ALL SELECT 'metro_days', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM metro_days_ids WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'metro_days', 'not_null', 'id', (SELECT count(*) FROM metro_days_ids WHERE id IS NULL)
UNION ALL SELECT 'metro_days', 'not_null', 'msa_name', (SELECT count(*) FROM metro_days_ids WHERE msa_name IS NULL)
UNION ALL SELECT 'metro_days', 'not_null', 'observed_date', (SELECT count(*) FROM metro_days_ids WHERE observed_date IS NULL)
UNION ALL SELECT 'metro_days', 'not_null', 'msa_centroid', (SELECT count(*) FROM metro_days_ids WHERE msa_centroid IS NULL)
UNION ALL SELECT 'metro_days', 'not_null', 'msa_centroid_geohash', (SELECT count(*) FROM metro_days_ids WHERE msa_centroid_geohash IS NULL)
UNION ALL SELECT 'metro_days', 'not_null', 'hours_mean_above_aqi_threshold', (SELECT count(*) FROM metro_days_ids WHERE hours_mean_above_aqi_threshold IS NULL)
UNION ALL SELECT 'metro_days', 'not_null', 'hours_max_above_aqi_threshold', (SELECT count(*) FROM metro_days_ids WHERE hours_max_above_aqi_threshold IS NULL)
