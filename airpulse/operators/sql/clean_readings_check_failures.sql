-- Clean readings rows failing a declared check (DuckDB dialect).
-- reads: clean_readings
SELECT id, 'not_null' AS "check", 'id' AS column_name, observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE id IS NULL
UNION ALL SELECT id, 'not_null', 'site_id', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE site_id IS NULL
UNION ALL SELECT id, 'not_null', 'parameter_name', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE parameter_name IS NULL
UNION ALL SELECT id, 'not_null', 'observed_value', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE observed_value IS NULL
UNION ALL SELECT id, 'not_null', 'observed_aqi', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE parameter_name IN ('OZONE', 'PM2.5', 'PM10') AND observed_aqi IS NULL
UNION ALL SELECT id, 'nonnegative', 'observed_value', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE parameter_name <> 'TEMP' AND observed_value < 0
UNION ALL SELECT id, 'expression', 'observed_aqi', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings WHERE NOT (observed_aqi >= 0 AND observed_aqi <= 500)
UNION ALL SELECT id, 'unique', 'id', observed_at, site_id, parameter_name, observed_value, observed_aqi FROM clean_readings
  WHERE id IN (SELECT id FROM clean_readings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
