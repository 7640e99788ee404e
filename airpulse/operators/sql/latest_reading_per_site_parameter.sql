-- Latest valued reading per site and parameter (DuckDB dialect).
-- reads: clean_readings
SELECT site_id, parameter_name, observed_at, reporting_units, observed_value, observed_aqi
FROM clean_readings WHERE observed_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, parameter_name ORDER BY observed_at DESC) = 1
