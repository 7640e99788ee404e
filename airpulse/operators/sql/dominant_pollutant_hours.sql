-- Pollutant that sets each site-hour's AQI (DuckDB dialect).
-- reads: clean_readings
SELECT site_id, observed_at, parameter_name AS dominant_parameter, observed_aqi
FROM clean_readings WHERE observed_aqi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, observed_at ORDER BY observed_aqi DESC, parameter_name) = 1
