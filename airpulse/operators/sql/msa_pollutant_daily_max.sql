-- Worst AQI per pollutant, metro and day (DuckDB dialect).
-- reads: metro_readings
SELECT msa_code, observed_date, parameter_name, max(observed_aqi) AS max_aqi, count(*)::BIGINT AS scored_readings
FROM metro_readings WHERE observed_aqi IS NOT NULL GROUP BY 1, 2, 3
