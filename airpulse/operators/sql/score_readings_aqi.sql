-- AQI of every raw reading, repeats kept (DuckDB dialect; reads scored_readings).
SELECT observed_at, site_id, parameter_name, reporting_units, value, observed_aqi
FROM scored_readings
