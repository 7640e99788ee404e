-- Pollutant AQI side by side per site-hour (DuckDB dialect).
-- reads: clean_readings
SELECT site_id, observed_at,
       max(CASE WHEN parameter_name = 'OZONE' THEN observed_aqi END) AS ozone_aqi,
       max(CASE WHEN parameter_name = 'PM2.5' THEN observed_aqi END) AS pm25_aqi,
       max(CASE WHEN parameter_name = 'PM10' THEN observed_aqi END) AS pm10_aqi,
       greatest(max(CASE WHEN parameter_name = 'OZONE' THEN observed_aqi END),
                max(CASE WHEN parameter_name = 'PM2.5' THEN observed_aqi END),
                max(CASE WHEN parameter_name = 'PM10' THEN observed_aqi END)) AS max_aqi
FROM clean_readings
WHERE site_id IS NOT NULL AND parameter_name IN ('OZONE', 'PM2.5', 'PM10')
GROUP BY 1, 2
