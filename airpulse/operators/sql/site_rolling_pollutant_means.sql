-- Trailing 8-hour ozone and 24-hour particulate means (DuckDB dialect).
-- reads: clean_readings
SELECT a.site_id, a.parameter_name, a.observed_at, avg(b.observed_value) AS rolling_mean,
       count(b.observed_value)::BIGINT AS readings
FROM clean_readings a JOIN clean_readings b
  ON a.site_id = b.site_id AND a.parameter_name = b.parameter_name
 AND b.observed_at <= a.observed_at
 AND b.observed_at > a.observed_at - CASE WHEN a.parameter_name = 'OZONE' THEN INTERVAL 8 HOUR ELSE INTERVAL 24 HOUR END
WHERE a.site_id IS NOT NULL AND a.observed_aqi IS NOT NULL AND b.observed_aqi IS NOT NULL
GROUP BY 1, 2, 3
