-- Bad-air hours per metro and day, threshold 90 (DuckDB dialect; reads metro_hours,
-- metro_dimension).
SELECT msa_code, observed_date, avg(mean_observed_aqi) AS mean_observed_aqi,
       max(max_observed_aqi) AS max_observed_aqi, max(number_of_sites)::BIGINT AS number_of_sites,
       sum(CASE WHEN mean_observed_aqi > 90 THEN 1 ELSE 0 END)::BIGINT AS hours_mean_above_aqi_threshold,
       sum(CASE WHEN max_observed_aqi > 90 THEN 1 ELSE 0 END)::BIGINT AS hours_max_above_aqi_threshold
FROM metro_hours
WHERE msa_code IN (SELECT msa_code FROM metro_dimension)
GROUP BY msa_code, observed_date
