-- AQI by hour of day per metro (DuckDB dialect).
-- reads: metro_hours
SELECT msa_code, hour(observed_at)::INTEGER AS hour_of_day, count(mean_observed_aqi)::BIGINT AS hours,
       avg(mean_observed_aqi) AS mean_aqi, max(max_observed_aqi) AS max_aqi
FROM metro_hours GROUP BY 1, 2
