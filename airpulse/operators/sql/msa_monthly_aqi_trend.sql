-- Monthly trend per metro (DuckDB dialect).
-- reads: metro_days_flat
SELECT msa_code, CAST(date_trunc('month', observed_date) AS DATE) AS month, count(*)::BIGINT AS days,
       avg(mean_observed_aqi) AS mean_daily_aqi, max(max_observed_aqi) AS max_aqi,
       sum(CASE WHEN hours_mean_above_aqi_threshold > 0 THEN 1 ELSE 0 END)::BIGINT AS bad_air_days,
       sum(hours_mean_above_aqi_threshold)::BIGINT AS bad_air_hours
FROM metro_days_flat GROUP BY 1, 2
