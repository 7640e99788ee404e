-- Metros ranked by share of bad-air days (DuckDB dialect).
-- reads: metro_days_flat
WITH p AS (
  SELECT msa_code, min(msa_name) AS msa_name, count(*) AS days,
         sum(CASE WHEN hours_mean_above_aqi_threshold > 0 THEN 1 ELSE 0 END) AS bad_days,
         sum(hours_mean_above_aqi_threshold) AS bad_hours, avg(mean_observed_aqi) AS mean_daily_aqi
  FROM metro_days_flat GROUP BY 1
)
SELECT msa_code, msa_name, days::BIGINT AS days, bad_days::BIGINT AS bad_days, bad_days / days AS bad_day_share,
       bad_hours::BIGINT AS bad_hours, mean_daily_aqi,
       rank() OVER (ORDER BY bad_days / days DESC, bad_hours DESC)::INTEGER AS rank
FROM p
