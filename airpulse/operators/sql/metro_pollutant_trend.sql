-- Least-squares trend of pollutant daily means per metro (DuckDB dialect).
-- reads: metro_readings
WITH d AS (
  SELECT msa_code, parameter_name, observed_date, avg(observed_aqi) AS y
  FROM metro_readings WHERE observed_aqi IS NOT NULL GROUP BY 1, 2, 3
), f AS (
  SELECT *, min(observed_date) OVER (PARTITION BY msa_code, parameter_name) AS first_d FROM d
)
SELECT msa_code, parameter_name, count(*)::BIGINT AS n_days, min(observed_date) AS first_date,
       max(observed_date) AS last_date, avg(y) AS mean_daily_aqi,
       CASE WHEN count(*) >= 2 THEN 30.0 * regr_slope(y, (observed_date - first_d)::DOUBLE) END AS slope_per_30_days
FROM f GROUP BY 1, 2
