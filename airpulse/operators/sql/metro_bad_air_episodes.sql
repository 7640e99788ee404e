-- Runs of consecutive bad-air hours per metro (DuckDB dialect).
-- reads: metro_hours
WITH b AS (
  SELECT *, epoch(observed_at) / 3600 - row_number() OVER (PARTITION BY msa_code ORDER BY observed_at) AS g
  FROM metro_hours WHERE mean_observed_aqi > 90
)
SELECT msa_code, min(observed_at) AS start_at, max(observed_at) AS end_at, count(*)::BIGINT AS hours,
       max(mean_observed_aqi) AS peak_mean_aqi, max(max_observed_aqi) AS peak_max_aqi
FROM b GROUP BY msa_code, g
