-- Longest run of bad-air days per metro (DuckDB dialect).
-- reads: metro_days_flat
WITH b AS (
  SELECT msa_code, observed_date,
         observed_date - CAST(row_number() OVER (PARTITION BY msa_code ORDER BY observed_date) AS INTEGER) AS g
  FROM metro_days_flat WHERE hours_mean_above_aqi_threshold > 0
), runs AS (SELECT msa_code, g, count(*) AS len, min(observed_date) AS start FROM b GROUP BY 1, 2),
best AS (SELECT msa_code, len, start, sum(len) OVER (PARTITION BY msa_code) AS bad FROM runs
         QUALIFY row_number() OVER (PARTITION BY msa_code ORDER BY len DESC, start) = 1)
SELECT m.msa_code, coalesce(b.bad, 0)::BIGINT AS bad_days, coalesce(b.len, 0)::BIGINT AS longest_streak_days,
       b.start AS streak_start
FROM (SELECT DISTINCT msa_code FROM metro_days_flat) m LEFT JOIN best b ON m.msa_code = b.msa_code
