-- Gaps in each site's hourly reporting (DuckDB dialect).
-- reads: clean_readings
WITH h AS (
  SELECT DISTINCT site_id, parameter_name, observed_at FROM clean_readings WHERE site_id IS NOT NULL
), s AS (
  SELECT *, lag(observed_at) OVER (PARTITION BY site_id, parameter_name ORDER BY observed_at) AS prev FROM h
)
SELECT site_id, parameter_name, prev + INTERVAL 1 HOUR AS gap_start, observed_at - INTERVAL 1 HOUR AS gap_end,
       (date_diff('hour', prev, observed_at) - 1)::BIGINT AS missing_hours
FROM s WHERE observed_at - prev > INTERVAL 1 HOUR
