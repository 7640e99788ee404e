-- Per-day cleaning funnel (DuckDB dialect).
-- reads: clean_readings, site_dimension
WITH raw AS (
  SELECT CAST(observed_at AS DATE) AS observed_date, count(*) AS raw_rows,
         sum(CASE WHEN (value >= 0 AND NOT isnan(value)) OR parameter_name = 'TEMP' THEN 0 ELSE 1 END) AS invalid_rows
  FROM readings GROUP BY 1
), known AS (SELECT DISTINCT site_id FROM site_dimension WHERE site_id IS NOT NULL),
c AS (
  SELECT r.observed_date, count(*) AS clean_rows,
         sum(CASE WHEN k.site_id IS NULL THEN 1 ELSE 0 END) AS unknown_site_rows,
         count(DISTINCT CASE WHEN k.site_id IS NOT NULL THEN (r.site_id, r.observed_at) END) AS site_hours
  FROM clean_readings r LEFT JOIN known k ON r.site_id = k.site_id GROUP BY 1
)
SELECT raw.observed_date, raw.raw_rows::BIGINT AS raw_rows, raw.invalid_rows::BIGINT AS invalid_rows,
       (raw.raw_rows - raw.invalid_rows - coalesce(c.clean_rows, 0))::BIGINT AS duplicate_rows,
       coalesce(c.clean_rows, 0)::BIGINT AS clean_rows, coalesce(c.unknown_site_rows, 0)::BIGINT AS unknown_site_rows,
       coalesce(c.site_hours, 0)::BIGINT AS site_hours
FROM raw LEFT JOIN c ON raw.observed_date = c.observed_date
