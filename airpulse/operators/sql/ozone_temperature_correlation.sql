-- Ozone against temperature per metro and month (DuckDB dialect).
-- reads: clean_readings, site_dimension
WITH p AS (
  SELECT o.site_id, o.observed_at, o.observed_date, o.observed_value AS x, t.observed_value AS y
  FROM clean_readings o JOIN clean_readings t ON o.site_id = t.site_id AND o.observed_at = t.observed_at
  WHERE o.parameter_name = 'OZONE' AND o.reporting_units = 'PPB' AND o.observed_value IS NOT NULL
    AND t.parameter_name = 'TEMP' AND t.observed_value IS NOT NULL
), m AS (
  SELECT d.msa_code, CAST(date_trunc('month', p.observed_date) AS DATE) AS month, x, y
  FROM p JOIN site_dimension d ON p.site_id = d.site_id WHERE d.msa_name IS NOT NULL
)
SELECT msa_code, month, count(*)::BIGINT AS n, avg(x) AS mean_ozone, avg(y) AS mean_temp,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM m GROUP BY 1, 2
