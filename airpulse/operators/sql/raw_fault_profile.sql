-- Counts of raw faults (DuckDB dialect).
WITH r AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
                  parameter_name IN ('OZONE', 'PM2.5', 'PM10') AS pol,
                  CASE WHEN parameter_name = 'OZONE' THEN 'PPB' ELSE 'UG/M3' END AS own
           FROM readings)
SELECT 'negative_non_temp' AS fault, sum(CASE WHEN v < 0 AND (parameter_name IS NULL OR parameter_name <> 'TEMP') THEN 1 ELSE 0 END)::BIGINT AS failures FROM r
UNION ALL SELECT 'negative_temp', sum(CASE WHEN parameter_name = 'TEMP' AND v < 0 THEN 1 ELSE 0 END)::BIGINT FROM r
UNION ALL SELECT 'null_temp', sum(CASE WHEN parameter_name = 'TEMP' AND v IS NULL THEN 1 ELSE 0 END)::BIGINT FROM r
UNION ALL SELECT 'nan_values', sum(CASE WHEN isnan(value) THEN 1 ELSE 0 END)::BIGINT FROM r
UNION ALL SELECT 'wrong_unit', sum(CASE WHEN pol AND v >= 0 AND reporting_units IS NOT NULL AND reporting_units <> own THEN 1 ELSE 0 END)::BIGINT FROM r
UNION ALL SELECT 'null_unit', sum(CASE WHEN pol AND v >= 0 AND reporting_units IS NULL THEN 1 ELSE 0 END)::BIGINT FROM r
UNION ALL SELECT 'pollutant_above_604', sum(CASE WHEN pol AND v > 604 THEN 1 ELSE 0 END)::BIGINT FROM r
UNION ALL SELECT 'duplicated_reading_keys', count(*)::BIGINT FROM (
  SELECT 1 FROM readings GROUP BY observed_at, site_id, parameter_name HAVING count(*) >= 2)
UNION ALL SELECT 'readings_unknown_site', count(*)::BIGINT FROM readings r
  WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM site_snapshots WHERE site_id IS NOT NULL)
UNION ALL SELECT 'duplicated_site_keys', count(*)::BIGINT FROM (
  SELECT 1 FROM site_snapshots GROUP BY observed_date, site_id, parameter_name HAVING count(*) >= 2)
UNION ALL SELECT 'moe_no_country', sum(CASE WHEN data_source_id = 'MOE' AND country_code IS NULL THEN 1 ELSE 0 END)::BIGINT FROM site_snapshots
