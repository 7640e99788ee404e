-- Parameter and unit pairs of the raw readings (DuckDB dialect).
SELECT parameter_name, reporting_units, count(*)::BIGINT AS readings, count(DISTINCT site_id)::BIGINT AS sites,
       min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS min_value,
       max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS max_value,
       coalesce((parameter_name = 'OZONE' AND (reporting_units IS NULL OR reporting_units = 'PPB'))
             OR (parameter_name IN ('PM2.5', 'PM10') AND (reporting_units IS NULL OR reporting_units = 'UG/M3')), false) AS scored
FROM readings GROUP BY 1, 2
