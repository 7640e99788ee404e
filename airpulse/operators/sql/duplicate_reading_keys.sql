-- Raw reading keys with several rows (DuckDB dialect).
SELECT observed_at, site_id, parameter_name, count(*)::BIGINT AS copies,
       count(DISTINCT CASE WHEN isnan(value) THEN NULL ELSE value END)::BIGINT AS distinct_values,
       (count(*) - count(DISTINCT (observed_at, site_id, site_name, gmt_offset, parameter_name,
                                   reporting_units, value, data_source_agency)))::BIGINT AS exact_repeats
FROM readings GROUP BY 1, 2, 3 HAVING count(*) >= 2
