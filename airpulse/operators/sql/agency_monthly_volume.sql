-- Monthly raw volume per agency (DuckDB dialect).
SELECT data_source_agency, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*)::BIGINT AS rows,
       count(DISTINCT site_id)::BIGINT AS sites,
       sum(CASE WHEN (value >= 0 AND NOT isnan(value)) OR parameter_name = 'TEMP' THEN 0 ELSE 1 END)::BIGINT AS invalid_rows
FROM readings GROUP BY 1, 2
