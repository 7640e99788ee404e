-- Exact rows and distinct sites per day, to bound the approximation (DuckDB dialect).
SELECT CAST(observed_at AS DATE) AS observed_date, count(*)::BIGINT AS rows,
       count(DISTINCT site_id)::DOUBLE AS exact_sites
FROM readings GROUP BY 1
