-- Distinct reporting sites per metro-day (DuckDB dialect).
-- reads: site_hours
SELECT msa_code, observed_date, count(DISTINCT site_id)::BIGINT AS sites
FROM site_hours WHERE msa_name IS NOT NULL GROUP BY 1, 2
