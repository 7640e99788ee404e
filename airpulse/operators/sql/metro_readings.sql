-- Clean readings once per metro record of their site (DuckDB dialect).
-- reads: clean_readings, site_dimension
SELECT r.*, d.msa_code
FROM clean_readings r JOIN site_dimension d ON r.site_id = d.site_id
WHERE d.msa_name IS NOT NULL
