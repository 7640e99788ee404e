-- Clean readings of sites without a record (DuckDB dialect).
-- reads: clean_readings, site_dimension
SELECT site_id, count(*)::BIGINT AS readings, count(DISTINCT observed_at)::BIGINT AS site_hours,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM clean_readings r
WHERE NOT EXISTS (SELECT 1 FROM site_dimension d WHERE d.site_id = r.site_id)
GROUP BY 1
