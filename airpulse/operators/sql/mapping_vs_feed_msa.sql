-- Mapping rows against the feed's own metro (DuckDB dialect).
-- reads: clean_site_snapshots
WITH latest AS (
  SELECT * FROM clean_site_snapshots
  WHERE observed_date IS NOT NULL AND parameter_name IS NOT NULL AND site_name IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND country_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY observed_date DESC, parameter_name) = 1
)
SELECT m.site_id, m.msa_code AS seed_msa_code, m.msa_name AS seed_msa_name,
       l.msa_code AS feed_msa_code, l.msa_name AS feed_msa_name,
       CASE WHEN l.site_id IS NULL THEN 'unknown_site' WHEN l.msa_code IS NULL THEN 'fills_gap'
            WHEN l.msa_code = m.msa_code THEN 'agrees' ELSE 'overridden' END AS outcome
FROM site_msa_seed m LEFT JOIN latest l ON m.site_id = l.site_id
