-- The hand-kept mapping, values unchanged (DuckDB dialect; reads site_msa_seed).
SELECT site_id, msa_code, msa_name FROM site_msa_seed
