-- Metro days with their row id, name and centroid (DuckDB dialect).
-- reads: metro_days_flat
SELECT md5(concat_ws('-', coalesce(msa_name, ''), coalesce(strftime(observed_date, '%Y-%m-%d'), ''))) AS id, *
FROM metro_days_flat
