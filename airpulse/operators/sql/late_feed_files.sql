-- Late hourly fetches: refetches of a path, or hours at or before the raw table's latest (DuckDB dialect).
WITH h AS (
  SELECT file_id, path, strptime(regexp_extract(path, 'HourlyData_(\d{10})\.dat$', 1), '%Y%m%d%H') AS file_hour, modified_at,
         row_number() OVER (PARTITION BY path ORDER BY modified_at, file_id) > 1 AS is_refetch
  FROM landing_files WHERE regexp_matches(path, 'HourlyData_\d{10}\.dat$')
)
SELECT file_id, path, file_hour, modified_at, is_refetch,
       coalesce(file_hour <= (SELECT max(observed_at) FROM readings), false) AS behind_mark
FROM h WHERE is_refetch OR coalesce(file_hour <= (SELECT max(observed_at) FROM readings), false)
