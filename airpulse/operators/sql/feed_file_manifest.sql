-- Expected feed files of region r000 for 2024-04-01 to 2024-04-03 and their fetches (DuckDB dialect).
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-04-01', DATE '2024-04-03', INTERVAL 1 DAY)) AS DATE) AS file_date),
e AS (
  SELECT 'airfeed/r000/' || strftime(file_date, '%Y') || '/' || strftime(file_date, '%Y%m%d') || '/HourlyData_'
           || strftime(file_date, '%Y%m%d') || lpad(CAST(h AS VARCHAR), 2, '0') || '.dat' AS path,
         'hourly' AS kind, file_date, h::INTEGER AS file_hour
  FROM d, range(24) t(h)
  UNION ALL
  SELECT 'airfeed/r000/' || strftime(file_date, '%Y') || '/' || strftime(file_date, '%Y%m%d') || '/monitoring_site_locations.dat',
         'site', file_date, NULL::INTEGER FROM d
)
SELECT e.path, e.kind, e.file_date, e.file_hour, count(l.file_id)::BIGINT AS fetches, max(l.modified_at) AS latest_fetch_at
FROM e LEFT JOIN landing_files l ON l.path = e.path
GROUP BY 1, 2, 3, 4
