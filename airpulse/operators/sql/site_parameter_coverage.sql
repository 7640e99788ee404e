-- Listed against reported parameters per site (DuckDB dialect).
-- reads: clean_readings, clean_site_snapshots
WITH last AS (
  SELECT site_id, max(observed_date) AS d FROM clean_site_snapshots WHERE site_id IS NOT NULL GROUP BY 1
), listed AS (
  SELECT DISTINCT s.site_id, s.parameter_name FROM clean_site_snapshots s JOIN last l
    ON s.site_id = l.site_id AND s.observed_date = l.d WHERE s.parameter_name IS NOT NULL
), reported AS (
  SELECT site_id, parameter_name, count(*) AS n, max(observed_at) AS t FROM clean_readings
  WHERE site_id IS NOT NULL AND parameter_name IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(l.site_id, r.site_id) AS site_id, coalesce(l.parameter_name, r.parameter_name) AS parameter_name,
       l.site_id IS NOT NULL AS listed, coalesce(r.n, 0)::BIGINT AS readings, r.t AS last_observed_at
FROM listed l FULL OUTER JOIN reported r ON l.site_id = r.site_id AND l.parameter_name = r.parameter_name
