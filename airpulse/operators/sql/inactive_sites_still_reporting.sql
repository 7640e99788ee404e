-- Inactive sites that still report (DuckDB dialect).
-- reads: clean_readings
WITH last AS (
  SELECT site_id, max(observed_date) AS d FROM site_snapshots WHERE site_id IS NOT NULL GROUP BY 1
), inactive AS (
  SELECT DISTINCT l.site_id, l.d FROM last l JOIN site_snapshots s ON s.site_id = l.site_id AND s.observed_date = l.d
  WHERE s.status = 'Inactive'
)
SELECT i.site_id, i.d AS latest_snapshot_date, count(*)::BIGINT AS readings_after
FROM inactive i JOIN clean_readings r ON r.site_id = i.site_id AND r.observed_date > i.d
GROUP BY 1, 2
