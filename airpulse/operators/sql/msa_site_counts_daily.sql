-- Sites and site-hours behind each metro-day (DuckDB dialect).
-- reads: site_hours
WITH m AS (SELECT msa_code, observed_date, observed_at, site_id FROM site_hours WHERE msa_name IS NOT NULL),
peak AS (SELECT msa_code, observed_date, max(n) AS p FROM (
  SELECT msa_code, observed_date, observed_at, count(*) AS n FROM m GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT m.msa_code, m.observed_date, count(DISTINCT m.site_id)::BIGINT AS distinct_sites,
       count(DISTINCT (m.site_id, m.observed_at))::BIGINT AS site_hours, any_value(p.p)::BIGINT AS peak_hourly_sites
FROM m JOIN peak p ON m.msa_code IS NOT DISTINCT FROM p.msa_code AND m.observed_date = p.observed_date
GROUP BY 1, 2
