-- Daily AQI per site (DuckDB dialect).
-- reads: site_hours
WITH h AS (SELECT DISTINCT site_id, observed_at, observed_date, observed_aqi FROM site_hours)
SELECT site_id, observed_date, count(*)::BIGINT AS site_hours, count(observed_aqi)::BIGINT AS scored_hours,
       max(observed_aqi) AS max_aqi, avg(observed_aqi) AS mean_aqi,
       sum(CASE WHEN observed_aqi > 90 THEN 1 ELSE 0 END)::BIGINT AS hours_above_90
FROM h GROUP BY site_id, observed_date
