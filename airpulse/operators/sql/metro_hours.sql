-- Hourly AQI per metro (DuckDB dialect; reads site_hours).
SELECT msa_code, observed_at, observed_date, avg(observed_aqi) AS mean_observed_aqi,
       max(observed_aqi) AS max_observed_aqi, count(*)::BIGINT AS number_of_sites
FROM site_hours WHERE msa_name IS NOT NULL
GROUP BY msa_code, observed_at, observed_date
