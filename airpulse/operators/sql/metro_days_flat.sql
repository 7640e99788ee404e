-- Day figures of the metro-day mart with the metro's name and centroid, threshold 90
-- (DuckDB dialect; reads metro_hours, metro_dimension).
SELECT h.msa_code, h.observed_date, avg(h.mean_observed_aqi) AS mean_observed_aqi,
       max(h.max_observed_aqi) AS max_observed_aqi, max(h.number_of_sites)::BIGINT AS number_of_sites,
       sum(CASE WHEN h.mean_observed_aqi > 90 THEN 1 ELSE 0 END)::BIGINT AS hours_mean_above_aqi_threshold,
       sum(CASE WHEN h.max_observed_aqi > 90 THEN 1 ELSE 0 END)::BIGINT AS hours_max_above_aqi_threshold,
       any_value(d.msa_name) AS msa_name, any_value(d.msa_centroid) AS msa_centroid,
       any_value(d.msa_centroid_geohash) AS msa_centroid_geohash
FROM metro_hours h JOIN metro_dimension d ON h.msa_code = d.msa_code
GROUP BY h.msa_code, h.observed_date
