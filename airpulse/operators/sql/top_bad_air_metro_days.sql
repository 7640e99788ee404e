-- The twenty metro-days with the most bad-air hours (DuckDB dialect).
-- reads: metro_days_flat
SELECT row_number() OVER (ORDER BY hours_mean_above_aqi_threshold DESC, max_observed_aqi DESC NULLS LAST,
                                   msa_code, observed_date)::INTEGER AS rank,
       msa_code, observed_date, hours_mean_above_aqi_threshold, hours_max_above_aqi_threshold,
       max_observed_aqi, msa_name
FROM metro_days_flat
ORDER BY rank LIMIT 20
