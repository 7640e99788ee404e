-- The reading that set each metro-day's worst AQI (DuckDB dialect).
-- reads: metro_readings, metro_days_flat
WITH c AS (
  SELECT d.msa_code, d.observed_date, d.max_observed_aqi, r.observed_at, r.site_id, r.parameter_name, r.observed_value
  FROM metro_days_flat d JOIN metro_readings r
    ON r.msa_code = d.msa_code AND r.observed_date = d.observed_date AND r.observed_aqi = d.max_observed_aqi
  WHERE d.max_observed_aqi IS NOT NULL
)
SELECT msa_code, observed_date, max_observed_aqi,
       arg_min(observed_at, (observed_at, site_id, parameter_name)) AS peak_at,
       arg_min(site_id, (observed_at, site_id, parameter_name)) AS peak_site_id,
       arg_min(parameter_name, (observed_at, site_id, parameter_name)) AS peak_parameter,
       arg_min(observed_value, (observed_at, site_id, parameter_name, observed_value)) AS peak_value,
       count(*)::BIGINT AS tied_readings
FROM c GROUP BY 1, 2, 3
