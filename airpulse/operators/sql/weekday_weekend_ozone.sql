-- Weekday against weekend ozone AQI per metro (DuckDB dialect).
-- reads: metro_readings
SELECT msa_code,
       sum(CASE WHEN dayofweek(observed_date) NOT IN (0, 6) THEN 1 ELSE 0 END)::BIGINT AS weekday_n,
       sum(CASE WHEN dayofweek(observed_date) IN (0, 6) THEN 1 ELSE 0 END)::BIGINT AS weekend_n,
       avg(CASE WHEN dayofweek(observed_date) NOT IN (0, 6) THEN observed_aqi END) AS weekday_mean,
       avg(CASE WHEN dayofweek(observed_date) IN (0, 6) THEN observed_aqi END) AS weekend_mean,
       avg(CASE WHEN dayofweek(observed_date) IN (0, 6) THEN observed_aqi END)
         - avg(CASE WHEN dayofweek(observed_date) NOT IN (0, 6) THEN observed_aqi END) AS weekend_minus_weekday
FROM metro_readings WHERE parameter_name = 'OZONE' AND observed_aqi IS NOT NULL GROUP BY 1
