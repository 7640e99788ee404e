-- Daily stats of every parameter per site (DuckDB dialect).
-- reads: clean_readings
SELECT site_id, parameter_name, observed_date, count(*)::BIGINT AS readings,
       count(observed_value)::BIGINT AS valued, min(observed_value) AS min_value,
       max(observed_value) AS max_value, avg(observed_value) AS mean_value,
       min(reporting_units) AS units, count(DISTINCT reporting_units)::BIGINT AS unit_kinds
FROM clean_readings GROUP BY 1, 2, 3
