-- Hours reported per site, parameter and day (DuckDB dialect).
-- reads: clean_readings
SELECT site_id, parameter_name, observed_date, count(observed_value)::BIGINT AS hours_reported,
       count(observed_value) / 24.0 AS completeness
FROM clean_readings GROUP BY 1, 2, 3
