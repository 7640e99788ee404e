-- Valid, unique, scored readings (DuckDB dialect; reads scored_readings).
SELECT md5(concat_ws('-', coalesce(strftime(observed_at, '%Y-%m-%d %H:%M:%S') || '+00', ''),
                     coalesce(site_id, ''), coalesce(parameter_name, ''))) AS id,
       observed_at, CAST(observed_at AS DATE) AS observed_date, site_id, site_name,
       data_source_agency, parameter_name, reporting_units, value AS observed_value, observed_aqi
FROM (
  SELECT observed_at, site_id, site_name, data_source_agency, parameter_name, reporting_units,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, observed_aqi
  FROM scored_readings
  WHERE (value >= 0 AND NOT isnan(value)) OR parameter_name = 'TEMP'
  QUALIFY row_number() OVER (
    PARTITION BY observed_at, site_id, parameter_name
    ORDER BY (CASE WHEN isnan(value) THEN NULL ELSE value END) DESC NULLS LAST,
             reporting_units ASC NULLS LAST, site_name ASC NULLS LAST,
             data_source_agency ASC NULLS LAST) = 1
) t
