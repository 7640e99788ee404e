-- Unique, typed daily site rows (DuckDB dialect; reads site_snapshots).
SELECT md5(concat_ws('-', coalesce(strftime(observed_date, '%Y-%m-%d'), ''), coalesce(site_id, ''),
                     coalesce(parameter_name, ''))) AS id,
       observed_date, parameter_name, site_id, site_name, data_source_id, data_source_agency,
       latitude, longitude,
       CASE WHEN regexp_full_match(elevation, '\s*[+-]?\d+(\.\d+)?\s*')
            THEN TRY_CAST(trim(elevation) AS DOUBLE) END AS elevation,
       epa_region,
       coalesce(country_code, CASE WHEN data_source_id = 'MOE' THEN 'JP' END) AS country_code,
       msa_code,
       regexp_replace(msa_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS msa_name,
       state_code, state_name, county_code, county_name
FROM site_snapshots
QUALIFY row_number() OVER (
  PARTITION BY observed_date, site_id, parameter_name
  ORDER BY site_id NULLS LAST, parameter_name NULLS LAST, site_code NULLS LAST,
           site_name NULLS LAST, status NULLS LAST, data_source_id NULLS LAST,
           data_source_agency NULLS LAST, epa_region NULLS LAST, latitude NULLS LAST,
           longitude NULLS LAST, elevation NULLS LAST, gmt_offset NULLS LAST,
           country_code NULLS LAST, blank1 NULLS LAST, blank2 NULLS LAST, msa_code NULLS LAST,
           msa_name NULLS LAST, state_code NULLS LAST, state_name NULLS LAST,
           county_code NULLS LAST, county_name NULLS LAST) = 1
