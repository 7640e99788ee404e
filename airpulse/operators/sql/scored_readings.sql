-- Every raw reading, all raw columns, with its AQI (DuckDB dialect).
SELECT *,
       CASE
         WHEN value IS NULL OR isnan(value) OR value < 0 THEN NULL
         WHEN parameter_name = 'OZONE' AND (reporting_units IS NULL OR reporting_units = 'PPB') THEN
           CASE WHEN value <= 54 THEN round((50.0 - 0.0) / (54.0 - 0.0) * (value - 0.0) + 0.0)
                WHEN value <= 70 THEN round((100.0 - 50.0) / (70.0 - 54.0) * (value - 54.0) + 50.0)
                WHEN value <= 85 THEN round((150.0 - 100.0) / (85.0 - 70.0) * (value - 70.0) + 100.0)
                WHEN value <= 105 THEN round((200.0 - 150.0) / (105.0 - 85.0) * (value - 85.0) + 150.0)
                WHEN value <= 200 THEN round((300.0 - 200.0) / (200.0 - 105.0) * (value - 105.0) + 200.0)
                WHEN value <= 400 THEN round((500.0 - 300.0) / (400.0 - 200.0) * (value - 200.0) + 300.0)
                ELSE 500.0 END
         WHEN parameter_name = 'PM2.5' AND (reporting_units IS NULL OR reporting_units = 'UG/M3') THEN
           CASE WHEN value <= 12 THEN round((50.0 - 0.0) / (12.0 - 0.0) * (value - 0.0) + 0.0)
                WHEN value <= 35.4 THEN round((100.0 - 50.0) / (35.4 - 12.0) * (value - 12.0) + 50.0)
                WHEN value <= 55.4 THEN round((150.0 - 100.0) / (55.4 - 35.4) * (value - 35.4) + 100.0)
                WHEN value <= 150.4 THEN round((200.0 - 150.0) / (150.4 - 55.4) * (value - 55.4) + 150.0)
                WHEN value <= 250.4 THEN round((300.0 - 200.0) / (250.4 - 150.4) * (value - 150.4) + 200.0)
                WHEN value <= 500.4 THEN round((500.0 - 300.0) / (500.4 - 250.4) * (value - 250.4) + 300.0)
                ELSE 500.0 END
         WHEN parameter_name = 'PM10' AND (reporting_units IS NULL OR reporting_units = 'UG/M3') THEN
           CASE WHEN value <= 54 THEN round((50.0 - 0.0) / (54.0 - 0.0) * (value - 0.0) + 0.0)
                WHEN value <= 154 THEN round((100.0 - 50.0) / (154.0 - 54.0) * (value - 54.0) + 50.0)
                WHEN value <= 254 THEN round((150.0 - 100.0) / (254.0 - 154.0) * (value - 154.0) + 100.0)
                WHEN value <= 354 THEN round((200.0 - 150.0) / (354.0 - 254.0) * (value - 254.0) + 150.0)
                WHEN value <= 424 THEN round((300.0 - 200.0) / (424.0 - 354.0) * (value - 354.0) + 200.0)
                WHEN value <= 604 THEN round((500.0 - 300.0) / (604.0 - 424.0) * (value - 424.0) + 300.0)
                ELSE 500.0 END
         ELSE NULL
       END::DOUBLE AS observed_aqi
FROM readings
