-- Ozone trend per metro with and without the effect of temperature (DuckDB dialect).
-- reads: metro_readings
WITH d AS (
  SELECT msa_code, observed_date,
         avg(observed_aqi) FILTER (parameter_name = 'OZONE') AS o, avg(observed_value) FILTER (parameter_name = 'TEMP') AS w
  FROM metro_readings GROUP BY 1, 2
), c AS (
  SELECT msa_code, (observed_date - DATE '2020-01-01') - avg(observed_date - DATE '2020-01-01') OVER g AS t,
         o - avg(o) OVER g AS o, w - avg(w) OVER g AS w, max(w) OVER g - min(w) OVER g AS spread
  FROM d WHERE o IS NOT NULL AND w IS NOT NULL WINDOW g AS (PARTITION BY msa_code)
), s AS (
  SELECT msa_code, count(*) AS n, any_value(spread) AS spread, sum(t * t) AS tt, sum(w * w) AS ww, sum(t * w) AS tw, sum(t * o) AS t_o, sum(w * o) AS wo
  FROM c GROUP BY 1
), f AS (SELECT *, n >= 4 AND spread > 1e-9 AND tw * tw <= (1 - 1e-9) * tt * ww AS told_apart FROM s)
SELECT msa_code, n::BIGINT AS n_days, CASE WHEN n >= 2 THEN 30 * t_o / tt END AS plain_slope_per_30_days,
       CASE WHEN told_apart THEN 30 * (t_o * ww - wo * tw) / (tt * ww - tw * tw) END AS adjusted_slope_per_30_days,
       CASE WHEN told_apart THEN (wo * tt - t_o * tw) / (tt * ww - tw * tw) END AS aqi_per_degree
FROM f
