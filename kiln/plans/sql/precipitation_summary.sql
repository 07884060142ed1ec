-- Summary statistics of the trailing year's non-NULL precipitation.
WITH v AS (
  SELECT prcp FROM measurement WHERE date >= (SELECT max(date) FROM measurement) - 365 AND prcp IS NOT NULL
)
SELECT count(prcp) AS count, avg(prcp) AS mean, stddev_samp(prcp) AS std, min(prcp) AS min,
  quantile_cont(prcp, 0.25) AS p25, quantile_cont(prcp, 0.5) AS p50, quantile_cont(prcp, 0.75) AS p75,
  max(prcp) AS max
FROM v
