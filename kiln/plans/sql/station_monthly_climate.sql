-- Per station and month: readings, distinct days, rain days, total rain, mean temperature.
SELECT station, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS readings,
  count(DISTINCT date) AS days, count(*) FILTER (WHERE prcp > 0) AS rain_days,
  sum(prcp) AS total_prcp, avg(tobs) AS mean_tobs
FROM measurement
GROUP BY 1, 2
