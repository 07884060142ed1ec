-- The final daily network summary equals the batch summary per date.
SELECT date, count(*) AS readings, count(DISTINCT station) AS stations, sum(prcp) AS total_prcp, max(tobs) AS max_tobs
FROM measurement
GROUP BY date
