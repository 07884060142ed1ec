-- Lowest, highest and mean temperature at the most active station.
WITH top AS (
  SELECT station FROM measurement GROUP BY station ORDER BY count(*) DESC, station ASC LIMIT 1
)
SELECT m.station, min(tobs) AS lowest, max(tobs) AS highest, avg(tobs) AS average
FROM measurement m JOIN top t ON m.station = t.station
GROUP BY m.station
