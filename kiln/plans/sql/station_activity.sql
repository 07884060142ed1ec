-- Readings per station code, ranked by count descending, then code.
SELECT station, count(*) AS observations,
  row_number() OVER (ORDER BY count(*) DESC, station ASC) AS activity_rank
FROM measurement
GROUP BY station
