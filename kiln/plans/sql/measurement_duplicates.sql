-- Station days with two or more readings and whether they agree (NULL equal to NULL).
SELECT station, date, count(*) AS readings, min(id) AS first_id, max(id) AS last_id,
  (count(DISTINCT coalesce(CAST(prcp AS VARCHAR), '<null>')) = 1 AND count(DISTINCT coalesce(CAST(tobs AS VARCHAR), '<null>')) = 1) AS agree
FROM measurement
GROUP BY station, date
HAVING count(*) >= 2
