-- Rating activity per UTC calendar year.
SELECT CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year, count(*) AS rows,
  count(DISTINCT userId) AS raters, count(DISTINCT movieId) AS films, avg(rating) AS mean_rating
FROM ratings
GROUP BY 1
