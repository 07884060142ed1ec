-- Per film: rated rows, distinct raters, mean rating, first and last epoch second.
SELECT movieId, count(rating) AS ratings, count(DISTINCT userId) AS raters, avg(rating) AS mean_rating,
  min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
