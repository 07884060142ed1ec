-- Per user: rows, distinct films, mean rating, first and last epoch second.
SELECT userId, count(*) AS rows, count(DISTINCT movieId) AS films, avg(rating) AS mean_rating,
  min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ratings
WHERE userId IS NOT NULL
GROUP BY userId
