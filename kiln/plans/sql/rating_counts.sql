-- Raters per film and rating value: non-NULL userId counted, NULL keys dropped.
SELECT movieId, rating, count(userId) AS count
FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
