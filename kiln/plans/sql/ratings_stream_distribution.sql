-- The final per-film totals equal the batch totals over the whole ratings table.
SELECT movieId, count(*) AS rows, count(rating) AS rated, sum(rating) AS rating_sum, avg(rating) AS mean_rating
FROM ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
