-- Films holding more than 1% of all rating rows, with their exact row counts.
SELECT movieId, count(*) AS rows_estimate
FROM ratings
WHERE movieId IS NOT NULL
GROUP BY movieId
HAVING count(*) > 0.01 * (SELECT count(*) FROM ratings)
