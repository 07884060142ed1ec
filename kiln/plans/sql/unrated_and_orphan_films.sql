-- Clean catalogue ids without ratings (unrated) and rated ids outside the catalogue (orphan).
WITH films AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS movieId FROM film_catalog WHERE adult = 'False' AND id IS NOT NULL
),
rated AS (
  SELECT movieId, count(*) AS rows FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
)
SELECT f.movieId, 'unrated' AS kind, CAST(0 AS BIGINT) AS rows FROM films f
WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.movieId = f.movieId)
UNION ALL
SELECT r.movieId, 'orphan' AS kind, r.rows FROM rated r
WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.movieId = r.movieId)
