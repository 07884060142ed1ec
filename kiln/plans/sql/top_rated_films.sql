-- The 100 best-rated films with at least 50 ratings, with the smallest clean catalogue title.
WITH summary AS (
  SELECT movieId, count(rating) AS ratings, avg(rating) AS mean_rating
  FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, movieId ASC) AS INTEGER) AS rank,
         movieId, ratings, mean_rating
  FROM summary WHERE ratings >= 50
),
titles AS (
  SELECT CAST(id AS BIGINT) AS id, min(title) AS title
  FROM film_catalog WHERE adult = 'False' AND id IS NOT NULL GROUP BY 1
)
SELECT r.rank, r.movieId, t.title, r.ratings, r.mean_rating
FROM ranked r LEFT JOIN titles t ON r.movieId = t.id
WHERE r.rank <= 100
