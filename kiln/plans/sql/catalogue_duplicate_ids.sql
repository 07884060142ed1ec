-- Ids in two or more rows, with the number of distinct rows (NULL equal to NULL).
WITH grouped AS (
  SELECT id, count(*) AS n FROM film_catalog GROUP BY "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id", "original_language", "original_title", "overview", "popularity", "poster_path", "production_companies", "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count"
)
SELECT id, sum(n)::BIGINT AS copies, count(*) AS distinct_rows
FROM grouped
GROUP BY id
HAVING sum(n) >= 2
