-- Rows whose adult is exactly 'False', typed; strict casts fail on bad text in kept rows.
WITH kept AS (SELECT * FROM film_catalog WHERE adult = 'False')
SELECT CAST(id AS BIGINT) AS id, belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage,
  imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity, poster_path,
  production_companies, production_countries, CAST(release_date AS DATE) AS release_date,
  TRY_CAST(revenue AS DOUBLE) AS revenue, TRY_CAST(runtime AS DOUBLE) AS runtime, spoken_languages, status,
  tagline, title, coalesce(video = 'True', false) AS video, TRY_CAST(vote_average AS DOUBLE) AS vote_average,
  TRY_CAST(vote_count AS BIGINT) AS vote_count
FROM kept
