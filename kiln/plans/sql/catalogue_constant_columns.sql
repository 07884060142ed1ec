-- Typed catalogue columns holding one value in every row, NULL counting as a value: all
-- NULL, or no NULL and min equal to max.  value is the constant as text.
WITH clean AS (
WITH kept AS (SELECT * FROM film_catalog WHERE adult = 'False')
SELECT CAST(id AS BIGINT) AS id, belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage,
  imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity, poster_path,
  production_companies, production_countries, CAST(release_date AS DATE) AS release_date,
  TRY_CAST(revenue AS DOUBLE) AS revenue, TRY_CAST(runtime AS DOUBLE) AS runtime, spoken_languages, status,
  tagline, title, coalesce(video = 'True', false) AS video, TRY_CAST(vote_average AS DOUBLE) AS vote_average,
  TRY_CAST(vote_count AS BIGINT) AS vote_count
FROM kept
)
SELECT 'id' AS "column", CAST(min("id") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("id") = 0 OR (count("id") = count(*) AND min("id") = max("id")))
UNION ALL
SELECT 'belongs_to_collection' AS "column", CAST(min("belongs_to_collection") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("belongs_to_collection") = 0 OR (count("belongs_to_collection") = count(*) AND min("belongs_to_collection") = max("belongs_to_collection")))
UNION ALL
SELECT 'budget' AS "column", CAST(min("budget") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("budget") = 0 OR (count("budget") = count(*) AND min("budget") = max("budget")))
UNION ALL
SELECT 'genres' AS "column", CAST(min("genres") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("genres") = 0 OR (count("genres") = count(*) AND min("genres") = max("genres")))
UNION ALL
SELECT 'homepage' AS "column", CAST(min("homepage") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("homepage") = 0 OR (count("homepage") = count(*) AND min("homepage") = max("homepage")))
UNION ALL
SELECT 'imdb_id' AS "column", CAST(min("imdb_id") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("imdb_id") = 0 OR (count("imdb_id") = count(*) AND min("imdb_id") = max("imdb_id")))
UNION ALL
SELECT 'original_language' AS "column", CAST(min("original_language") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("original_language") = 0 OR (count("original_language") = count(*) AND min("original_language") = max("original_language")))
UNION ALL
SELECT 'original_title' AS "column", CAST(min("original_title") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("original_title") = 0 OR (count("original_title") = count(*) AND min("original_title") = max("original_title")))
UNION ALL
SELECT 'overview' AS "column", CAST(min("overview") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("overview") = 0 OR (count("overview") = count(*) AND min("overview") = max("overview")))
UNION ALL
SELECT 'popularity' AS "column", CAST(min("popularity") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("popularity") = 0 OR (count("popularity") = count(*) AND min("popularity") = max("popularity")))
UNION ALL
SELECT 'poster_path' AS "column", CAST(min("poster_path") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("poster_path") = 0 OR (count("poster_path") = count(*) AND min("poster_path") = max("poster_path")))
UNION ALL
SELECT 'production_companies' AS "column", CAST(min("production_companies") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("production_companies") = 0 OR (count("production_companies") = count(*) AND min("production_companies") = max("production_companies")))
UNION ALL
SELECT 'production_countries' AS "column", CAST(min("production_countries") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("production_countries") = 0 OR (count("production_countries") = count(*) AND min("production_countries") = max("production_countries")))
UNION ALL
SELECT 'release_date' AS "column", CAST(min("release_date") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("release_date") = 0 OR (count("release_date") = count(*) AND min("release_date") = max("release_date")))
UNION ALL
SELECT 'revenue' AS "column", CAST(min("revenue") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("revenue") = 0 OR (count("revenue") = count(*) AND min("revenue") = max("revenue")))
UNION ALL
SELECT 'runtime' AS "column", CAST(min("runtime") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("runtime") = 0 OR (count("runtime") = count(*) AND min("runtime") = max("runtime")))
UNION ALL
SELECT 'spoken_languages' AS "column", CAST(min("spoken_languages") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("spoken_languages") = 0 OR (count("spoken_languages") = count(*) AND min("spoken_languages") = max("spoken_languages")))
UNION ALL
SELECT 'status' AS "column", CAST(min("status") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("status") = 0 OR (count("status") = count(*) AND min("status") = max("status")))
UNION ALL
SELECT 'tagline' AS "column", CAST(min("tagline") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("tagline") = 0 OR (count("tagline") = count(*) AND min("tagline") = max("tagline")))
UNION ALL
SELECT 'title' AS "column", CAST(min("title") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("title") = 0 OR (count("title") = count(*) AND min("title") = max("title")))
UNION ALL
SELECT 'video' AS "column", CAST(min("video") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("video") = 0 OR (count("video") = count(*) AND min("video") = max("video")))
UNION ALL
SELECT 'vote_average' AS "column", CAST(min("vote_average") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("vote_average") = 0 OR (count("vote_average") = count(*) AND min("vote_average") = max("vote_average")))
UNION ALL
SELECT 'vote_count' AS "column", CAST(min("vote_count") AS VARCHAR) AS value FROM clean
HAVING count(*) > 0 AND (count("vote_count") = 0 OR (count("vote_count") = count(*) AND min("vote_count") = max("vote_count")))
