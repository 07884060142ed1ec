-- NULL and non-NULL counts of every raw catalogue column (all text).
SELECT 'id' AS "column", 1 AS position, 'string' AS data_type, count(*) - count("id") AS nulls, count("id") AS non_null FROM film_catalog
UNION ALL
SELECT 'adult' AS "column", 2 AS position, 'string' AS data_type, count(*) - count("adult") AS nulls, count("adult") AS non_null FROM film_catalog
UNION ALL
SELECT 'belongs_to_collection' AS "column", 3 AS position, 'string' AS data_type, count(*) - count("belongs_to_collection") AS nulls, count("belongs_to_collection") AS non_null FROM film_catalog
UNION ALL
SELECT 'budget' AS "column", 4 AS position, 'string' AS data_type, count(*) - count("budget") AS nulls, count("budget") AS non_null FROM film_catalog
UNION ALL
SELECT 'genres' AS "column", 5 AS position, 'string' AS data_type, count(*) - count("genres") AS nulls, count("genres") AS non_null FROM film_catalog
UNION ALL
SELECT 'homepage' AS "column", 6 AS position, 'string' AS data_type, count(*) - count("homepage") AS nulls, count("homepage") AS non_null FROM film_catalog
UNION ALL
SELECT 'imdb_id' AS "column", 7 AS position, 'string' AS data_type, count(*) - count("imdb_id") AS nulls, count("imdb_id") AS non_null FROM film_catalog
UNION ALL
SELECT 'original_language' AS "column", 8 AS position, 'string' AS data_type, count(*) - count("original_language") AS nulls, count("original_language") AS non_null FROM film_catalog
UNION ALL
SELECT 'original_title' AS "column", 9 AS position, 'string' AS data_type, count(*) - count("original_title") AS nulls, count("original_title") AS non_null FROM film_catalog
UNION ALL
SELECT 'overview' AS "column", 10 AS position, 'string' AS data_type, count(*) - count("overview") AS nulls, count("overview") AS non_null FROM film_catalog
UNION ALL
SELECT 'popularity' AS "column", 11 AS position, 'string' AS data_type, count(*) - count("popularity") AS nulls, count("popularity") AS non_null FROM film_catalog
UNION ALL
SELECT 'poster_path' AS "column", 12 AS position, 'string' AS data_type, count(*) - count("poster_path") AS nulls, count("poster_path") AS non_null FROM film_catalog
UNION ALL
SELECT 'production_companies' AS "column", 13 AS position, 'string' AS data_type, count(*) - count("production_companies") AS nulls, count("production_companies") AS non_null FROM film_catalog
UNION ALL
SELECT 'production_countries' AS "column", 14 AS position, 'string' AS data_type, count(*) - count("production_countries") AS nulls, count("production_countries") AS non_null FROM film_catalog
UNION ALL
SELECT 'release_date' AS "column", 15 AS position, 'string' AS data_type, count(*) - count("release_date") AS nulls, count("release_date") AS non_null FROM film_catalog
UNION ALL
SELECT 'revenue' AS "column", 16 AS position, 'string' AS data_type, count(*) - count("revenue") AS nulls, count("revenue") AS non_null FROM film_catalog
UNION ALL
SELECT 'runtime' AS "column", 17 AS position, 'string' AS data_type, count(*) - count("runtime") AS nulls, count("runtime") AS non_null FROM film_catalog
UNION ALL
SELECT 'spoken_languages' AS "column", 18 AS position, 'string' AS data_type, count(*) - count("spoken_languages") AS nulls, count("spoken_languages") AS non_null FROM film_catalog
UNION ALL
SELECT 'status' AS "column", 19 AS position, 'string' AS data_type, count(*) - count("status") AS nulls, count("status") AS non_null FROM film_catalog
UNION ALL
SELECT 'tagline' AS "column", 20 AS position, 'string' AS data_type, count(*) - count("tagline") AS nulls, count("tagline") AS non_null FROM film_catalog
UNION ALL
SELECT 'title' AS "column", 21 AS position, 'string' AS data_type, count(*) - count("title") AS nulls, count("title") AS non_null FROM film_catalog
UNION ALL
SELECT 'video' AS "column", 22 AS position, 'string' AS data_type, count(*) - count("video") AS nulls, count("video") AS non_null FROM film_catalog
UNION ALL
SELECT 'vote_average' AS "column", 23 AS position, 'string' AS data_type, count(*) - count("vote_average") AS nulls, count("vote_average") AS non_null FROM film_catalog
UNION ALL
SELECT 'vote_count' AS "column", 24 AS position, 'string' AS data_type, count(*) - count("vote_count") AS nulls, count("vote_count") AS non_null FROM film_catalog
