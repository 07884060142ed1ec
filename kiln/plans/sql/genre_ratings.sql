WITH films AS (
    SELECT CAST(id AS BIGINT) AS id, string_agg(genres, '') AS genres
    FROM film_catalog WHERE adult = 'False' AND TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY ALL
), named AS (
    SELECT id, regexp_extract_all(genres, '''name'': (?:''([^'']*)''|"([^"]*)")', 1) AS plain,
        regexp_extract_all(genres, '''name'': (?:''([^'']*)''|"([^"]*)")', 2) AS quoted FROM films
), listed AS (
    SELECT id, list_distinct(list_filter(list_concat(coalesce(plain, []), coalesce(quoted, [])), lambda x: x <> '')) AS genres FROM named
), each AS (
    SELECT id, unnest(CASE WHEN len(genres) = 0 THEN [NULL] ELSE genres END) AS genre FROM (SELECT id, genres::VARCHAR[] AS genres FROM listed)
), rated AS (
    SELECT movieId AS id, count(*) AS n, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY movieId
)
SELECT genre, count(*) AS films, count(n) AS rated_films, coalesce(sum(n), 0)::BIGINT AS ratings, sum(total) / sum(n) AS mean_rating
FROM each LEFT JOIN rated USING (id) GROUP BY genre
