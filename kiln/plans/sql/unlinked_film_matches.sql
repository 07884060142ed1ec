WITH records AS (
    SELECT record_id, json_keys(body) AS keys, body FROM wiki_films
), unlinked AS (
    SELECT record_id, TRY_CAST(json_extract_string(body, '$.year') AS BIGINT) AS year, json_extract_string(body, '$.title') AS title
    FROM records
    WHERE (list_contains(keys, 'Director') OR list_contains(keys, 'Directed by')) AND NOT list_contains(keys, 'No. of episodes')
      AND coalesce(regexp_extract(json_extract_string(body, '$.imdb_link'), '(tt\d{7})', 1), '') = ''
      AND json_type(body, '$.title') = 'VARCHAR'
), films AS (
    SELECT DISTINCT CAST(id AS BIGINT) AS kaggle_id, year(TRY_CAST(release_date AS DATE)) AS year, title FROM film_catalog
    WHERE adult = 'False' AND TRY_CAST(id AS BIGINT) IS NOT NULL
), a AS (
    SELECT record_id, year, trim(regexp_replace(trim(regexp_replace(lower(title), '\s+', ' ', 'g')), '\(film\)$', '')) AS name FROM unlinked
), b AS (
    SELECT DISTINCT kaggle_id, year, trim(regexp_replace(trim(regexp_replace(lower(title), '\s+', ' ', 'g')), '\(film\)$', '')) AS name FROM films
), matched AS (
    SELECT DISTINCT record_id, kaggle_id FROM a JOIN b USING (year, name) WHERE name <> ''
)
SELECT record_id, kaggle_id, count(*) OVER (PARTITION BY record_id) AS candidates FROM matched
