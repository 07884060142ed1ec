-- Surviving film records paired with clean catalogue rows of the same IMDb id (NULL = NULL).
WITH films AS (
  SELECT record_id,
    nullif(regexp_extract(CASE WHEN json_type(body, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(body, '$.imdb_link') END,
                          'tt[0-9]{7}'), '') AS imdb_id
  FROM wiki_films
  WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
    AND list_contains(json_keys(body), 'imdb_link')
    AND NOT list_contains(json_keys(body), 'No. of episodes')
),
survivors AS (SELECT min(record_id) AS record_id, imdb_id FROM films GROUP BY imdb_id),
clean AS (SELECT CAST(id AS BIGINT) AS id, imdb_id FROM film_catalog WHERE adult = 'False')
SELECT s.record_id, c.id AS kaggle_id, s.imdb_id
FROM survivors s JOIN clean c ON s.imdb_id IS NOT DISTINCT FROM c.imdb_id
