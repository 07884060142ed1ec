-- Over matched pairs: frequency of the infobox Language value as compact JSON and of the
-- catalogue's original language, NULL counted as its own value.
WITH films AS (
  SELECT record_id, body,
    nullif(regexp_extract(CASE WHEN json_type(body, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(body, '$.imdb_link') END,
                          'tt[0-9]{7}'), '') AS imdb_id
  FROM wiki_films
  WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
    AND list_contains(json_keys(body), 'imdb_link')
    AND NOT list_contains(json_keys(body), 'No. of episodes')
),
survivors AS (
  SELECT f.* FROM films f JOIN (SELECT min(record_id) AS record_id FROM films GROUP BY imdb_id) s USING (record_id)
),
clean AS (
  SELECT CAST(id AS BIGINT) AS id, imdb_id, CAST(release_date AS DATE) AS release_date, original_language, production_companies
  FROM film_catalog WHERE adult = 'False'
),
langs AS (
  SELECT s.record_id, (SELECT CAST(e.value AS VARCHAR) FROM json_each(s.body) e WHERE e.key = 'Language' AND e.type <> 'NULL') AS language
  FROM survivors s
),
pairs AS (
  SELECT l.language, c.original_language
  FROM survivors s JOIN clean c ON s.imdb_id IS NOT DISTINCT FROM c.imdb_id JOIN langs l ON l.record_id = s.record_id
)
SELECT 'wiki' AS source, language AS value, count(*) AS pairs FROM pairs GROUP BY language
UNION ALL
SELECT 'kaggle', original_language, count(*) FROM pairs GROUP BY original_language
