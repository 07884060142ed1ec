-- Matched pairs whose infobox title (a JSON string) and catalogue title differ or are missing.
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
  SELECT f.record_id, f.imdb_id,
    CASE WHEN json_type(f.body, '$.title') = 'VARCHAR' THEN json_extract_string(f.body, '$.title') END AS title_wiki
  FROM films f JOIN (SELECT min(record_id) AS record_id FROM films GROUP BY imdb_id) s USING (record_id)
),
clean AS (SELECT CAST(id AS BIGINT) AS id, imdb_id, title FROM film_catalog WHERE adult = 'False')
SELECT s.record_id, c.id AS kaggle_id, s.title_wiki, c.title AS title_kaggle
FROM survivors s JOIN clean c ON s.imdb_id IS NOT DISTINCT FROM c.imdb_id
WHERE s.title_wiki IS NULL OR c.title IS NULL OR s.title_wiki <> c.title
