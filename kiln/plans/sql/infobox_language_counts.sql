-- Frequency of the surviving records' Language value as compact JSON, NULL included.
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
langs AS (
  SELECT s.record_id, (SELECT e.value FROM json_each(s.body) e WHERE e.key = 'Language' AND e.type <> 'NULL') AS value
  FROM survivors s
)
SELECT value, count(*) AS records FROM langs GROUP BY value
