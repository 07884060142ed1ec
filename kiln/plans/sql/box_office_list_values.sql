-- Surviving film records whose Box office holds a list or a number, as compact JSON.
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
)
SELECT s.record_id, e.value AS value
FROM survivors s, json_each(s.body) e
WHERE e.key = 'Box office' AND e.type NOT IN ('VARCHAR', 'NULL')
