-- The smallest record id per IMDb id among film records; NULL ids form one group.
WITH films AS (
  SELECT record_id,
    nullif(regexp_extract(CASE WHEN json_type(body, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(body, '$.imdb_link') END,
                          'tt[0-9]{7}'), '') AS imdb_id
  FROM wiki_films
  WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
    AND list_contains(json_keys(body), 'imdb_link')
    AND NOT list_contains(json_keys(body), 'No. of episodes')
)
SELECT min(record_id) AS record_id, imdb_id FROM films GROUP BY imdb_id
