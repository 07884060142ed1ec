-- Minutes of each survivor's merged running-time text: the leftmost of hours-and-minutes
-- or minutes-then-m (case-sensitive), 0 when nothing matches.
WITH synonyms(key, strength) AS (
  VALUES
    ('Length', 0),
    ('Running time', 1)
),
films AS (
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
candidates AS (
  SELECT s.record_id, y.strength, e.type, e.value
  FROM survivors s, json_each(s.body) e JOIN synonyms y ON e.key = y.key
),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY strength) AS pick FROM candidates)
  WHERE pick = 1 AND type <> 'NULL'
),
texts AS (
  SELECT record_id,
    CASE WHEN type = 'ARRAY' THEN CAST(array_to_string(from_json(value, '["VARCHAR"]'), ' ') AS VARCHAR)
         WHEN type = 'VARCHAR' THEN CAST(value ->> '$' AS VARCHAR)
         ELSE CAST(value AS VARCHAR) END AS t
  FROM winners
),
groups AS (
  SELECT record_id,
    coalesce(try_cast(regexp_extract(t, '(\p{Nd}+)[\s\x{85}\pZ]*ho?u?r?s?[\s\x{85}\pZ]*(\p{Nd}*)|(\p{Nd}+)[\s\x{85}\pZ]*m', 1) AS BIGINT), 0) AS hours,
    coalesce(try_cast(regexp_extract(t, '(\p{Nd}+)[\s\x{85}\pZ]*ho?u?r?s?[\s\x{85}\pZ]*(\p{Nd}*)|(\p{Nd}+)[\s\x{85}\pZ]*m', 2) AS BIGINT), 0) AS minutes,
    coalesce(try_cast(regexp_extract(t, '(\p{Nd}+)[\s\x{85}\pZ]*ho?u?r?s?[\s\x{85}\pZ]*(\p{Nd}*)|(\p{Nd}+)[\s\x{85}\pZ]*m', 3) AS BIGINT), 0) AS plain
  FROM texts
)
SELECT record_id, CASE WHEN plain <> 0 THEN plain ELSE hours * 60 + minutes END AS running_time
FROM groups
