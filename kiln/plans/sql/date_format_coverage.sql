-- How many merged release-date texts of survivors contain each of the four date forms,
-- ignoring case; a text can count under several forms.
WITH synonyms(key, strength) AS (
  VALUES
    ('Released', 0),
    ('Release Date', 1),
    ('Original release', 2),
    ('Release date', 3)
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
)
SELECT 'form_1' AS format, count(*) FILTER (WHERE regexp_matches(t, '(?i)(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{85}\pZ][123]\p{Nd},[\s\x{85}\pZ]\p{Nd}{4}')) AS matches, count(*) AS "values" FROM texts
UNION ALL
SELECT 'form_2' AS format, count(*) FILTER (WHERE regexp_matches(t, '(?i)\p{Nd}{4}.[01]\p{Nd}.[123]\p{Nd}')) AS matches, count(*) AS "values" FROM texts
UNION ALL
SELECT 'form_3' AS format, count(*) FILTER (WHERE regexp_matches(t, '(?i)(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{85}\pZ]\p{Nd}{4}')) AS matches, count(*) AS "values" FROM texts
UNION ALL
SELECT 'form_4' AS format, count(*) FILTER (WHERE regexp_matches(t, '(?i)\p{Nd}{4}')) AS matches, count(*) AS "values" FROM texts
