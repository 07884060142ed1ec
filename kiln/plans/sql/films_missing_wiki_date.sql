-- Matched pairs whose infobox has no usable release date, with the catalogue date.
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
dates AS (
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
),
found AS (
  SELECT record_id, nullif(regexp_extract(t, '((?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{85}\pZ][123]\p{Nd},[\s\x{85}\pZ]\p{Nd}{4}|\p{Nd}{4}.[01]\p{Nd}.[123]\p{Nd}|(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{85}\pZ]\p{Nd}{4}|\p{Nd}{4})', 1), '') AS f FROM texts
)
SELECT record_id,
  CASE
    WHEN regexp_full_match(f, '(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{85}\pZ][123]\p{Nd},[\s\x{85}\pZ]\p{Nd}{4}') THEN CAST(try_strptime(regexp_replace(f, '[\s\x{85}\pZ]', ' ', 'g'), '%B %d, %Y') AS DATE)
    WHEN regexp_full_match(f, '\p{Nd}{4}.[01]\p{Nd}.[123]\p{Nd}') THEN try_cast(substr(f, 1, 4) || '-' || substr(f, 6, 2) || '-' || substr(f, 9, 2) AS DATE)
    WHEN regexp_full_match(f, '(?:January|February|March|April|May|June|July|August|September|October|November|December)[\s\x{85}\pZ]\p{Nd}{4}') THEN CAST(try_strptime(regexp_replace(f, '[\s\x{85}\pZ]', ' ', 'g'), '%B %Y') AS DATE)
    WHEN f IS NOT NULL THEN try_cast(f || '-01-01' AS DATE)
  END AS release_date
FROM found
),
pairs AS (
  SELECT s.record_id, c.id AS kaggle_id, d.release_date AS release_date_wiki, c.release_date AS release_date_kaggle
  FROM survivors s JOIN clean c ON s.imdb_id IS NOT DISTINCT FROM c.imdb_id
  LEFT JOIN dates d ON d.record_id = s.record_id
)
SELECT record_id, kaggle_id, release_date_kaggle FROM pairs WHERE release_date_wiki IS NULL
