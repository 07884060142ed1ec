-- For every matched pair: the infobox production companies (the strongest present synonym,
-- compact JSON, NULL for JSON null) against the catalogue's production companies text.
WITH synonyms(key, strength) AS (
  VALUES
    ('Productioncompany ', 0),
    ('Productioncompanies ', 1),
    ('Production company(s)', 2)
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
clean AS (
  SELECT CAST(id AS BIGINT) AS id, imdb_id, CAST(release_date AS DATE) AS release_date, original_language, production_companies
  FROM film_catalog WHERE adult = 'False'
),
companies AS (
  SELECT record_id, CASE WHEN type = 'NULL' THEN NULL ELSE CAST(value AS VARCHAR) END AS companies FROM (
    SELECT s.record_id, e.type, e.value, row_number() OVER (PARTITION BY s.record_id ORDER BY y.strength) AS pick
    FROM survivors s, json_each(s.body) e JOIN synonyms y ON e.key = y.key
  ) WHERE pick = 1
)
SELECT s.record_id, c.id AS kaggle_id, m.companies AS companies_wiki, c.production_companies AS companies_kaggle
FROM survivors s JOIN clean c ON s.imdb_id IS NOT DISTINCT FROM c.imdb_id
LEFT JOIN companies m ON m.record_id = s.record_id
