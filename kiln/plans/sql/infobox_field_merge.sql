-- Per film record and canonical field with a present candidate key: the compact JSON of
-- the strongest present candidate (earlier in each list wins), NULL for JSON null.
WITH synonyms(field, key, strength) AS (
  VALUES
    ('Writer(s)', 'Written by', 0),
    ('Writer(s)', 'Story by', 1),
    ('Writer(s)', 'Screenplay by', 2),
    ('Writer(s)', 'Screen story by', 3),
    ('Writer(s)', 'Adaptation by', 4),
    ('Writer(s)', 'Writer(s)', 5),
    ('Release date', 'Released', 0),
    ('Release date', 'Release Date', 1),
    ('Release date', 'Original release', 2),
    ('Release date', 'Release date', 3),
    ('Producer(s)', 'Producer', 0),
    ('Producer(s)', 'Produced by', 1),
    ('Producer(s)', 'Producer(s)', 2),
    ('Composer(s)', 'Theme music composer', 0),
    ('Composer(s)', 'Music by', 1),
    ('Composer(s)', 'Composer(s)', 2),
    ('Production company(s)', 'Productioncompany ', 0),
    ('Production company(s)', 'Productioncompanies ', 1),
    ('Production company(s)', 'Production company(s)', 2),
    ('Country', 'Country of origin', 0),
    ('Country', 'Country', 1),
    ('Director', 'Directed by', 0),
    ('Director', 'Director', 1),
    ('Distributor', 'Distributed by', 0),
    ('Distributor', 'Distributor', 1),
    ('Editor(s)', 'Edited by', 0),
    ('Editor(s)', 'Editor(s)', 1),
    ('Running time', 'Length', 0),
    ('Running time', 'Running time', 1)
),
films AS (
  SELECT record_id, body FROM wiki_films
  WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
    AND list_contains(json_keys(body), 'imdb_link')
    AND NOT list_contains(json_keys(body), 'No. of episodes')
),
candidates AS (
  SELECT f.record_id, s.field, s.strength, e.type, e.value
  FROM films f, json_each(f.body) e JOIN synonyms s ON e.key = s.key
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, field ORDER BY strength) AS pick FROM candidates
)
SELECT record_id, field, CASE WHEN type = 'NULL' THEN NULL ELSE value END AS value
FROM ranked
WHERE pick = 1
