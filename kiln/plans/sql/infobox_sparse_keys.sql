-- Fields of the surviving records after synonym merging and alternate-title folding, plus
-- imdb_id: survivors holding a non-null value, and whether the field survives the rule
-- that drops fields NULL in at least 90% of survivors.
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
entries AS (
  SELECT s.record_id, e.key AS field, e.type <> 'NULL' AS has
  FROM survivors s, json_each(s.body) e
  WHERE e.key NOT IN ('Adaptation by', 'Composer(s)', 'Country', 'Country of origin', 'Directed by', 'Director', 'Distributed by', 'Distributor', 'Edited by', 'Editor(s)', 'Length', 'Music by', 'Original release', 'Produced by', 'Producer', 'Producer(s)', 'Production company(s)', 'Productioncompanies ', 'Productioncompany ', 'Release Date', 'Release date', 'Released', 'Running time', 'Screen story by', 'Screenplay by', 'Story by', 'Theme music composer', 'Writer(s)', 'Written by', 'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')
  UNION ALL
  SELECT record_id, field, type <> 'NULL' FROM (
    SELECT s.record_id, y.field, e.type, row_number() OVER (PARTITION BY s.record_id, y.field ORDER BY y.strength) AS pick
    FROM survivors s, json_each(s.body) e JOIN synonyms y ON e.key = y.key
  ) WHERE pick = 1
  UNION ALL
  SELECT DISTINCT s.record_id, 'alt_titles', true
  FROM survivors s, json_each(s.body) e WHERE e.key IN ('Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')
  UNION ALL
  SELECT record_id, 'imdb_id', imdb_id IS NOT NULL FROM survivors
)
SELECT field, count(*) FILTER (WHERE has) AS non_null,
  ((SELECT count(*) FROM survivors) - count(*) FILTER (WHERE has)) < 0.9 * (SELECT count(*) FROM survivors) AS kept
FROM entries
GROUP BY field
