-- Per top-level key: records holding a non-null value, and all other records.
WITH entries AS (SELECT record_id, key, type FROM wiki_films, json_each(body))
SELECT key, count(*) FILTER (WHERE type <> 'NULL') AS non_null,
  (SELECT count(*) FROM wiki_films) - count(*) FILTER (WHERE type <> 'NULL') AS nulls
FROM entries
GROUP BY key
