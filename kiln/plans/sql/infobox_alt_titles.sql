-- Each film record's alternate-title keys folded into one map: strings as text, other
-- values as compact JSON, JSON null as NULL; NULL when the record has none of the keys.
WITH films AS (
  SELECT record_id, body,
    nullif(regexp_extract(CASE WHEN json_type(body, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(body, '$.imdb_link') END,
                          'tt[0-9]{7}'), '') AS imdb_id
  FROM wiki_films
  WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
    AND list_contains(json_keys(body), 'imdb_link')
    AND NOT list_contains(json_keys(body), 'No. of episodes')
),
folded AS (
  SELECT f.record_id,
    map_from_entries(list(struct_pack(k := e.key, v := CASE WHEN e.type = 'VARCHAR' THEN CAST(e.value ->> '$' AS VARCHAR)
                                                             WHEN e.type = 'NULL' THEN NULL
                                                             ELSE CAST(e.value AS VARCHAR) END))) AS alt_titles
  FROM films f, json_each(f.body) e
  WHERE e.key IN ('Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')
  GROUP BY f.record_id
)
SELECT f.record_id, a.alt_titles FROM films f LEFT JOIN folded a USING (record_id)
