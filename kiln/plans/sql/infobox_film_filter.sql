-- Records holding a director key and the link key, and no episode count.
SELECT record_id FROM wiki_films
WHERE (list_contains(json_keys(body), 'Director') OR list_contains(json_keys(body), 'Directed by'))
  AND list_contains(json_keys(body), 'imdb_link')
  AND NOT list_contains(json_keys(body), 'No. of episodes')
