-- The five records with the smallest record id.
SELECT record_id, body FROM wiki_films ORDER BY record_id LIMIT 5
