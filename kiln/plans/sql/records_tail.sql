-- The five records with the largest record id.
SELECT record_id, body FROM wiki_films ORDER BY record_id DESC LIMIT 5
