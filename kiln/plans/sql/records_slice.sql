-- Records at positions 3600 to 3604 in record id order.
SELECT record_id, body FROM wiki_films ORDER BY record_id LIMIT 5 OFFSET 3600
