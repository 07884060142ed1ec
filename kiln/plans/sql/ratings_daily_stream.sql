-- The final per-day counts equal the batch counts per UTC day of the epoch seconds.
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*) AS rows, count(DISTINCT userId) AS raters
FROM ratings
GROUP BY 1
