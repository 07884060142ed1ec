-- Rows per non-NULL video flag text.
SELECT video, count(*) AS rows FROM film_catalog WHERE video IS NOT NULL GROUP BY video
