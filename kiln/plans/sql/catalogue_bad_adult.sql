-- Rows whose adult flag is NULL or any text other than 'True' or 'False'.
SELECT id, adult, title FROM film_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')
