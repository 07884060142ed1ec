-- A complete load appends every input row once.
SELECT count(*) AS rows_loaded FROM ratings
