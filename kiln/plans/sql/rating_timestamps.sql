-- Every rating row with its epoch seconds as a UTC timestamp.
SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) AS rated_at
FROM ratings
