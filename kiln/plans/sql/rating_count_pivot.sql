-- One row per rated film; per half-star value the non-NULL userId count, NULL when the
-- film has no row with that value.  Every half-star value occurs in the ratings table.
SELECT movieId,
  CASE WHEN count(*) FILTER (WHERE rating = 0.5) > 0 THEN count(userId) FILTER (WHERE rating = 0.5) END AS rating_0_5,
  CASE WHEN count(*) FILTER (WHERE rating = 1.0) > 0 THEN count(userId) FILTER (WHERE rating = 1.0) END AS rating_1_0,
  CASE WHEN count(*) FILTER (WHERE rating = 1.5) > 0 THEN count(userId) FILTER (WHERE rating = 1.5) END AS rating_1_5,
  CASE WHEN count(*) FILTER (WHERE rating = 2.0) > 0 THEN count(userId) FILTER (WHERE rating = 2.0) END AS rating_2_0,
  CASE WHEN count(*) FILTER (WHERE rating = 2.5) > 0 THEN count(userId) FILTER (WHERE rating = 2.5) END AS rating_2_5,
  CASE WHEN count(*) FILTER (WHERE rating = 3.0) > 0 THEN count(userId) FILTER (WHERE rating = 3.0) END AS rating_3_0,
  CASE WHEN count(*) FILTER (WHERE rating = 3.5) > 0 THEN count(userId) FILTER (WHERE rating = 3.5) END AS rating_3_5,
  CASE WHEN count(*) FILTER (WHERE rating = 4.0) > 0 THEN count(userId) FILTER (WHERE rating = 4.0) END AS rating_4_0,
  CASE WHEN count(*) FILTER (WHERE rating = 4.5) > 0 THEN count(userId) FILTER (WHERE rating = 4.5) END AS rating_4_5,
  CASE WHEN count(*) FILTER (WHERE rating = 5.0) > 0 THEN count(userId) FILTER (WHERE rating = 5.0) END AS rating_5_0
FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
