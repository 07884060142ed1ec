-- Summary statistics of all non-NULL ratings; exact, linearly interpolated quartiles.
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
  quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75,
  max(rating) AS max
FROM ratings
