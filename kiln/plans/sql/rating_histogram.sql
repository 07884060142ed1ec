-- Ten equal-width bins over [min, max] of the ratings; a value v is in bin b when
-- lower <= v < upper, and the last bin also holds the maximum.
WITH v AS (SELECT CAST(rating AS DOUBLE) AS v FROM ratings WHERE rating IS NOT NULL),
span AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v
),
bins AS (
  SELECT CAST(b.range AS INTEGER) AS bin, s.lo + (b.range - 1) * ((s.hi - s.lo) / 10) AS lower,
         s.lo + b.range * ((s.hi - s.lo) / 10) AS upper, s.hi
  FROM range(1, 11) b, span s
  WHERE s.lo IS NOT NULL
)
SELECT bins.bin, bins.lower, bins.upper, count(v.v) AS count
FROM bins LEFT JOIN v ON v.v >= bins.lower AND (v.v < bins.upper OR (bins.bin = 10 AND v.v = bins.hi))
GROUP BY bins.bin, bins.lower, bins.upper
