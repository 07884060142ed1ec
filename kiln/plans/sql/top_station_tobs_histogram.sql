-- Twelve equal-width bins of the most active station's temperatures since the latest
-- date minus 365 days; lower <= v < upper, the last bin also holding the maximum.
WITH top AS (
  SELECT station FROM measurement GROUP BY station ORDER BY count(*) DESC, station ASC LIMIT 1
),
v AS (
  SELECT CAST(tobs AS DOUBLE) AS v FROM measurement m JOIN top t ON m.station = t.station
  WHERE date >= (SELECT max(date) FROM measurement) - 365 AND tobs IS NOT NULL
),
span AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v
),
bins AS (
  SELECT CAST(b.range AS INTEGER) AS bin, s.lo + (b.range - 1) * ((s.hi - s.lo) / 12) AS lower,
         s.lo + b.range * ((s.hi - s.lo) / 12) AS upper, s.hi
  FROM range(1, 13) b, span s
  WHERE s.lo IS NOT NULL
)
SELECT bins.bin, bins.lower, bins.upper, count(v.v) AS count
FROM bins LEFT JOIN v ON v.v >= bins.lower AND (v.v < bins.upper OR (bins.bin = 12 AND v.v = bins.hi))
GROUP BY bins.bin, bins.lower, bins.upper
