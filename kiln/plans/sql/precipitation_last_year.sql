-- Every reading on or after the latest date minus 365 days, not aggregated.
SELECT date, prcp AS precipitation
FROM measurement
WHERE date >= (SELECT max(date) FROM measurement) - 365
