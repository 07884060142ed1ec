-- Each station row with its readings count and first and last day (0 and NULL when none).
SELECT s.station, s.name, s.elevation, count(m.id) AS observations, min(m.date) AS first_date, max(m.date) AS last_date
FROM station s LEFT JOIN measurement m ON m.station = s.station
GROUP BY s.station, s.name, s.elevation
