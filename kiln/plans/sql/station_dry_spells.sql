WITH dry AS (
    SELECT station, date FROM measurement
    GROUP BY station, date HAVING max(prcp) <= 0
), numbered AS (
    SELECT station, date, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS spell FROM dry
)
SELECT station, min(date) AS first_day, max(date) AS last_day, count(*) AS days
FROM numbered GROUP BY station, spell
