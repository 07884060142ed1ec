-- Station rows with a code (not a distinct count).
SELECT count(station) AS stations FROM station
