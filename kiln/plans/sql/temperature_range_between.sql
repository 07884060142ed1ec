-- Minimum, mean and maximum temperature over every reading (the default range is all dates).
SELECT min(tobs) AS tmin, avg(tobs) AS tavg, max(tobs) AS tmax FROM measurement
