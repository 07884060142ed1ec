"""Daily rainfall of every station without gaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import tables

STATIONS_AT_ONCE = 32  # whose distances to all others are held in memory together


def nearest(here: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each place the position of the nearest in ``others``, the first of several equally near.

    Places are points on the unit sphere; the straight line between two of them grows with the
    way along the sphere.  Lengths are compared to nine digits (6 mm on Earth), so that
    rounding doesn't decide between equally near places.
    """
    found = np.empty(len(here), int)
    for start in range(0, len(here), STATIONS_AT_ONCE):
        part = here[start : start + STATIONS_AT_ONCE]
        squares = sum((part[:, None, i] - others[None, :, i]) ** 2 for i in range(3))
        found[start : start + len(part)] = np.argmin(np.round(np.sqrt(squares), 9), axis=1)
    return found


def fill_day(day: pa.Table) -> pa.Table:
    """All stations of one day: those without a value take that of the nearest station with one."""
    day = day.sort_by("station")
    own, places = day["own"].to_numpy(), np.column_stack([day[c].to_numpy() for c in "xyz"])
    placed = ~np.isnan(places).any(axis=1)
    known, lacking = np.flatnonzero(~np.isnan(own) & placed), np.flatnonzero(np.isnan(own) & placed)
    source = np.arange(len(own))
    if len(known) and len(lacking):
        source[lacking] = known[nearest(places[lacking], places[known])]
    taken = pa.array(source, mask=np.isnan(own[source]))
    return pa.table({"station": day["station"], "date": day["date"], "precipitation": day["own"].take(taken), "source": day["station"].take(taken)})


def daily_rain(measurement: DataFrame, station: DataFrame) -> DataFrame:
    """``station, date, precipitation, source`` for every day from a station's first to its last reading.

    A station's own value is the mean of the day's readings.  Without one it takes the own
    value of the nearest station that has one that day (the smaller code of two equally
    near), named by ``source``; both are NULL if there is none.  A
    station without coordinates has and gives no filled values.  Readings are added up by
    station and day first, so a day's task holds at most one row for each station.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = station.select("station", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    own = measurement.groupBy("station", "date").agg(F.avg("prcp").alias("own"))
    spans = own.groupBy("station").agg(F.sequence(F.min("date"), F.max("date")).alias("days"))
    days = spans.join(places, "station").select("station", "x", "y", "z", F.explode("days").alias("date"))
    rows = days.join(own, ["station", "date"], "left")
    return rows.groupBy("date").applyInArrow(fill_day, "station string, date date, precipitation double, source string")


# ---------------------------------------------------------------- queries over a folder


def station_daily_rain(spark: SparkSession, folder: str) -> DataFrame:
    """A daily rainfall series without gaps for every station."""
    return daily_rain(tables.measurement(spark, folder), tables.station(spark, folder))
