"""Weather-station analysis: precipitation over the trailing year, station activity,
temperature summaries and histograms, monthly climate and coverage reports.

Defaults that depend on the data (the latest date, the most active station) are fetched
once as single values, so the filters built from them are literals that reach the Parquet
scan and skip row groups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import ordering, profile
from kiln.sources import tables

TRAILING_DAYS = 365


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


def latest_date(measurement: DataFrame):
    """The latest reading date (one scalar, fetched once).

    Returned as a value rather than a subquery so that the trailing-year filter built from
    it is a literal comparison that Parquet can use to skip row groups.
    """
    return measurement.agg(F.max("date")).first()[0]


def trailing_days(df: DataFrame, c: str, anchor, days: int = TRAILING_DAYS) -> DataFrame:
    """Rows on or after ``anchor - days``; there is no upper bound."""
    return df.filter(F.col(c) >= F.date_sub(_date(anchor), days))


def station_readings(measurement: DataFrame) -> DataFrame:
    """Readings per station code, most active first, ranked 1.. with ties broken by code."""
    counts = measurement.groupBy("station").agg(F.count(F.lit(1)).alias("observations"))
    return ordering.global_rank(counts, [F.col("observations").desc(), F.col("station").asc()], "activity_rank")


def most_active_station(measurement: DataFrame) -> str | None:
    """The code of the station with the most readings (ties: smallest code), fetched once.

    A literal code lets the station filter reach the Parquet scan.
    """
    counts = measurement.groupBy("station").agg(F.count(F.lit(1)).alias("observations"))
    row = counts.orderBy(F.col("observations").desc(), F.col("station").asc()).select("station").first()
    return None if row is None else row[0]


def last_year_precipitation(measurement: DataFrame, anchor=None) -> DataFrame:
    """Every ``(date, precipitation)`` reading since ``anchor`` minus 365 days, not aggregated."""
    anchor = latest_date(measurement) if anchor is None else anchor
    return trailing_days(measurement, "date", anchor).select("date", F.col("prcp").alias("precipitation"))


def temperature_summary(measurement: DataFrame, station=None) -> DataFrame:
    """Lowest, highest and mean temperature ever recorded at one station."""
    code = most_active_station(measurement) if station is None else station
    return (
        measurement.filter(F.col("station") == F.lit(code))
        .agg(F.min("tobs").alias("lowest"), F.max("tobs").alias("highest"), F.avg("tobs").alias("average"))
        .select(F.lit(code).cast("string").alias("station"), "lowest", "highest", "average")
    )


def station_tobs_histogram(measurement: DataFrame, station=None, anchor=None, bins: int = 12) -> DataFrame:
    """Equal-width histogram of one station's temperatures over the trailing year."""
    code = most_active_station(measurement) if station is None else station
    anchor = latest_date(measurement) if anchor is None else anchor
    values = trailing_days(measurement.filter(F.col("station") == F.lit(code)), "date", anchor)
    return profile.histogram(values, "tobs", bins)


def dry_spells(measurement: DataFrame) -> DataFrame:
    """Every longest run of consecutive dry days at a station: ``station, first_day, last_day, days``.

    A day is dry if some reading of it has precipitation and none has more than zero, so that
    repeated and late readings don't matter.  Readings become days before anything is sorted;
    a station has at most one row a day.
    """
    dry = measurement.groupBy("station", "date").agg(F.max("prcp").alias("prcp")).where("prcp <= 0")
    number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = dry.withColumn("run", F.date_sub("date", number))  # the same for all days of a run
    return (
        runs.groupBy("station", "run")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"))
        .drop("run")
    )


# ---------------------------------------------------------------- queries over a folder


def station_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of dry days at each station."""
    return dry_spells(tables.measurement(spark, folder))


def precipitation_last_year(spark: SparkSession, folder: str, anchor=None) -> DataFrame:
    """Every precipitation reading of the trailing year (default: up to the latest date)."""
    return last_year_precipitation(tables.measurement(spark, folder), anchor)


def precipitation_summary(spark: SparkSession, folder: str, anchor=None) -> DataFrame:
    """Summary statistics of the trailing year's precipitation readings."""
    return profile.describe(precipitation_last_year(spark, folder, anchor), "precipitation")


def station_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the station table with a station code (not a distinct count)."""
    return profile.count_values(tables.station(spark, folder), "station", "stations")


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by how many readings they reported."""
    return station_readings(tables.measurement(spark, folder))


def top_station_temperatures(spark: SparkSession, folder: str, station: str | None = None) -> DataFrame:
    """Lowest, highest and average temperature at the most active (or given) station."""
    return temperature_summary(tables.measurement(spark, folder), station)


def top_station_tobs_histogram(
    spark: SparkSession, folder: str, station: str | None = None, anchor=None, bins: int = 12
) -> DataFrame:
    """Histogram of the most active station's temperatures over the trailing year."""
    return station_tobs_histogram(tables.measurement(spark, folder), station, anchor, bins)


def temperature_range_between(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Minimum, mean and maximum temperature over all stations between two dates (inclusive)."""
    m = tables.measurement(spark, folder)
    if start is not None:
        m = m.filter(F.col("date") >= _date(start))
    if end is not None:
        m = m.filter(F.col("date") <= _date(end))
    return profile.min_max_avg(m, "tobs", ("tmin", "tmax", "tavg")).select("tmin", "tavg", "tmax")


def station_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: readings, days covered, rain days, total rain, mean temperature."""
    m = tables.measurement(spark, folder)
    return (
        m.groupBy("station", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("date").alias("days"),
            F.count_if(F.col("prcp") > 0).alias("rain_days"),
            F.sum("prcp").alias("total_prcp"),
            F.avg("tobs").alias("mean_tobs"),
        )
    )


def measurement_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Station days with two or more readings, and whether the readings agree."""
    m = tables.measurement(spark, folder)

    def same(c: str) -> Column:
        # All NULL, or no NULL and one value: NULL counts as equal to NULL.
        return (F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)))

    return (
        m.groupBy("station", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (same("prcp") & same("tobs")).alias("agree"),
        )
        .filter(F.col("readings") >= 2)
    )


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each station row with its name, elevation, reading count and first and last day."""
    s = tables.station(spark, folder)
    per_station = tables.measurement(spark, folder).groupBy("station").agg(
        F.count(F.lit(1)).alias("observations"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return s.join(per_station, "station", "left").select(
        "station",
        "name",
        "elevation",
        F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
        "first_date",
        "last_date",
    )


def climate_report(spark: SparkSession, folder: str, station: str | None = None, anchor=None, bins: int = 12) -> DataFrame:
    """The station report in one long table.

    Sections: ``station_count`` (one row), ``activity`` (one row per station code, ranked),
    ``temperature`` (lowest, highest and average at the most active station) and
    ``histogram`` (its trailing-year temperatures in ``bins`` equal-width bins).  ``item``
    names the row, ``position`` orders rows in a section, and ``value``, ``lower`` and
    ``upper`` carry the numbers.
    """
    m = tables.measurement(spark, folder)
    # One pass over the readings gives the ranking, every station's temperatures and the latest date.
    stations = m.groupBy("station").agg(
        F.count("*").alias("observations"), F.min("tobs").alias("lowest"), F.max("tobs").alias("highest"),
        F.avg("tobs").alias("average"), F.max("date").alias("latest"),
    )
    ranked = ordering.global_rank(stations, [F.col("observations").desc(), F.col("station").asc()], "activity_rank")
    busiest, latest = ranked.agg(F.min_by("station", "activity_rank"), F.max("latest")).first()
    code = busiest if station is None else station
    extremes = ranked.where(F.col("station") == F.lit(code)).agg(*[F.max(c).alias(c) for c in ("lowest", "highest", "average")])

    def section(name: str, df: DataFrame, item: Column, position, value, lower=None, upper=None) -> DataFrame:
        numbers = {"value": value, "lower": lower, "upper": upper}
        return df.select(
            F.lit(name).alias("section"), item.alias("item"), F.lit(position).cast("bigint").alias("position"),
            *[F.lit(c).cast("double").alias(n) for n, c in numbers.items()],
        )

    bins_found = station_tobs_histogram(m, code, latest if anchor is None else anchor, bins)
    parts = [
        section("station_count", station_count(spark, folder), F.lit("stations"), 1, F.col("stations")),
        section("activity", ranked, F.col("station"), F.col("activity_rank"), F.col("observations")),
        *[section("temperature", extremes, F.lit(c), i, F.col(c)) for i, c in enumerate(("lowest", "highest", "average"), 1)],
        section("histogram", bins_found, F.concat(F.lit("bin_"), F.col("bin")), F.col("bin"), F.col("count"), F.col("lower"), F.col("upper")),
    ]
    return reduce(DataFrame.unionByName, parts)
