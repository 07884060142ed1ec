"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def wiki_films(spark: SparkSession, folder: str) -> DataFrame:
    """Infobox records: ``record_id BIGINT`` (input order) and ``body`` (one JSON object)."""
    return read_table(spark, folder, "wiki_films")


def film_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Film catalogue with every column as text, as read from its CSV."""
    return read_table(spark, folder, "film_catalog")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """User ratings: ``userId, movieId BIGINT, rating DOUBLE, timestamp BIGINT`` (epoch seconds)."""
    return read_table(spark, folder, "ratings")


def taste_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings by users who share tastes, with the columns of ``ratings``."""
    return read_table(spark, folder, "taste_ratings")


def measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily station readings: ``id, station, date, prcp, tobs``."""
    return read_table(spark, folder, "measurement")


def station(spark: SparkSession, folder: str) -> DataFrame:
    """Weather stations: ``station, name, latitude, longitude, elevation``."""
    return read_table(spark, folder, "station")
