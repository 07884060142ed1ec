"""Incremental rating and weather summaries kept up to date from streamed tables.

Each job reads a table as a stream, keeps running aggregates per key in the state store
and can be stopped and restarted at any point (see ``kiln.streaming.incremental``).
Distinct counts are not kept as sets inside one state row: the state is keyed by the
pair (day, user) or (date, station), and the distinct count is the number of such keys,
so a busy day never concentrates its users in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.ratings import utc_day
from kiln.session import work_path
from kiln.sources import files
from kiln.streaming.incremental import compact, current_state, run_incremental

FILM_STATE = "movieId bigint, rows bigint, rated bigint, rating_sum double"
DAY_USER_STATE = "day date, userId bigint, rows bigint"
DATE_STATION_STATE = "date date, station string, readings bigint, prcp_sum double, max_tobs double"
USER_FILM_STATE = "userId bigint, movieId bigint, rating double, timestamp bigint"


def film_totals_stream(ratings_stream: DataFrame) -> DataFrame:
    """Running per-film totals: all rows, rated rows and the sum of ratings."""
    return (
        ratings_stream.filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def film_distribution(state: DataFrame) -> DataFrame:
    return state.select(
        "movieId",
        "rows",
        "rated",
        F.when(F.col("rated") > 0, F.col("rating_sum")).alias("rating_sum"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("mean_rating"),
    )


def day_user_stream(ratings_stream: DataFrame) -> DataFrame:
    """Running row counts per (UTC day, user); NULL users are one key per day."""
    return ratings_stream.groupBy(utc_day(F.col("timestamp")).alias("day"), "userId").agg(F.count(F.lit(1)).alias("rows"))


def daily_ratings(state: DataFrame) -> DataFrame:
    return state.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("userId").alias("raters"))


def date_station_stream(measurement_stream: DataFrame) -> DataFrame:
    """Running readings, rain total and highest temperature per (date, station)."""
    return measurement_stream.groupBy("date", "station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("prcp").alias("prcp_sum"),
        F.max("tobs").alias("max_tobs"),
    )


def daily_network(state: DataFrame) -> DataFrame:
    return state.groupBy("date").agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("prcp_sum").alias("total_prcp"),
        F.max("max_tobs").alias("max_tobs"),
    )


def newest_rating_stream(ratings_stream: DataFrame) -> DataFrame:
    """The newest rating of each user and film, the highest of several given at that time.

    The result depends on the rows alone, not on their order: a late row can't replace a
    newer one, and a repeated row changes nothing.
    """
    newest = F.max(F.struct("timestamp", "rating")).alias("newest")
    return ratings_stream.dropna(subset=["userId", "movieId", "rating"]).groupBy("userId", "movieId").agg(newest).select(
        "userId", "movieId", "newest.rating", "newest.timestamp"
    )


def ratings_distribution_job(spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger=files.DEFAULT_FILES_PER_BATCH, on_batch=None) -> DataFrame:
    stream = files.read_table_stream(spark, folder, "ratings", max_files_per_trigger)
    run_incremental(film_totals_stream(stream), state_dir, on_batch)
    compact(spark, state_dir, ["movieId"], FILM_STATE)
    return film_distribution(current_state(spark, state_dir, ["movieId"], FILM_STATE))


def ratings_daily_job(spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger=files.DEFAULT_FILES_PER_BATCH, on_batch=None) -> DataFrame:
    stream = files.read_table_stream(spark, folder, "ratings", max_files_per_trigger)
    run_incremental(day_user_stream(stream), state_dir, on_batch)
    compact(spark, state_dir, ["day", "userId"], DAY_USER_STATE)
    return daily_ratings(current_state(spark, state_dir, ["day", "userId"], DAY_USER_STATE))


def measurement_daily_job(spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger=files.DEFAULT_FILES_PER_BATCH, on_batch=None) -> DataFrame:
    stream = files.read_table_stream(spark, folder, "measurement", max_files_per_trigger)
    run_incremental(date_station_stream(stream), state_dir, on_batch)
    compact(spark, state_dir, ["date", "station"], DATE_STATION_STATE)
    return daily_network(current_state(spark, state_dir, ["date", "station"], DATE_STATION_STATE))


def current_ratings_job(spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger=files.DEFAULT_FILES_PER_BATCH, on_batch=None) -> DataFrame:
    stream = files.read_table_stream(spark, folder, "ratings", max_files_per_trigger)
    run_incremental(newest_rating_stream(stream), state_dir, on_batch)
    compact(spark, state_dir, ["userId", "movieId"], USER_FILM_STATE)
    return current_state(spark, state_dir, ["userId", "movieId"], USER_FILM_STATE)


def _state_dir(spark: SparkSession, job: str, folder: str, table: str) -> str:
    return work_path(spark, "streams", f"{job}-{files.table_version(spark, folder, table)}")


# ---------------------------------------------------------------- queries over a folder
# Progress is kept per job and source table under the configured checkpoint folder, so a
# repeated call continues where the last one stopped, also in a new session.  A table that
# was rewritten starts afresh.


def ratings_stream_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per-film rating totals maintained from the ratings stream."""
    return ratings_distribution_job(spark, folder, _state_dir(spark, "ratings_distribution", folder, "ratings"))


def ratings_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and distinct raters per UTC day, maintained from the ratings stream."""
    return ratings_daily_job(spark, folder, _state_dir(spark, "ratings_daily", folder, "ratings"))


def measurement_stream_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network summary maintained from the station readings stream."""
    return measurement_daily_job(spark, folder, _state_dir(spark, "measurement_daily", folder, "measurement"))


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating that each user last gave each film, kept up to date from the ratings stream."""
    return current_ratings_job(spark, folder, _state_dir(spark, "current_ratings", folder, "ratings"))
