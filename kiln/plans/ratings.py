"""Rating distributions, summaries and activity reports.

The ratings table is the large one: a single film can hold a tenth of all rows and user
activity is heavily skewed.  Every job here aggregates before it joins, with map-side
combining, so a hot film or user shrinks to one partial row per task before any shuffle,
and joins only ever see one row per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import casts, text
from kiln.operators import approx, ordering, pivot, profile
from kiln.plans import catalogue as cat
from kiln.sources import tables


def utc_day(epoch_seconds) -> F.Column:
    """Calendar day (UTC) of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def film_summary(ratings: DataFrame) -> DataFrame:
    """Per non-NULL film: ratings, distinct raters, mean rating, first and last time."""
    return (
        ratings.filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count("rating").alias("ratings"),
            F.count_distinct("userId").alias("raters"),
            F.avg("rating").alias("mean_rating"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def rating_distribution(films: DataFrame, ratings: DataFrame, id_col: str = "id", values=pivot.HALF_STARS) -> DataFrame:
    """Each film row with its count of ratings at every rating value, 0 when unrated."""
    counts = pivot.pivot_counts(ratings, "movieId", "rating", "userId", prefix="rating_", values=values)
    return pivot.attach_counts(films, counts, id_col, "movieId")


def ratings_by_genre(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films and ratings of each genre: ``genre, films, rated_films, ratings, mean_rating``.

    ``catalogue`` is the raw table; films are its distinct whole ids with adult 'False'.  A
    film counts once in every genre that one of its rows names, and under NULL if none does.
    Ratings are added up by film before they meet the genres.
    """
    names = F.transform(text.record_list(F.col("genres"), "name:string"), lambda g: g["name"])
    films = (
        catalogue.where("adult = 'False'")
        .select(casts.cast_lenient_integral(F.col("id")).alias("id"), names.alias("names"))
        .where("id is not null")
        .groupBy("id")
        .agg(F.array_compact(F.array_distinct(F.flatten(F.collect_set("names")))).alias("genres"))
    )
    rated = ratings.where("rating is not null").groupBy("movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    return (
        films.join(rated, films["id"] == rated["movieId"], "left")
        .select(F.explode_outer("genres").alias("genre"), "n", "total")
        .groupBy("genre")
        .agg(
            F.count("*").alias("films"),
            F.count("n").alias("rated_films"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )


# ---------------------------------------------------------------- queries over a folder


def genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """How many films each genre has, and how users rate them."""
    return ratings_by_genre(tables.film_catalog(spark, folder), tables.ratings(spark, folder))


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raters per film and rating value."""
    return pivot.group_count(tables.ratings(spark, folder), ["movieId", "rating"], "userId", "count")


def rating_count_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated film with one count column per observed rating value."""
    return pivot.pivot_counts(tables.ratings(spark, folder), "movieId", "rating", "userId", prefix="rating_")


def catalogue_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean catalogue film with its count of ratings at every half-star value."""
    films = cat.clean_catalogue(spark, folder).select("id", "imdb_id", "title")
    return rating_distribution(films, tables.ratings(spark, folder))


def rating_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with epoch seconds turned into timestamps."""
    r = tables.ratings(spark, folder)
    return r.select("userId", "movieId", "rating", F.timestamp_seconds("timestamp").alias("rated_at"))


def ratings_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, min, exact quartiles and max of all ratings."""
    return profile.describe(tables.ratings(spark, folder), "rating")


def rating_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of all rating values."""
    return profile.histogram(tables.ratings(spark, folder), "rating", bins)


def film_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: ratings, distinct raters, mean rating, first and last rating time."""
    return film_summary(tables.ratings(spark, folder))


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct raters, distinct films and mean rating per UTC calendar year."""
    r = tables.ratings(spark, folder)
    return (
        r.select(F.year(utc_day(F.col("timestamp"))).alias("year"), "userId", "movieId", "rating")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("userId").alias("raters"),
            F.count_distinct("movieId").alias("films"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def top_rated_films(spark: SparkSession, folder: str, k: int = 100, min_ratings: int = 50) -> DataFrame:
    """The k best-rated films with at least ``min_ratings`` ratings, with catalogue titles."""
    summary = film_summary(tables.ratings(spark, folder)).filter(F.col("ratings") >= F.lit(min_ratings))
    order = [F.col("mean_rating").desc(), F.col("ratings").desc(), F.col("movieId").asc()]
    top = summary.orderBy(*order).limit(k)
    titles = (
        cat.clean_catalogue(spark, folder)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("title").alias("title"))
    )
    ranked = ordering.rank_by(top, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    return ranked.join(titles, ranked["movieId"] == titles["id"], "left").select(
        "rank", "movieId", "title", "ratings", "mean_rating"
    )


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows, distinct films, mean rating and first and last rating time."""
    r = tables.ratings(spark, folder)
    return (
        r.filter(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("movieId").alias("films"),
            F.avg("rating").alias("mean_rating"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def unrated_and_orphan_films(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films without ratings, and rated ids missing from the catalogue."""
    films = cat.clean_catalogue(spark, folder).filter(F.col("id").isNotNull()).select(F.col("id").alias("movieId")).distinct()
    rated = tables.ratings(spark, folder).filter(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows")
    )
    both = films.withColumn("_film", F.lit(True)).join(rated, "movieId", "full_outer")
    return both.filter(F.col("_film").isNull() | F.col("rows").isNull()).select(
        "movieId",
        F.when(F.col("_film").isNull(), F.lit("orphan")).otherwise(F.lit("unrated")).alias("kind"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def film_distinct_raters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per film (HyperLogLog++, 1% standard error)."""
    return approx.distinct_estimate(tables.ratings(spark, folder), "movieId", "userId", "raters_estimate")


def film_median_rating_approx(spark: SparkSession, folder: str, min_ratings: int = 100) -> DataFrame:
    """Approximate median rating of each film with at least ``min_ratings`` ratings."""
    est = approx.median_estimate(tables.ratings(spark, folder), "movieId", "rating", min_ratings)
    return est.select("movieId", F.col("n").alias("ratings"), "median_estimate")


def heavy_films_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Films holding more than ``share`` of all rating rows, with their row counts."""
    hh = approx.heavy_hitters(tables.ratings(spark, folder), "movieId", share)
    return hh.filter(F.col("movieId").isNotNull()).select("movieId", F.col("rows").alias("rows_estimate"))
