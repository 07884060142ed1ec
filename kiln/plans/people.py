"""The people behind the films: what they worked on and how it was received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import casts
from kiln.plans import infobox as ib
from kiln.sources import sinks, tables

ROLES = ("Director", "Producer(s)", "Writer(s)", "Starring", "Composer(s)", "Cinematography", "Editor(s)")
OUTER_SPACE = r"(?U)^\s+|\s+$"


def credits(films: DataFrame) -> DataFrame:
    """``role, name, record_id, imdb_id, year, box_office``: one row per film, role and name.

    ``films`` is the typed infobox table; a role or year that it lacks counts as NULL.
    """
    def names(role: str):
        return F.col(f"`{role}`") if role in films.columns else F.lit(None).cast("array<string>")

    lists = F.array(*[F.struct(F.lit(role).alias("role"), names(role).alias("names")) for role in ROLES])
    year = F.col("year") if "year" in films.columns else F.lit(None)
    found = films.select("record_id", "imdb_id", year.cast("bigint").alias("year"), "box_office", F.inline(lists))
    trimmed = F.array_distinct(F.transform("names", lambda n: F.regexp_replace(n, OUTER_SPACE, "")))
    return found.select("role", F.explode(trimmed).alias("name"), "record_id", "imdb_id", "year", "box_office").where("name != ''")


def people_summary(films: DataFrame, catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, years, box office and user ratings of every person in every role.

    ``catalogue`` is the raw table, which links IMDb ids to the ids that ratings use.  Ratings
    are added up by film before they meet people, and a film id counts once for a person
    even if several of the person's films share it.
    """
    work = sinks.written_once(credits(films), "film-credits")
    links = catalogue.where("adult = 'False' and imdb_id is not null").select(
        "imdb_id", casts.cast_lenient_integral(F.col("id")).alias("movieId")
    )
    rated = ratings.where("rating is not null").groupBy("movieId").agg(F.count("*").alias("ratings"), F.sum("rating").alias("total"))
    received = work.join(links, "imdb_id").select("role", "name", "movieId").distinct().join(rated, "movieId")
    both = work.unionByName(received, allowMissingColumns=True)
    ratings_count = F.coalesce(F.sum("ratings"), F.lit(0))
    return both.groupBy("role", "name").agg(
        F.count("record_id").alias("films"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("box_office").alias("box_office"),
        ratings_count.alias("ratings"),
        (F.sum("total") / F.sum("ratings")).alias("mean_rating"),
    )


# ---------------------------------------------------------------- queries over a folder


def film_people(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone who worked on the films, by role, with box office and user ratings."""
    films = ib.clean_infoboxes(spark, folder)
    return people_summary(films, tables.film_catalog(spark, folder), tables.ratings(spark, folder))
