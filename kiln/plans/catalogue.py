"""Film catalogue: domain checks, strict typing and profiles of the raw text table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kiln.functions import casts as C
from kiln.functions import patterns as P
from kiln.operators import clean, profile
from kiln.session import fresh_work_path
from kiln.sources import tables

# Output columns of the typed catalogue, in order, with their conversion.
CLEAN_COLUMNS = (
    "id", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id", "original_language",
    "original_title", "overview", "popularity", "poster_path", "production_companies",
    "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
)


def clean_catalogue_table(raw: DataFrame) -> DataFrame:
    """Keep rows whose ``adult`` is exactly ``'False'`` and give the columns their types.

    The filter also removes shifted, malformed rows.  ``id`` and ``budget`` become bigint,
    ``popularity`` double and ``release_date`` a date; these are strict, so a kept row with a
    missing budget or with text that is not a valid value fails the job.  ``runtime``,
    ``revenue`` and ``vote_average`` become double and ``vote_count`` bigint leniently.
    ``video`` is true only for the text ``'True'``.  Every conversion is guarded by the
    adult test, so a row that the filter drops can never raise, whatever order the
    optimizer evaluates predicates in.
    """
    keep = F.col("adult") == F.lit("False")
    return raw.filter(keep).filter(_validated(keep)).select(*_typed_columns(keep))


def _typed_columns(keep: Column) -> list[Column]:
    """CLEAN_COLUMNS with their types; those that are no text are NULL where ``keep`` is not true."""
    typed = {
        "id": C.cast_strict(F.col("id"), "bigint", "id"),
        "budget": C.cast_strict(F.col("budget"), "bigint", "budget", allow_null=False),
        "popularity": C.cast_strict(F.col("popularity"), "double", "popularity"),
        "release_date": C.date_strict(F.col("release_date"), "release_date"),
        "revenue": C.cast_lenient(F.col("revenue"), "double"),
        "runtime": C.cast_lenient(F.col("runtime"), "double"),
        "vote_average": C.cast_lenient(F.col("vote_average"), "double"),
        "vote_count": C.cast_lenient_integral(F.col("vote_count"), "bigint"),
        "video": C.to_flag(F.col("video"), "True"),
    }
    return [F.when(keep, typed[c]).alias(c) if c in typed else F.col(c) for c in CLEAN_COLUMNS]


def _faults() -> dict[str, Column]:
    """For each strictly typed column, whether its text is missing or no valid value."""
    return {
        "id": F.col("id").isNotNull() & C.cast_lenient_integral(F.col("id"), "bigint").isNull(),
        "budget": F.col("budget").isNull() | C.cast_lenient_integral(F.col("budget"), "bigint").isNull(),
        "popularity": F.col("popularity").isNotNull() & C.cast_lenient(F.col("popularity"), "double").isNull(),
        "release_date": F.col("release_date").isNotNull() & F.try_to_date(F.col("release_date"), "yyyy-MM-dd").isNull(),
    }


def _validated(keep: Column) -> Column:
    """A row condition that is true for every valid kept row and fails the job otherwise.

    It is a filter rather than only a column, so a job that reads a few columns of the
    typed catalogue still checks every strict column: Catalyst prunes unused columns but
    never a filter.
    """
    cond = F  # its first ``when`` starts the condition
    for name, bad in _faults().items():
        message = F.concat(
            F.lit("catalogue row with id "), F.coalesce(F.col("id"), F.lit("NULL")),
            F.lit(f" has a missing or invalid {name}: "), F.coalesce(F.col(name), F.lit("NULL")),
        )
        cond = cond.when(keep & bad, F.raise_error(message))
    return cond.otherwise(F.lit(True))


def load_with_quarantine(raw: DataFrame, target: str) -> dict[str, int]:
    """Type the catalogue without failing: write good rows and rows with faults to the new table ``target``.

    Rows with adult 'True' are left out.  One pass writes both kinds, marked by ``set_aside``,
    so that either all of the load is there or none; ``good_rows`` and ``rows_set_aside``
    read them.  Returns how
    many rows were ``left_out``, ``good`` and ``set_aside``, which add up to the input.
    """
    adult = F.col("adult").eqNullSafe("True")
    faults = {"adult": ~F.col("adult").eqNullSafe("False"), **_faults()}
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in faults.items()]))
    good = F.size("reasons") == 0
    counts = Observation("catalogue load")
    checked = raw.withColumn("reasons", reasons).observe(
        counts,
        F.count_if(adult).alias("left_out"),
        F.count_if(~adult & good).alias("good"),
        F.count_if(~adult & ~good).alias("set_aside"),
    )
    given = F.when(~good, F.struct(*[F.col(f"`{c}`") for c in raw.columns])).alias("given")
    rows = checked.where(~adult).select(*_typed_columns(good), given, "reasons", (~good).alias("set_aside"))
    rows.write.parquet(target)
    return {name: int(n) for name, n in counts.get.items()}


def good_rows(spark: SparkSession, target: str) -> DataFrame:
    """The typed rows of a load, with the columns of ``clean_catalogue_table``."""
    return spark.read.parquet(target).where("not set_aside").select(*CLEAN_COLUMNS)


def rows_set_aside(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a load that have faults: all columns as given, and ``reasons``, the columns at fault."""
    return spark.read.parquet(target).where("set_aside").select("given.*", "reasons")


def catalogue_bad_adult_rows(raw: DataFrame) -> DataFrame:
    """Rows whose adult flag is NULL or any text other than ``'True'``/``'False'``."""
    return clean.outside_domain(raw, "adult", P.ADULT_VALUES).select("id", "adult", "title")


def duplicate_ids(raw: DataFrame, key: str = "id") -> DataFrame:
    """Keys occurring in two or more rows, with how many distinct rows they hold.

    Distinct rows compare every column, NULL equal to NULL (grouping semantics).  Repeated
    keys are found first, so that only their rows are moved whole.
    """
    repeated = raw.groupBy(F.col(key).alias("repeated_key")).count().where("count >= 2")
    rows = raw.join(repeated, F.col(key).eqNullSafe(F.col("repeated_key")), "left_semi")
    everything = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(everything).alias("distinct_rows"))


# ---------------------------------------------------------------- queries over a folder


def clean_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The typed catalogue without adult and malformed rows."""
    return clean_catalogue_table(tables.film_catalog(spark, folder))


def catalogue_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue, set rows with faults aside and say what is wrong with each."""
    target = fresh_work_path(spark, "catalogue")
    load_with_quarantine(tables.film_catalog(spark, folder), target)
    return rows_set_aside(spark, target).select("id", "adult", "title", "reasons")


def catalogue_bad_adult(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with an adult flag outside True/False, NULL included."""
    return catalogue_bad_adult_rows(tables.film_catalog(spark, folder))


def catalogue_video_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each non-NULL video flag text."""
    return profile.value_counts(tables.film_catalog(spark, folder), "video", dropna=True, count_name="rows")


def catalogue_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and non-NULL counts of every raw catalogue column."""
    return profile.column_profile(tables.film_catalog(spark, folder))


def catalogue_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue columns holding a single value (NULL counting as one) in every row."""
    return profile.constant_columns(clean_catalogue(spark, folder))


def catalogue_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue ids occurring more than once, and how many distinct rows they hold."""
    return duplicate_ids(tables.film_catalog(spark, folder), "id")
