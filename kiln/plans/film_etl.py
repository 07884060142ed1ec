"""The film load: clean both film sources, reconcile them, attach rating distributions and
write the three output tables; plus the restartable bulk load of the raw ratings.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans import catalogue as cat
from kiln.plans import infobox as ib
from kiln.plans import reconcile as rec
from kiln.session import fresh_work_path, work_path
from kiln.sources import files, raw, sinks, tables

RATINGS_COLUMNS = ("userId", "movieId", "rating", "timestamp")
RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
FILM_TABLES = ("movies", "movies_ratings", "ratings")
REPORT = "table string, rows bigint"
RUN = "run-"


def bulk_load_ratings(
    spark: SparkSession,
    folder: str,
    target: str,
    load_id: str,
    checkpoint: str,
    max_files_per_trigger: int | None = files.DEFAULT_FILES_PER_BATCH,
) -> int:
    """Append every raw ratings row unchanged to ``target``; returns the rows added by this call.

    The ratings are read as a stream, file by file, so a stopped load restarted with the
    same ``load_id`` and ``checkpoint`` continues where it stopped and the finished target
    holds each input row exactly as often as the input does.  ``timestamp`` stays in epoch
    seconds.
    """
    stream = files.read_table_stream(spark, folder, "ratings", max_files_per_trigger)
    return sinks.restartable_append(stream.select(*RATINGS_COLUMNS), target, load_id, checkpoint)


def write_film_tables(records: DataFrame, catalogue: DataFrame, ratings: DataFrame, target: str) -> DataFrame:
    """Write ``movies``, ``movies_ratings`` and ``ratings`` as a new run under ``target``; report row counts.

    ``records`` are infobox records (record_id, rec), ``catalogue`` the film catalogue as
    text.  ``movies`` is written once and read back to build ``movies_ratings``, so the
    cleaning and the reconciliation run once for both tables.  Every run has a folder of its
    own and writes its report last, so a rerun, also after a stop, replaces the tables that
    ``latest_film_tables`` finds without touching older ones.  Returns ``(table, rows)``.
    """
    spark = records.sparkSession
    run = f"{target}/{RUN}{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    films = rec.build_films(ib.clean_infobox_table(records), cat.clean_catalogue_table(catalogue))
    sinks.replace_table(films, f"{run}/movies")
    sinks.replace_table(rec.films_with_rating_counts(spark.read.parquet(f"{run}/movies"), ratings), f"{run}/movies_ratings")
    sinks.replace_table(ratings.select(*RATINGS_COLUMNS), f"{run}/ratings")
    counts = [(name, spark.read.parquet(f"{run}/{name}").count()) for name in FILM_TABLES]
    sinks.replace_table(spark.createDataFrame(counts, REPORT).coalesce(1), f"{run}/report")
    return spark.read.schema(REPORT).parquet(f"{run}/report")


def latest_film_tables(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete run under ``target``, None if there is none."""
    for name in sorted(files.child_dirs(spark, target), reverse=True):
        report = f"{target}/{name}/report"
        if name.startswith(RUN) and files.exists(spark, report) and not spark.read.schema(REPORT).parquet(report).isEmpty():
            return f"{target}/{name}"
    return None


def run_film_pipeline(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """``write_film_tables`` from the Parquet tables in ``folder``."""
    records = ib.records_of(tables.wiki_films(spark, folder))
    return write_film_tables(records, tables.film_catalog(spark, folder), tables.ratings(spark, folder), target)


def run_from_raw_files(spark: SparkSession, records_json: str, catalogue_csv: str, ratings_csv: str, target: str) -> DataFrame:
    """``write_film_tables`` from raw files: JSON records, and the catalogue and ratings as CSV.

    Paths that end in ``.jsonl`` hold one record a line, others an array of records.
    """
    read = raw.read_json_lines if records_json.endswith(".jsonl") else raw.read_json_array
    ratings = spark.read.schema(RATINGS_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(ratings_csv)
    return write_film_tables(read(spark, records_json), raw.read_text_csv(spark, catalogue_csv), ratings, target)


# ---------------------------------------------------------------- queries over a folder


def film_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the film load into a new folder under the checkpoint folder; report row counts."""
    return run_film_pipeline(spark, folder, fresh_work_path(spark, "film_etl"))


def ratings_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw ratings into a table of their own; one row with the rows this call loaded.

    A call after a stop goes on with the same load; a rewritten source starts a new one.
    """
    target = work_path(spark, f"ratings_load-{files.table_version(spark, folder, 'ratings')}")
    loaded = bulk_load_ratings(spark, folder, f"{target}/ratings", "initial", f"{target}/_checkpoint")
    return spark.range(1).select(F.lit(loaded).cast("bigint").alias("rows_loaded"))
