"""Incremental jobs and loads: results equal the batch answer, also after a stop mid-run."""

import os
import shutil
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import norm
from kiln.plans import film_etl, reconcile
from kiln.plans.ratings import utc_day
from kiln.sources import files
from kiln.streaming import jobs

PIECES = 5


class Stop(Exception):
    """Raised from a batch hook to stop a run part way, as a lost driver would."""


@pytest.fixture(scope="module")
def split_folder(spark, odd):
    """The odd ratings and readings, shuffled out of order and split into several files."""
    folder = tempfile.mkdtemp(prefix="kiln-stream-src-")
    for name in ("ratings", "measurement"):
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        df.orderBy(F.rand(3)).repartition(PIECES).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def stop_at(batch):
    def hook(batch_id):
        if batch_id == batch:
            raise Stop(f"stopped at batch {batch_id}")

    return hook


def as_set(df, key):
    return {tuple(norm(v) for v in r[:len(key)]): tuple(norm(v) for v in r[len(key):]) for r in df.collect()}


def batch_film_totals(spark, folder):
    r = spark.read.parquet(os.path.join(folder, "ratings.parquet"))
    return r.filter(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("mean_rating"),
    )


def batch_daily_ratings(spark, folder):
    r = spark.read.parquet(os.path.join(folder, "ratings.parquet"))
    return r.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("raters")
    )


def batch_daily_network(spark, folder):
    m = spark.read.parquet(os.path.join(folder, "measurement.parquet"))
    return m.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station").alias("stations"),
        F.sum("prcp").alias("total_prcp"),
        F.max("tobs").alias("max_tobs"),
    )


CASES = [
    (jobs.ratings_distribution_job, batch_film_totals, ["movieId"]),
    (jobs.ratings_daily_job, batch_daily_ratings, ["day"]),
    (jobs.measurement_daily_job, batch_daily_network, ["date"]),
]


@pytest.mark.parametrize("job,batch,key", CASES, ids=["film_totals", "daily_ratings", "daily_network"])
def test_stream_resumes_after_a_stop(spark, split_folder, job, batch, key):
    state = tempfile.mkdtemp(prefix="kiln-stream-state-")
    with pytest.raises(Exception, match="stopped at batch 2"):
        job(spark, split_folder, state, max_files_per_trigger=1, on_batch=stop_at(2))
    resumed = job(spark, split_folder, state, max_files_per_trigger=1)
    expected = batch(spark, split_folder)
    assert as_set(resumed, key) == as_set(expected, key)
    # Running again finds nothing new and changes nothing.
    again = job(spark, split_folder, state, max_files_per_trigger=1)
    assert as_set(again, key) == as_set(expected, key)


def test_stream_in_one_go_equals_batch(spark, split_folder):
    state = tempfile.mkdtemp(prefix="kiln-stream-state-")
    got = jobs.ratings_distribution_job(spark, split_folder, state)
    assert as_set(got, ["movieId"]) == as_set(batch_film_totals(spark, split_folder), ["movieId"])


def test_table_version_changes_when_a_table_is_rewritten(spark):
    folder = tempfile.mkdtemp(prefix="kiln-version-")
    spark.range(5).write.parquet(f"{folder}/t.parquet")
    before = files.table_version(spark, folder, "t")
    spark.range(5).write.mode("append").parquet(f"{folder}/t.parquet")
    assert files.table_version(spark, folder, "t") == before
    spark.range(5).write.mode("overwrite").parquet(f"{folder}/t.parquet")
    assert files.table_version(spark, folder, "t") != before


RESUME = """
import sys
from kiln.session import build_session
from kiln.streaming import jobs
spark = build_session("local[2]", conf={"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2", "spark.ui.enabled": "false"})
print("rows", jobs.measurement_stream_daily(spark, sys.argv[2]).count())
"""


def test_streams_resume_in_a_new_session(spark, sf0001):
    shared = tempfile.mkdtemp(prefix="kiln-shared-")
    runs = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", RESUME, shared, sf0001], capture_output=True, text=True, check=True)
        runs.append(done.stdout.split("rows")[1])
    assert runs[0] == runs[1]
    (state,) = os.listdir(f"{shared}/streams")
    batches = [d for d in os.listdir(f"{shared}/streams/{state}/changes") if d.startswith("batch=")]
    assert batches == ["batch=0"]


def test_film_load_from_tables_and_again_from_raw_files(spark, sf0001):
    work = tempfile.mkdtemp(prefix="kiln-etl-")
    target = f"{work}/films"
    report = {r.table: r.rows for r in film_etl.run_film_pipeline(spark, sf0001, target).collect()}
    assert report["movies"] == report["movies_ratings"] == reconcile.reconcile_films(spark, sf0001).count()
    assert report["ratings"] == spark.read.parquet(os.path.join(sf0001, "ratings.parquet")).count()
    first = film_etl.latest_film_tables(spark, target)
    films = spark.read.parquet(f"{first}/movies_ratings")
    assert films.columns[:31] == [c for c, _ in reconcile.FILM_COLUMNS]
    assert all(c.startswith("rating_") for c in films.columns[31:])
    assert films.filter(F.col("rating_4_0").isNull()).count() == 0

    # A run that stopped before its report is passed over.
    os.makedirs(f"{target}/run-99990101T000000-stopped/report/_temporary")
    assert film_etl.latest_film_tables(spark, target) == first

    table = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    table("wiki_films").orderBy("record_id").select("body").coalesce(1).write.text(f"{work}/records.jsonl")
    csv = {"header": "true", "escape": '"', "quoteAll": "true"}
    table("film_catalog").write.options(**csv).csv(f"{work}/catalogue")
    table("ratings").write.option("header", "true").csv(f"{work}/ratings")
    again = film_etl.run_from_raw_files(spark, f"{work}/records.jsonl", f"{work}/catalogue", f"{work}/ratings", target)
    assert {r.table: r.rows for r in again.collect()} == report
    second = film_etl.latest_film_tables(spark, target)
    assert second != first
    # Lists of the same rows, compared as text since variants and lists do not sort.
    as_text = lambda run: sorted(map(str, spark.read.parquet(f"{run}/movies_ratings").collect()))
    assert as_text(second) == as_text(first)


DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_new_files_after_a_snapshot_are_added_to_it(spark, odd):
    folder = tempfile.mkdtemp(prefix="kiln-stream-grow-")
    ratings = spark.read.parquet(os.path.join(odd, "ratings.parquet")).orderBy(F.rand(5))
    first, second = ratings.randomSplit([0.6, 0.4], seed=5)
    first.repartition(3).write.parquet(os.path.join(folder, "ratings.parquet"))
    state = tempfile.mkdtemp(prefix="kiln-stream-state-")
    early = jobs.ratings_distribution_job(spark, folder, state, max_files_per_trigger=1)
    assert as_set(early, ["movieId"]) == as_set(batch_film_totals(spark, folder), ["movieId"])
    assert len(files.child_dirs(spark, f"{state}/snapshots")) == 1
    second.repartition(2).write.mode("append").parquet(os.path.join(folder, "ratings.parquet"))
    later = jobs.ratings_distribution_job(spark, folder, state, max_files_per_trigger=1)
    assert as_set(later, ["movieId"]) == as_set(batch_film_totals(spark, folder), ["movieId"])
    assert len(files.child_dirs(spark, f"{state}/snapshots")) == 2
