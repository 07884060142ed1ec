"""Records and texts that put single cleaning rules to the test; all are made up."""

import json

from pyspark.sql import functions as F

from kiln.functions import casts, text
from kiln.operators import approx, records
from kiln.plans import infobox, reconcile


def film(number, **more):
    return {"Director": "A B", "imdb_link": f"https://example.com/title/tt{number:07}/", "title": f"Film {number}", **more}


def infobox_records(spark, bodies):
    rows = [(i, json.dumps(b)) for i, b in enumerate(bodies)]
    return infobox.records_of(spark.createDataFrame(rows, "record_id bigint, body string"))


def test_fields_that_differ_by_case_are_all_kept(spark):
    bodies = [film(i, Starring=["X", "Y"], starring="Z", budget="own", Budget="$2 million", imdb_id="own") for i in range(3)]
    table = infobox.clean_infobox_table(infobox_records(spark, bodies))
    row = table.orderBy("record_id").first().asDict()
    assert len({c.lower() for c in table.columns}) == len(table.columns)
    assert row["Starring"] == ["X", "Y"] and row["starring#2"] == ["Z"]
    assert row["budget"] == 2e6 and row["budget#2"] == ["own"]
    assert row["imdb_id"] == "tt0000000"


def test_own_id_key_counts_once(spark):
    bodies = [film(i, imdb_id="own", **({"Language": "en"} if i < 3 else {})) for i in range(20)]
    profile = infobox.field_profile(infobox.survivors(infobox_records(spark, bodies)))
    found = {r.field: (r.non_null, r.kept) for r in profile.collect()}
    assert found["imdb_id"] == (20, True)
    assert found["Language"] == (3, True)


def test_key_written_twice_counts_once(spark):
    body = '{"a": "1", "a": "2", "b": null}'
    rows = infobox.records_of(spark.createDataFrame([(1, body)], "record_id bigint, body string"))
    assert sorted(map(tuple, records.key_presence(rows).collect())) == [("a", True), ("b", False)]


def test_only_plain_numbers_are_numbers(spark):
    texts = ["90.5", " -1e3 ", ".5", "90f", "1.5d", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(casts.cast_lenient(F.col("t"), "double").alias("n"))
    assert [r.n for r in df.collect()] == [90.5, -1000.0, 0.5, None, None, None, None, None, None]


def test_minutes_only_means_the_whole_text(spark):
    df = spark.createDataFrame([("90 minutes",), ("90 minutes\n",), ("x\n90 minutes",)], "t string")
    assert [r[0] for r in df.select(text.duration_minutes_only(F.col("t"))).collect()] == [True, False, False]


def test_distinct_estimates_of_many_small_groups(spark):
    rows = spark.range(3000).select("id", F.explode(F.sequence(F.lit(1), 10 + F.col("id") % 11)).alias("n"))
    rated = rows.select("id", F.xxhash64("id", "n").alias("user"))
    found = approx.distinct_estimate(rated, "id", "user")
    assert found.where(F.abs(F.col("estimate") - (10 + F.col("id") % 11)) > 0.05 * (10 + F.col("id") % 11)).count() == 0


def test_film_table_without_mismatches(spark, sf001):
    every = reconcile.reconcile_films(spark, sf001)
    outliers = reconcile.release_date_outliers(spark, sf001)
    left = reconcile.films_without_mismatches(spark, sf001)
    assert left.schema == every.schema
    assert left.count() == every.count() - outliers.count()


def test_missing_titles(spark, sf001):
    pairs = reconcile.film_source_matches(spark, sf001).count()
    missing = reconcile.films_missing_title(spark, sf001)
    said = reconcile.title_disagreements(spark, sf001).where("title_kaggle is null or title_kaggle = ''")
    assert missing.count() < pairs
    columns = ["record_id", "kaggle_id", "title_wiki"]
    assert sorted(map(str, missing.select(columns).collect())) == sorted(map(str, said.select(columns).collect()))
