"""Loads that must not lose rows, and matches by title; all rows are made up except those of the tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kiln.functions import text
from kiln.plans import catalogue, climate, infobox, ratings, reconcile
from kiln.sources import raw, tables


def test_dry_spells_end_at_wet_missing_and_unknown_days(spark):
    days = {1: [0.0], 2: [0.0, None], 3: [None], 4: [0.0], 5: [0.0, 0.2], 6: [0.0, 0.0], 8: [0.0], 9: [-0.0]}
    rows = [(s, dt.date(2017, 1, d), p) for s in ("A", "A ") for d, ps in days.items() for p in ps if s == "A" or d > 5]
    rows += [("B", dt.date(2016, 12, 31), 0.0), ("B", dt.date(2017, 1, 1), 0.0)]
    found = climate.dry_spells(spark.createDataFrame(rows[::-1], "station string, date date, prcp double")).collect()
    day = lambda d: dt.date(2017, 1, d)
    assert sorted(map(tuple, found)) == [
        ("A", day(1), day(2), 2), ("A", day(4), day(4), 1), ("A", day(6), day(6), 1), ("A", day(8), day(9), 2),
        ("A ", day(6), day(6), 1), ("A ", day(8), day(9), 2), ("B", dt.date(2016, 12, 31), day(1), 2),
    ]


@pytest.mark.parametrize("station", [None, "nowhere"])
def test_climate_report_repeats_the_single_reports(spark, sf001, station):
    sections = {}
    for r in climate.climate_report(spark, sf001, station).collect():
        sections.setdefault(r.section, {})[r.position] = (r.item, r.value, r.lower, r.upper)
    assert sections.pop("station_count") == {1: ("stations", climate.station_count(spark, sf001).first()[0], None, None)}
    assert sections.pop("activity") == {r.activity_rank: (r.station, r.observations, None, None) for r in climate.station_activity(spark, sf001).collect()}
    top = climate.top_station_temperatures(spark, sf001, station).first()
    assert sections.pop("temperature") == {i: (n, top[n], None, None) for i, n in enumerate(("lowest", "highest", "average"), 1)}
    bins = climate.top_station_tobs_histogram(spark, sf001, station).collect()
    assert sections == ({"histogram": {r.bin: (f"bin_{r.bin}", r["count"], r.lower, r.upper) for r in bins}} if bins else {})


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quarantine_accounts_for_every_row(spark, tmp_path, name):
    rows = tables.film_catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))
    target = str(tmp_path / "load")
    counts = catalogue.load_with_quarantine(rows, target)
    good, aside = catalogue.good_rows(spark, target), catalogue.rows_set_aside(spark, target)
    assert counts == {"left_out": rows.where("adult = 'True'").count(), "good": good.count(), "set_aside": aside.count()}
    assert sum(counts.values()) == rows.count() and counts["set_aside"] > 0
    left = rows.where("not adult <=> 'True'").exceptAll(aside.select(rows.columns))
    typed = catalogue.clean_catalogue_table(spark.createDataFrame(left.collect(), left.schema))
    assert good.schema.simpleString() == typed.schema.simpleString()
    assert good.exceptAll(typed).isEmpty() and typed.exceptAll(good).isEmpty()


def test_quarantine_names_each_fault(spark, tmp_path):
    columns = ["adult", *catalogue.CLEAN_COLUMNS]
    base = dict.fromkeys(columns) | {"id": "1", "adult": "False", "budget": "0", "popularity": "1.5", "release_date": "1999-12-31"}
    cases = [
        ({}, None), ({"adult": "True", "budget": "?"}, "left out"), ({"id": None, "popularity": None, "release_date": None}, None), ({"budget": "12.0"}, None),
        ({"adult": None}, ["adult"]), ({"adult": "false"}, ["adult"]), ({"id": "1997-08-20", "budget": "/a.jpg"}, ["id", "budget"]), ({"budget": None}, ["budget"]),
        ({"id": "9223372036854775808"}, ["id"]), ({"popularity": "1.5d"}, ["popularity"]), ({"popularity": "NaN"}, ["popularity"]), ({"release_date": "2001-02-30"}, ["release_date"]),
        ({"release_date": "2001-2-3", "adult": " x", "id": "", "budget": "1.5", "popularity": "?"}, ["adult", "id", "budget", "popularity", "release_date"]),
    ]
    rows = [tuple((base | change | {"title": str(i)})[c] for c in columns) for i, (change, _) in enumerate(cases)]
    counts = catalogue.load_with_quarantine(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), str(tmp_path / "a"))
    found = {int(r.title): r.reasons for r in catalogue.rows_set_aside(spark, str(tmp_path / "a")).collect()}
    assert found == {i: faults for i, (_, faults) in enumerate(cases) if isinstance(faults, list)}
    assert counts == {"left_out": 1, "good": 3, "set_aside": len(found)}


def test_genres_of_odd_lists(spark):
    lists = {
        "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': \"Children's\"}]": ["Drama", "Children's"],
        "[{'name': 'Say \\'so\\' \"now\"', 'id': None}]": ["Say 'so' \"now\""],
        "[{'id': 3, 'name': 'caf\\xe9'}]": ["café"],
        "[]": [], "": None, "Drama": None, None: None,
    }
    frame = spark.createDataFrame([(t,) for t in lists], "t string")
    found = frame.select(text.record_list(F.col("t"), "name:string")["name"].alias("names")).collect()
    assert [r.names for r in found] == list(lists.values())
    films = [("1", "False", "[{'name': 'A'}, {'name': 'A'}]"), ("1", "False", "[{'name': 'B'}]"), ("2", "False", None), ("3", "True", "[{'name': 'A'}]"), ("x", "False", "[{'name': 'A'}]")]
    rated = [(1, 4.0), (1, 5.0), (1, None), (3, 1.0), (9, 1.0)]
    rows = ratings.ratings_by_genre(
        spark.createDataFrame(films, "id string, adult string, genres string"), spark.createDataFrame(rated, "movieId bigint, rating double")
    ).collect()
    assert {tuple(r) for r in rows} == {("A", 1, 1, 2, 4.5), ("B", 1, 1, 2, 4.5), (None, 1, 0, 0, None)}


def test_titles_match_by_spelling_and_year(spark):
    records = [
        '{"Director": "x", "title": " The  THING (film) ", "year": 1982}', '{"Directed by": null, "title": "The Thing", "year": 1982, "imdb_link": "/name/nm0000118"}',
        '{"Director": "x", "title": "The Thing", "year": 1983}', '{"Director": "x", "title": "The Thing", "year": 1982, "imdb_link": "/title/tt0084787/"}',
        '{"Director": "x", "title": "The Thing", "year": 1982, "No. of episodes": 3}', '{"Director": "x", "title": "(film)", "year": 1982}', '{"Director": "x", "title": "Amélie"}',
    ]
    films = [("7", "The thing", "1982-06-25"), ("7", "The thing", "1982-06-25"), ("8", "THE THING", "1982-01-01"), ("9", "The Thing!", "1982-01-01"), ("10", "(Film)", "1982-01-01"), ("11", "Amélie", None)]
    wiki = spark.createDataFrame(list(enumerate(records)), "record_id bigint, body string")
    known = spark.createDataFrame([(*f, "False") for f in films] + [("12", "The Thing", "1982-01-01", "True")], "id string, title string, release_date string, adult string")
    found = reconcile.match_by_title(infobox.records_of(wiki), known).collect()
    assert sorted(map(tuple, found)) == [(0, 7, 2), (0, 8, 2), (1, 7, 2), (1, 8, 2)]


@pytest.mark.parametrize("size", ["64m", "20k"])
def test_record_lines_keep_text_and_order(spark, sf001, tmp_path, size):
    bodies = [r.body for r in tables.wiki_films(spark, sf001).orderBy("record_id").collect()]
    odd = ['{"a": 1, "a": 2, "A": null, "a ": [1.50, "é"]}', "{}", "{}", " ", "", ' {"b":"\\u2028"}']
    (tmp_path / "records.jsonl").write_text("\n".join([*odd, *bodies]), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        read = raw.read_record_lines(spark, str(tmp_path / "records.jsonl"))
        rows = sorted(map(tuple, read.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [body for _, body in rows] == [line for line in odd if line.strip()] + bodies
    assert len({i for i, _ in rows}) == len(rows)


@pytest.mark.parametrize("line", ['{"a": 1} x', '[{"a": 1}]', '{"a": 1}{"b": 2}', '{"a": 1', "{'a': 1}", "text", "null"])
def test_a_line_that_is_no_object_fails(spark, tmp_path, line):
    (tmp_path / "records.jsonl").write_text('{"a": 1}\n' + line + "\n")
    with pytest.raises(Exception, match="no JSON object"):
        raw.read_record_lines(spark, str(tmp_path / "records.jsonl")).count()
