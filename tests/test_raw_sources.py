"""Readers of raw record files and text CSV files, on small files the tests write."""

import csv
import json
import os
import random
import tempfile
from collections import Counter

import pytest

from kiln.operators import records as R
from kiln.plans import infobox
from kiln.sources import raw


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_array_keeps_order_presence_and_null(spark):
    folder = tempfile.mkdtemp(prefix="kiln-raw-")
    # Made-up records for the test; the second file's records follow the first file's.
    write(os.path.join(folder, "a.json"), json.dumps([{"title": "A", "Director": None}, {"Release Date": "x", "Release date": "y"}]))
    write(os.path.join(folder, "b.json"), json.dumps([{"title": "C", "imdb_link": "tt0000003"}]))
    rows = raw.read_json_array(spark, folder).orderBy("record_id").collect()
    assert [r.record_id for r in rows] == [0, 1, 2]
    assert set(rows[0].rec) == {"title", "Director"}
    assert set(rows[1].rec) == {"Release Date", "Release date"}
    films = infobox.film_records(raw.read_json_array(spark, folder)).count()
    assert films == 0


def test_json_lines_ids_rise_in_input_order(spark):
    folder = tempfile.mkdtemp(prefix="kiln-raw-")
    lines = [json.dumps({"n": i, "imdb_link": f"tt{i % 3:07d}", "Director": "d"}) for i in range(200)]
    write(os.path.join(folder, "b.jsonl"), "\n".join(lines[20:]))
    write(os.path.join(folder, "a.jsonl"), "\n".join(lines[:20]))
    df = raw.read_json_lines(spark, folder)
    ordered = [int(r.rec["n"].toJson()) for r in df.orderBy("record_id").collect()]
    assert ordered == list(range(200))
    firsts = R.first_per_key(df.withColumn("imdb_id", infobox.imdb_id_of(df["rec"])), "imdb_id", "record_id")
    assert sorted(int(r.rec["n"].toJson()) for r in firsts.collect()) == [0, 1, 2]


def test_text_csv_reads_text_and_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="kiln-raw-")
    # Made-up catalogue rows; the second holds quoted prose with a line break.
    write(os.path.join(folder, "catalog.csv"), 'id,adult,overview,budget\n1,False,plain,NA\n2,False,"two\nlines, and ""quotes""",1000\n3,True,,null\n')
    rows = raw.read_text_csv(spark, os.path.join(folder, "catalog.csv")).orderBy("id").collect()
    assert [r.id for r in rows] == ["1", "2", "3"]
    assert rows[0].budget is None and rows[2].budget is None and rows[2].overview is None
    assert rows[1].overview == 'two\nlines, and "quotes"' and rows[1].budget == "1000"


@pytest.mark.parametrize("size", ["900", "64m"])
def test_csv_of_many_lines_is_read_by_many_tasks(spark, size):
    folder = tempfile.mkdtemp(prefix="kiln-raw-")
    rng = random.Random(8)
    # Made-up fields from signs that matter in CSV files; some records span several blocks.
    signs = ["a", " ", ",", '"', '""', "\n", "\r\n", "\r", "\\", "é", "\u2028", "'", "\t"]
    rows = [[str(i), *("".join(rng.choices(signs, k=rng.choice([0, 1, 5, 30]))) for _ in range(3))] for i in range(400)]
    rows += [["400", "x\n" * 900, "NA", " NA "], ["401", "None", "nan", '"']]
    for name, part in (("a.csv", rows[:250]), ("b.csv", rows[250:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n" if name == "a.csv" else "\r\n").writerows([["id", "one", "two", "three"], *part])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = Counter(map(tuple, raw.read_text_csv(spark, folder).collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == Counter(tuple(None if v in raw.MISSING_TOKENS else v for v in row) for row in rows)


def test_csv_records_with_too_few_or_too_many_fields(spark):
    folder = tempfile.mkdtemp(prefix="kiln-raw-")
    write(os.path.join(folder, "short.csv"), 'a,b,c\n1,"x,\ny"\n\n2\n')
    assert sorted(map(tuple, raw.read_text_csv(spark, os.path.join(folder, "short.csv")).collect())) == [("1", "x,\ny", None), ("2", None, None)]
    write(os.path.join(folder, "long.csv"), "a,b\n1,2\n1,2,\n")
    with pytest.raises(Exception, match="more than 2 fields"):
        raw.read_text_csv(spark, os.path.join(folder, "long.csv")).collect()
    write(os.path.join(folder, "none.csv"), "a,b\n")
    assert raw.read_text_csv(spark, os.path.join(folder, "none.csv"), columns=["b"]).collect() == []
