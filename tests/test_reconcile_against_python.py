"""Pair reports and value fallback over whole tables against a plain-Python version."""

import datetime as dt
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import infobox_python as ref
from kiln.plans import reconcile


def to_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def case(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wiki = {}
    for rid, rec in ref.survivors(ref.load_records(folder)):
        merged = ref.merged_fields(rec)
        box = rec.get("Box office")
        bud = rec.get("Budget")
        date = merged.get("Release date")
        run = merged.get("Running time")
        wiki[rid] = {
            "imdb_id": ref.imdb_id(rec),
            "box_office": None if box is None else ref.dollars(ref.flatten(box)),
            "budget": None if bud is None else ref.dollars(ref.flatten(bud), budget=True),
            "release_date": None if date is None else ref.release_date(ref.flatten(date)),
            "running_time": None if run is None else ref.running_minutes(ref.flatten(run)),
            "language": ref.compact(rec.get("Language")),
            "companies": ref.compact(merged.get("Production company(s)")),
            "fields": rec | merged,
        }
    catalogue = [
        {
            "id": int(r["id"]),
            "imdb_id": r["imdb_id"],
            "runtime": to_float(r["runtime"]),
            "budget": int(r["budget"]),
            "revenue": to_float(r["revenue"]),
            "release_date": None if r["release_date"] is None else dt.date.fromisoformat(r["release_date"]),
            "original_language": r["original_language"],
            "production_companies": r["production_companies"],
            "row": r,
        }
        for r in pq.read_table(os.path.join(folder, "film_catalog.parquet")).to_pylist()
        if r["adult"] == "False"
    ]
    pairs = [(rid, w, c) for rid, w in wiki.items() for c in catalogue if w["imdb_id"] == c["imdb_id"]]
    return spark, folder, pairs


def rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def same(df, expected):
    got = Counter(rounded(tuple(r)) for r in df.collect())
    assert got == Counter(rounded(r) for r in expected)


def zero(v):
    return 0.0 if v is None else float(v)


def fallback(primary, secondary):
    return (None if secondary is None else float(secondary)) if primary == 0 else primary


def test_runtime_budget_and_revenue_pairs(case):
    spark, folder, pairs = case
    same(reconcile.runtime_pairs(spark, folder), [(r, c["id"], zero(w["running_time"]), zero(c["runtime"])) for r, w, c in pairs])
    same(reconcile.budget_pairs(spark, folder), [(r, c["id"], zero(w["budget"]), zero(c["budget"])) for r, w, c in pairs])
    same(reconcile.revenue_pairs(spark, folder), [(r, c["id"], zero(w["box_office"]), zero(c["revenue"])) for r, w, c in pairs])
    capped = [(r, c["id"], zero(w["box_office"]), zero(c["revenue"])) for r, w, c in pairs
              if w["box_office"] is not None and w["box_office"] < 1e9]
    same(reconcile.revenue_pairs(spark, folder, ceiling=1e9), capped)


def test_value_fallback(case):
    spark, folder, pairs = case
    expected = [
        (r, c["id"], fallback(c["runtime"], w["running_time"]), fallback(float(c["budget"]), w["budget"]),
         fallback(c["revenue"], w["box_office"]))
        for r, w, c in pairs
    ]
    same(reconcile.film_value_fallback(spark, folder), expected)


def test_release_date_outliers_and_languages(case):
    spark, folder, pairs = case
    expected = [
        (r, c["id"], w["release_date"], c["release_date"])
        for r, w, c in pairs
        if w["release_date"] is not None and c["release_date"] is not None
        and w["release_date"] > dt.date(1996, 1, 1) and c["release_date"] < dt.date(1965, 1, 1)
    ]
    same(reconcile.release_date_outliers(spark, folder), expected)
    langs = Counter(("wiki", w["language"]) for _, w, _ in pairs) + Counter(("kaggle", c["original_language"]) for _, _, c in pairs)
    same(reconcile.language_comparison(spark, folder), [(s, v, n) for (s, v), n in langs.items()])


# Columns of the film table taken over as they are: from the catalogue, and from the infobox.
FROM_CATALOGUE = (
    "original_title", "tagline", "title", "belongs_to_collection", "genres", "original_language", "overview",
    "spoken_languages", "production_companies", "production_countries",
)
FROM_INFOBOX = {
    "country": "Country", "distributor": "Distributor", "producers": "Producer(s)", "director": "Director",
    "starring": "Starring", "cinematography": "Cinematography", "editors": "Editor(s)", "writers": "Writer(s)",
    "composers": "Composer(s)", "based_on": "Based on",
}


def listed(value):
    return None if value is None else tuple(map(str, value)) if isinstance(value, list) else (str(value),)


def test_film_table_holds_the_right_values(case):
    spark, folder, pairs = case
    films = reconcile.reconcile_films(spark, folder)
    assert films.columns == [c for c, _ in reconcile.FILM_COLUMNS]
    rows = [r.asDict() for r in films.collect()]
    # A field that nine tenths of the records lack is dropped, and its column is empty.
    dropped = {c for c in FROM_INFOBOX if all(r[c] is None for r in rows)}
    assert dropped <= {"based_on", "cinematography", "country"}

    def expected(w, c):
        raw, fields = c["row"], w["fields"]
        return (
            w["imdb_id"], c["id"], fallback(c["runtime"], w["running_time"]), fallback(float(c["budget"]), w["budget"]),
            fallback(c["revenue"], w["box_office"]), c["release_date"], to_float(raw["popularity"]), to_float(raw["vote_average"]),
            to_float(raw["vote_count"]), fields.get("url"), fields.get("imdb_link"), *[raw[n] for n in FROM_CATALOGUE],
            *[None if n in dropped else listed(fields.get(f)) for n, f in FROM_INFOBOX.items()],
        )

    names = ["imdb_id", "kaggle_id", "runtime", "budget", "revenue", "release_date", "popularity", "vote_average", "vote_count", "wikipedia_url", "imdb_link"]
    got = [tuple(tuple(r[n]) if isinstance(r[n], list) else r[n] for n in (*names, *FROM_CATALOGUE, *FROM_INFOBOX)) for r in rows]
    assert Counter(map(rounded, got)) == Counter(rounded(expected(w, c)) for _, w, c in pairs)


def test_films_with_ratings_count_each_value(case):
    spark, folder, pairs = case
    given = Counter()
    for r in pq.read_table(os.path.join(folder, "ratings.parquet")).to_pylist():
        if r["userId"] is not None and r["rating"] is not None:
            given[r["movieId"], r["rating"]] += 1
    films = reconcile.films_with_ratings(spark, folder)
    columns = films.columns[len(reconcile.FILM_COLUMNS):]
    values = sorted({v for _, v in given})
    assert len(columns) == len(values)
    got = Counter(tuple(r) for r in films.select("imdb_id", "kaggle_id", *[f"`{c}`" for c in columns]).collect())
    assert got == Counter((w["imdb_id"], c["id"], *[given[c["id"], v] for v in values]) for _, w, c in pairs)


def test_rows_without_an_id_meet_the_one_record_without(spark):
    wiki = spark.createDataFrame([("tt1", 1), (None, 2)], "imdb_id string, record_id int")
    rows = [("tt1", 10), ("tt1", 10), ("tt2", 11), ("", 12), *[(None, 100 + i) for i in range(50)], (None, 100)]
    found = reconcile.match_sources(wiki, spark.createDataFrame(rows, "imdb_id string, id int")).collect()
    assert Counter((r.imdb_id, r.record_id, r.id) for r in found) == Counter([("tt1", 1, 10)] * 2 + [(None, 2, i) for i in [*range(100, 150), 100]])


def test_date_and_company_pairs(case):
    spark, folder, pairs = case
    same(reconcile.release_date_pairs(spark, folder), [(r, c["id"], w["release_date"], c["release_date"]) for r, w, c in pairs])
    same(reconcile.films_missing_wiki_date(spark, folder),
         [(r, c["id"], c["release_date"]) for r, w, c in pairs if w["release_date"] is None])
    same(reconcile.company_pairs(spark, folder), [(r, c["id"], w["companies"], c["production_companies"]) for r, w, c in pairs])


def test_film_constant_columns(case):
    spark, folder, pairs = case
    films = reconcile.reconcile_films(spark, folder)
    rows = films.collect()
    expected = []
    for i, name in enumerate(films.columns):
        values = {repr(r[i]) for r in rows}
        if rows and len(values) == 1:
            expected.append(name)
    got = sorted(r.column for r in reconcile.film_constant_columns(spark, folder).collect())
    assert got == sorted(expected)
