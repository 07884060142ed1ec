"""People, revenue estimates, gapless rainfall and current ratings against plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from kiln.plans import infobox, people, rainfall
from kiln.streaming import jobs


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows_of(spark, folder: str, table: str):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def plain_rain(readings, stations):
    values, spans = defaultdict(list), {}
    for code, day, rain in readings:
        first, last = spans.get(code, (day, day))
        spans[code] = min(first, day), max(last, day)
        if rain is not None:
            values[code, day].append(rain)

    def distance(a, b):
        (p, q), (r, s) = (map(math.radians, stations[x]) for x in (a, b))
        return 2 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    near = {a: sorted(stations, key=lambda b: (b != a, round(distance(a, b), 9), b)) for a in stations}
    found = {}
    for code in stations.keys() & spans.keys():
        day, last = spans[code]
        while day <= last:
            source = next((s for s in near[code] if (s, day) in values), None)
            found[code, day] = (source and fmean(values[source, day]), source)
            day += dt.timedelta(1)
    return found


def assert_same_rain(df, expected):
    rows = df.collect()
    assert len(rows) == len(expected)
    for r in rows:
        rain, source = expected[r.station, r.date]
        assert r.source == source and (r.precipitation == pytest.approx(rain) if source else r.precipitation is None)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rain_equals_plain_python(spark, name):
    folder = folder_of(name)
    readings = [(r.station, r.date, r.prcp) for r in rows_of(spark, folder, "measurement")]
    stations = {r.station: (r.latitude, r.longitude) for r in rows_of(spark, folder, "station")}
    expected = plain_rain(readings, stations)
    assert any(source not in (None, code) for (code, _), (_, source) in expected.items())
    assert_same_rain(rainfall.station_daily_rain(spark, folder), expected)


def test_rain_across_the_date_line_and_with_ties(spark):
    day = [dt.date(2020, 2, 27) + dt.timedelta(i) for i in range(5)]
    # Made-up stations: b and c lie equally far from a, e is nearest to d across the date line.
    stations = {"a": (0.0, 0.0), "c": (0.0, 1.0), "b": (0.0, -1.0), "d": (10.0, 179.9), "e": (10.0, -179.9), "none": (5.0, 5.0)}
    readings = [
        ("a", day[0], None), ("a", day[4], 1.0), ("b", day[0], 2.0), ("b", day[0], 4.0), ("c", day[0], 5.0), ("c", day[2], 6.0),
        ("d", day[0], None), ("d", day[2], 1.0), ("e", day[0], 7.0), ("unknown", day[1], 9.0),
    ]
    expected = plain_rain(readings, stations)
    assert expected["a", day[0]] == (3.0, "b") and expected["d", day[0]] == (7.0, "e") and expected["a", day[1]] == (None, None)
    m = spark.createDataFrame(readings, "station string, date date, prcp double")
    s = spark.createDataFrame([(k, *v) for k, v in stations.items()], "station string, latitude double, longitude double")
    assert_same_rain(rainfall.daily_rain(m, s), expected)
    assert rainfall.daily_rain(m.limit(0), s).count() == 0


def test_rain_of_a_station_without_coordinates(spark):
    day = dt.date(2020, 1, 1)
    m = spark.createDataFrame([("a", day, None), ("b", day, 2.0), ("c", day, 3.0), ("d", day, None)], "station string, date date, prcp double")
    s = spark.createDataFrame([("a", 0.0, 0.0), ("b", None, 0.0), ("c", 50.0, 0.0), ("d", None, None)], "station string, latitude double, longitude double")
    found = {tuple(r) for r in rainfall.daily_rain(m, s).collect()}
    assert found == {("a", day, 3.0, "c"), ("b", day, 2.0, "b"), ("c", day, 3.0, "c"), ("d", day, None, None)}


def plain_people(films, catalogue, ratings):
    ids, given, seen = defaultdict(set), defaultdict(list), defaultdict(dict)
    for r in catalogue:
        if r.adult == "False" and r.imdb_id is not None and r.id is not None and r.id.strip().lstrip("+-").isdigit():
            ids[r.imdb_id].add(int(r.id))
    for r in ratings:
        if r.rating is not None:
            given[r.movieId].append(r.rating)
    for film in films:
        for role in people.ROLES:
            for name in {n.strip() for n in (film[role] if role in film else None) or [] if n}:
                if name:
                    seen[role, name][film.record_id] = film
    found = {}
    for who, theirs in seen.items():
        years = [f.year for f in theirs.values() if f.year is not None]
        money = [f.box_office for f in theirs.values() if f.box_office is not None]
        stars = [x for i in set().union(*(ids[f.imdb_id] for f in theirs.values() if f.imdb_id)) for x in given[i]]
        found[who] = (len(theirs), min(years, default=None), max(years, default=None), sum(money) if money else None, len(stars), fmean(stars) if stars else None)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_people_equal_plain_python(spark, name):
    folder = folder_of(name)
    films = infobox.clean_infoboxes(spark, folder).collect()
    expected = plain_people(films, rows_of(spark, folder, "film_catalog"), rows_of(spark, folder, "ratings"))
    found = {(r.role, r.name): tuple(r)[2:] for r in people.film_people(spark, folder).collect()}
    assert found.keys() == expected.keys() and any(v[4] for v in found.values())
    for who, values in found.items():
        assert values == tuple(None if v is None else pytest.approx(v) for v in expected[who]), who


def test_a_rated_id_shared_by_films_counts_once_for_a_person(spark):
    films = spark.createDataFrame(
        [(1, "0000001", 1990, 5.0, ["Ann ", "Ann"]), (2, "0000002", 1980, None, [" Ann"]), (3, None, None, None, ["", None, "Bo"])],
        "record_id bigint, imdb_id string, year bigint, box_office double, Director array<string>",
    )
    catalogue = spark.createDataFrame([("7", "0000001", "False"), ("7", "0000002", "False"), ("8", None, "False"), ("9", "0000001", "True")], "id string, imdb_id string, adult string")
    ratings = spark.createDataFrame([(7, 4.0), (7, 2.0), (7, None), (8, 1.0), (9, 1.0)], "movieId bigint, rating double")
    found = {tuple(r) for r in people.people_summary(films, catalogue, ratings).collect()}
    assert found == {("Director", "Ann", 2, 1980, 1990, 5.0, 2, 3.0), ("Director", "Bo", 1, None, None, None, 0, None)}


def newest(rows):
    found = {}
    for user, film, rating, time in rows:
        if None not in (user, film, rating):
            found[user, film] = max(found.get((user, film), (time, rating)), (time, rating))
    return {(*key, rating, time) for key, (time, rating) in found.items()}


def test_current_ratings_take_late_and_repeated_rows_after_a_stop(spark, tmp_path):
    rows = [(1, 1, 3.0, 50), (1, 1, 5.0, 90), (2, 1, 1.0, 10), (None, 1, 1.0, 10), (1, 2, None, 99), (1, 2, 2.0, 5)]
    late = [(1, 1, 1.0, 60), (1, 1, 4.0, 90), (2, 1, 2.0, 10), (2, 1, 2.0, 10), (3, 3, 0.5, 1)]
    folder, state = str(tmp_path), str(tmp_path / "state")
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"

    def arrive(part):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(f"{folder}/ratings.parquet")

    def stop(batch_id):
        raise RuntimeError("stopped")

    arrive(rows)
    with pytest.raises(Exception, match="stopped"):
        jobs.current_ratings_job(spark, folder, state, 1, stop)
    assert {tuple(r) for r in jobs.current_ratings_job(spark, folder, state, 1).collect()} == newest(rows)
    arrive(late)
    for _ in range(2):  # the second run finds nothing new
        assert {tuple(r) for r in jobs.current_ratings_job(spark, folder, state, 1).collect()} == newest(rows + late)


def test_current_ratings_of_the_whole_table(spark):
    rows = [(r.userId, r.movieId, r.rating, r.timestamp) for r in rows_of(spark, folder_of("odd"), "ratings")]
    assert {tuple(r) for r in jobs.current_ratings(spark, folder_of("odd")).collect()} == newest(rows)
