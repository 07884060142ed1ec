"""Table operators on small inputs built here, including NULLs, repeats and skewed keys."""

import json

import pytest
from pyspark.sql import functions as F

from kiln.operators import approx, clean, ordering, profile
from kiln.operators import records as R
from kiln.plans import catalogue, infobox, reconcile


def records_df(spark, recs):
    rows = [(i, json.dumps(r)) for i, r in recs]
    return R.parse_records(spark.createDataFrame(rows, "record_id bigint, body string"))


def test_film_filter_counts_presence_even_for_json_null(spark):
    # Made-up records for the test.
    recs = [
        (1, {"Director": None, "imdb_link": "/title/tt0000001/"}),
        (2, {"Directed by": "A", "imdb_link": "/title/tt0000002/", "No. of episodes": 3}),
        (3, {"director": "lower case", "imdb_link": "/title/tt0000003/"}),
        (4, {"Directed by": "B"}),
        (5, {"Directed by": "C", "imdb_link": None}),
    ]
    kept = infobox.film_records(records_df(spark, recs)).select("record_id").collect()
    assert sorted(r[0] for r in kept) == [1, 5]


def test_synonym_merge_strongest_wins_even_when_null(spark):
    recs = [(1, {"Directed by": "X", "imdb_link": "l", "Screenplay by": "S", "Written by": "W", "Released": None,
                 "Release date": "July 1, 1990", "Length": "90 min"})]
    df = records_df(spark, recs)
    fields = df.select(F.explode(R.merged_fields(F.col("rec"), infobox.P.FIELD_SYNONYMS)).alias("e")).select(
        "e.field", F.to_json("e.value").alias("v")
    )
    got = {r[0]: r[1] for r in fields.collect()}
    assert got["Writer(s)"] == '"W"'
    assert got["Release date"] == "null"
    assert got["Director"] == '"X"'
    assert got["Running time"] == '"90 min"'
    merged = df.select(F.map_keys(infobox.merged_rec(F.col("rec")))).first()[0]
    assert "Screenplay by" not in merged and "Written by" not in merged and "Writer(s)" in merged


def test_dedup_keeps_first_and_one_null_group_regardless_of_partitioning(spark):
    rows = [(5, "a"), (2, "a"), (9, None), (3, None), (7, "b")]
    df = spark.createDataFrame(rows, "record_id bigint, k string")
    for parts in (1, 3, 7):
        got = sorted(tuple(r) for r in R.first_per_key(df.repartition(parts), "k", "record_id").collect())
        assert got == [(2, "a"), (3, None), (7, "b")]


def test_drop_sparse_keeps_strictly_below_ninety_percent(spark):
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, eight int, nine int")
    assert clean.drop_sparse(df).columns == ["k", "eight"]


def test_zero_fallback_truth_table(spark):
    df = spark.createDataFrame([(0.0, 5.0), (0.0, None), (None, 5.0), (3.0, 5.0)], "p double, f double")
    got = [r[0] for r in df.select(clean.zero_fallback(F.col("p"), F.col("f"))).collect()]
    assert got == [5.0, None, None, 3.0]


def test_null_safe_match_and_fan_out(spark):
    wiki = spark.createDataFrame([(1, None, "t"), (2, "tt1", "u")], "record_id bigint, imdb_id string, title string")
    cat = spark.createDataFrame([(10, None, "t"), (11, None, "v"), (12, "tt1", "u"), (13, "tt1", "u")], "id bigint, imdb_id string, title string")
    got = sorted((r.record_id, r.id) for r in reconcile.match_sources(wiki, cat).collect())
    assert got == [(1, 10), (1, 11), (2, 12), (2, 13)]


def test_describe_exact_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = profile.describe(df, "v").first()
    assert (r["count"], r.p25, r.p50, r.p75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "v double")
    got = [(r.bin, r["count"]) for r in profile.histogram(df, "v", 5).orderBy("bin").collect()]
    assert got == [(1, 2), (2, 0), (3, 0), (4, 0), (5, 1)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.histogram(const, "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert profile.histogram(spark.createDataFrame([(None,)], "v double"), "v", 3).count() == 0


def test_histogram_matches_brute_force_on_boundaries(spark):
    values = [x / 10 for x in range(0, 101)] + [0.3, 0.7, 9.9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for bins in (3, 7, 12):
        rows = profile.histogram(df, "v", bins).orderBy("bin").collect()
        for r in rows:
            want = sum(1 for v in values if r.lower <= v < r.upper or (r.bin == bins and v == max(values)))
            assert r["count"] == want
        assert sum(r["count"] for r in rows) == len(values)


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, None, "a", None), (1, None, "b", 2)], "a int, b string, c string, d int")
    got = sorted(tuple(r) for r in profile.constant_columns(df).collect())
    assert got == [("a", "1"), ("b", None)]
    assert profile.constant_columns(df.limit(0)).count() == 0


def test_column_profile(spark):
    df = spark.createDataFrame([("", None), (None, None), ("x", "y")], "a string, b string")
    got = [tuple(r) for r in profile.column_profile(df).collect()]
    assert got == [("a", 1, "string", 1, 2), ("b", 2, "string", 2, 1)]


def test_outside_domain_and_disagreements(spark):
    df = spark.createDataFrame([("True", "x", "x"), ("False", "x", "y"), (" - prose", None, "y"), (None, None, None)], "a string, l string, r string")
    assert clean.outside_domain(df, "a", ["True", "False"]).count() == 2
    assert clean.disagreements(df, "l", "r").count() == 3


def test_clean_catalogue_filters_before_strict_casts(spark):
    cols = catalogue.CLEAN_COLUMNS + ("adult",)
    base = {c: None for c in cols}
    shifted = dict(base, id="1999-05-15", adult=" - Follows returns thief.", budget="/path.jpg")  # made-up shifted row
    good = dict(base, id="7", adult="False", budget="100.0", popularity="1.5", release_date="2001-02-03", video="True")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (shifted, good)], ", ".join(f"`{c}` string" for c in cols))
    out = catalogue.clean_catalogue_table(df).collect()
    assert len(out) == 1 and out[0].id == 7 and out[0].budget == 100 and out[0].video is True
    bad = dict(good, popularity="fast")
    df_bad = spark.createDataFrame([tuple(bad[c] for c in cols)], ", ".join(f"`{c}` string" for c in cols))
    with pytest.raises(Exception, match="popularity"):
        catalogue.clean_catalogue_table(df_bad).select("id").collect()


def test_ordering_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i, f"b{i}") for i in range(50)], "record_id bigint, body string")
    for parts in (1, 4):
        d = df.repartition(parts)
        assert [r[0] for r in ordering.head(d, "record_id", 3).collect()] == [0, 1, 2]
        assert [r[0] for r in ordering.tail(d, "record_id", 3).collect()] == [47, 48, 49]
        assert [r[0] for r in ordering.slice_rows(d, "record_id", 10, 13).collect()] == [10, 11, 12]
        assert ordering.slice_rows(d, "record_id", 60, 65).count() == 0
    one = sorted(r[0] for r in ordering.sample_n(df.repartition(1), "record_id", 5, 42).collect())
    two = sorted(r[0] for r in ordering.sample_n(df.repartition(5), "record_id", 5, 42).collect())
    assert one == two and len(set(one)) == 5
    assert ordering.sample_n(df, "record_id", 500, 1).count() == 50
    assert one != sorted(r[0] for r in ordering.sample_n(df, "record_id", 5, 7).collect())


def test_heavy_hitters_on_a_hot_key(spark):
    rows = [(1,)] * 3000 + [(k,) for k in range(2, 2000) for _ in range(3)]
    df = spark.createDataFrame(rows, "movieId bigint")
    got = {r.movieId: r.rows for r in approx.heavy_hitters(df, "movieId", 0.01).collect()}
    assert got == {1: 3000}


def test_global_rank_matches_a_sort_for_any_partitioning(spark):
    rows = [(f"s{i:03d}", (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "station string, observations bigint")
    expected = [s for s, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    for parts in (1, 3, 16):
        order = [F.col("observations").desc(), F.col("station").asc()]
        got = ordering.global_rank(df.repartition(5), order, "rank", partitions=parts).collect()
        ranked = [r.station for r in sorted(got, key=lambda r: r["rank"])]
        assert ranked == expected and sorted(r["rank"] for r in got) == list(range(1, 301))
    assert ordering.global_rank(df.limit(0), [F.col("station")], "rank").count() == 0


def test_where_missing(spark):
    df = spark.createDataFrame([("a",), ("",), ("  ",), (None,)], "t string")
    assert clean.where_missing(df, "t").count() == 1
    assert clean.where_missing(df, "t", blank=True).count() == 2  # spaces are text


def test_describe_approximate_quartiles_are_values_near_the_exact_ones(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 1001)], "v double")
    exact = profile.describe(df, "v").first()
    approx_row = profile.describe(df, "v", exact=False).first()
    assert exact["count"] == approx_row["count"] == 1000
    for q in ("p25", "p50", "p75"):
        assert abs(exact[q] - approx_row[q]) <= 1.0


def test_synonym_winner_handles_quotes_and_backslashes_in_keys(spark):
    # Made-up keys with SQL-special characters.
    df = records_df(spark, [(1, {"it's": 1, "back\\slash": 2}), (2, {"back\\slash": 3}), (3, {})])
    present, value = R.winner("rec", ["it's", "back\\slash"])
    got = sorted((r[0], r[1], r[2]) for r in df.select("record_id", present, F.to_json(value)).collect())
    assert got == [(1, True, "1"), (2, True, "3"), (3, False, None)]
