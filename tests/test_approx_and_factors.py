"""Approximate rating queries within their error bounds, and factors that beat a baseline."""

import os
import random

import pytest
from pyspark.sql import functions as F

from kiln.plans import factorization, ratings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def ratings_df(spark, folder):
    return spark.read.parquet(os.path.join(folder, "ratings.parquet"))


def test_distinct_raters_within_five_percent(spark, folder):
    r = ratings_df(spark, folder)
    exact = r.filter(F.col("movieId").isNotNull()).groupBy("movieId").agg(F.count_distinct("userId").alias("exact"))
    est = ratings.film_distinct_raters_approx(spark, folder)
    both = exact.join(est, "movieId", "full_outer").collect()
    assert all(row.exact is not None and row.raters_estimate is not None for row in both)
    for row in both:
        assert (row.raters_estimate == 0) == (row.exact == 0)
        assert abs(row.raters_estimate - row.exact) <= 0.05 * row.exact


def test_median_estimate_rank_error(spark, folder):
    min_ratings = 100
    est = {row.movieId: row for row in ratings.film_median_rating_approx(spark, folder, min_ratings).collect()}
    r = ratings_df(spark, folder).filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    values = r.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.collect_list("rating").alias("v")).collect()
    want = {row.movieId for row in values if row.n >= min_ratings}
    assert set(est) == want
    for row in values:
        if row.movieId not in want:
            continue
        m, n = est[row.movieId].median_estimate, row.n
        assert est[row.movieId].ratings == n and m in row.v
        assert sum(v < m for v in row.v) <= 0.51 * n
        assert sum(v <= m for v in row.v) >= 0.49 * n


def test_heavy_films_bounds(spark, folder):
    share = 0.01
    r = ratings_df(spark, folder)
    n = r.count()
    exact = {row.movieId: row["count"] for row in r.groupBy("movieId").count().collect() if row.movieId is not None}
    got = {row.movieId: row.rows_estimate for row in ratings.heavy_films_approx(spark, folder, share).collect()}
    assert {k for k, c in exact.items() if c > share * n} <= set(got)
    assert all(exact[k] >= 0.9 * share * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_factors_beat_the_global_mean_on_structured_ratings(spark):
    # Made-up ratings from known rank-2 user and film factors plus noise.
    rng = random.Random(5)
    users = {u: (rng.uniform(-1, 1), rng.uniform(-1, 1)) for u in range(300)}
    films = {m: (rng.uniform(-1, 1), rng.uniform(-1, 1)) for m in range(120)}
    rows = []
    for u, (a, b) in users.items():
        for m in rng.sample(sorted(films), 40):
            c, d = films[m]
            rows.append((u, m, max(0.5, min(5.0, 3.0 + 1.5 * (a * c + b * d) + rng.gauss(0, 0.2))), 0))
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    report = factorization.held_out_rmse(df, test_fraction=0.2, seed=11).first()
    assert report.test_rows > 0
    assert report.rmse < 0.8 * report.baseline_rmse


def test_held_out_report_on_the_ratings_table(spark, sf001):
    report = factorization.held_out_rmse(ratings_df(spark, sf001), test_fraction=0.2, seed=11).first()
    assert report.train_rows > 0 and report.test_rows > 0
    assert 0 < report.rmse < 5 and 0 < report.baseline_rmse < 5


def test_factorization_holds_all_that_a_prediction_needs(spark, sf0001):
    rows = factorization.rating_factorization(spark, sf0001).collect()
    rated = ratings_df(spark, sf0001).filter("userId IS NOT NULL AND rating IS NOT NULL")
    mean = rated.agg(F.avg("rating")).first()[0]
    assert [r.value for r in rows if r.part == "mean"] == [pytest.approx(mean)]
    for part, column in (("film", "movieId"), ("user", "userId")):
        assert sorted(r.id for r in rows if r.part == part) == sorted(r[0] for r in rated.select(column).distinct().collect())
    assert all(len(r.factors) == factorization.RANK for r in rows if r.part != "mean")
    fitted = factorization.fit_factors(ratings_df(spark, sf0001))
    one = fitted.predict(rated.limit(1)).first()
    parts = {(r.part, r.id): r for r in rows}
    film, user = parts["film", one.movieId], parts["user", one.userId]
    assert one.prediction == pytest.approx(mean + film.value + sum(x * y for x, y in zip(film.factors, user.factors)), abs=1e-4)


def test_blocks_grow_slower_than_the_factors_sent_between_them():
    assert factorization.rating_blocks(1000) == factorization.rating_blocks(120_000_000) == 10
    assert factorization.rating_blocks(720_000_000) <= 24
