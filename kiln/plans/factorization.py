"""Rating factorization: learn user and film factors that predict how a user rates a film.

A prediction is the mean of all ratings, plus the film's own offset, plus the product of the
user's and the film's factors.  The factors come from Spark ML's alternating least squares,
which keeps all ratings of a film (and of a user) in one block; their number grows with the
ratings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import checkpoint_root
from kiln.sources import tables

RANK = 10
ITERATIONS = 10
REGULARIZATION = 0.1
DAMPING = 5  # a film's offset counts as if it had so many more ratings equal to the mean
BLOCK_ROWS = 30_000_000  # about 400 MB; every round sends a film's factors to each block that holds a rater, so fewer blocks move less


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Ratings usable for training: user, film and rating all present.

    Ids must fit in an int; ALS rejects larger ids with an error rather than dropping them.
    """
    return ratings.filter(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull()
    ).select("userId", "movieId", "rating")


def dot(a: Column, b: Column) -> Column:
    """Sum of the products of two arrays' elements."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def rating_blocks(count: int) -> int:
    """Into how many blocks ``count`` ratings are dealt, by user and by film."""
    return max(10, count // BLOCK_ROWS)


@dataclass(frozen=True)
class RatingModel:
    """The mean rating, ``films`` (movieId, film_offset, factors) and ``users`` (userId, factors)."""

    mean: float
    films: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction`` to the (userId, movieId) pairs whose user and film have ratings."""
        users = self.users.withColumnRenamed("factors", "user_factors")
        both = pairs.join(self.films, "movieId").join(users, "userId")
        prediction = F.lit(self.mean) + F.col("film_offset") + dot(F.col("factors"), F.col("user_factors"))
        return both.withColumn("prediction", prediction).drop("film_offset", "factors", "user_factors")


def fit_factors(
    ratings: DataFrame,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    regularization: float = REGULARIZATION,
    seed: int = 7,
) -> RatingModel:
    """Fit offsets and factors on explicit ratings.

    The factors explain what the mean and the film offsets leave, so that regularization
    pulls a film with few ratings towards the mean rather than towards zero.
    """
    checkpoint_root(ratings.sparkSession)
    rows = rating_rows(ratings)
    count, mean = rows.agg(F.count("*"), F.coalesce(F.avg("rating"), F.lit(0.0))).first()
    offset = (F.sum("rating") - mean * F.count("*")) / (F.count("*") + DAMPING)
    offsets = rows.groupBy("movieId").agg(offset.alias("film_offset"))
    if not count:
        users = rows.select("userId", F.array(F.lit(0.0).cast("float")).alias("factors"))
        return RatingModel(mean, offsets.withColumn("factors", F.array(F.lit(0.0).cast("float"))), users)
    blocks = rating_blocks(count)
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=regularization,
        userCol="userId",
        itemCol="movieId",
        ratingCol="rest",
        checkpointInterval=5,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=seed,
    )
    rest = (F.col("rating") - mean - F.col("film_offset")).alias("rest")
    model = als.fit(rows.join(offsets, "movieId").select("userId", "movieId", rest))
    films, users = (
        side.select(F.col("id").cast("bigint").alias(name), F.col("features").alias("factors"))
        for side, name in ((model.itemFactors, "movieId"), (model.userFactors, "userId"))
    )
    return RatingModel(mean, offsets.join(films, "movieId"), users)


def held_out_rmse(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 7, **fit_args) -> DataFrame:
    """Fit on a seeded split and report test RMSE against a global-mean baseline.

    One row: ``train_rows, test_rows, rmse, baseline_rmse``; a useful model has ``rmse``
    below ``baseline_rmse`` when the ratings carry user and film structure.
    """
    rows = rating_rows(ratings)
    train, test = rows.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    fitted = fit_factors(train, seed=seed, **fit_args)
    scored = fitted.predict(test)
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(fitted.mean) - F.col("rating")) ** 2)).alias("baseline_rmse"),
    )


# ---------------------------------------------------------------- queries over a folder


def rating_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Everything a prediction needs, learned from all ratings: ``part, id, value, factors``.

    One row with part ``mean`` (value: the mean rating), one ``film`` row for each rated
    film (value: its offset) and one ``user`` row for each user who rated (value 0).  A
    user's predicted rating of a film is the sum of the three values and of the products of
    both rows' factors.
    """
    fitted = fit_factors(tables.ratings(spark, folder))
    mean = spark.range(1).select(F.lit("mean").alias("part"), F.lit(None).cast("bigint").alias("id"), F.lit(fitted.mean).alias("value"), F.lit(None).cast("array<float>").alias("factors"))
    films = fitted.films.select(F.lit("film").alias("part"), F.col("movieId").alias("id"), F.col("film_offset").alias("value"), "factors")
    users = fitted.users.select(F.lit("user").alias("part"), F.col("userId").alias("id"), F.lit(0.0).alias("value"), "factors")
    return mean.unionByName(films).unionByName(users)
