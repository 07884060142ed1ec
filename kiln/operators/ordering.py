"""Ordering operators: head, tail, positional slices, seeded samples and activity ranks.

Rows have no implicit order in Spark, so every operator takes the column that carries input
order.  Each one is a top-N (``TakeOrderedAndProject``): every task keeps at most N rows, so
no operator sorts or moves the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root


def head(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest ``order``, returned in ascending order."""
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(F.col(order).asc())


def slice_rows(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` (0-based) in ``order``."""
    if start < 0 or stop < start:
        raise ValueError("need 0 <= start <= stop")
    return df.orderBy(F.col(order).asc()).offset(start).limit(stop - start)


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, repeatable per seed.

    Rows are ranked by a seeded 64-bit hash of their unique key, which does not depend on
    how the table is split into files or partitions, and the ``n`` smallest are kept.
    """
    score = F.xxhash64(F.col(key), F.lit(int(seed)))
    return df.withColumn("__score", score).orderBy("__score", key).limit(n).drop("__score")


def rank_by(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """A 1-based position in the given order (no ties), for inputs bounded by a limit.

    It runs in one task after a global sort, so use it only after a top-k; ``global_rank``
    ranks inputs of any size.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """A 1-based position over the whole input in the given order, for inputs of any size.

    The rows are range-partitioned on the order, so partition i holds the i-th slice of
    the ordering, and checkpointed to the shared checkpoint folder, which fixes each row's
    partition.  A window partitioned by that partition numbers rows inside it, and each
    partition's offset, the number of rows in the partitions before it, is added.  Only
    one count per partition reaches the driver.  The order must not tie.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted((r["__part"], r["count"]) for r in ranged.groupBy("__part").count().collect())
    pairs, before = [], 0
    for part, size in sizes:
        pairs += [F.lit(part), F.lit(before)]
        before += size
    offsets = F.create_map(*pairs) if pairs else F.create_map().cast("map<int,bigint>")
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return ranged.withColumn(name, (offsets[F.col("__part")] + local).cast("bigint")).drop("__part")
