"""Approximate aggregates for very large rating sets.

All three are single aggregations with mergeable sketches (HyperLogLog, Greenwald-Khanna
quantile summaries) or plain counts, combined map-side, so a film that holds a large share
of the rows never needs its values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A distinct-count sketch has up to 2 ** DISTINCT_SIZE registers, for a standard error of
# 0.8%.  It starts as a short exact list and grows only for keys with many values.
DISTINCT_SIZE = 14
# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_estimate(df: DataFrame, key: str, c: str, name: str = "estimate", size: int = DISTINCT_SIZE) -> DataFrame:
    """Estimated number of distinct non-NULL ``c`` per non-NULL ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(c, size)).alias(name))


def median_estimate(
    df: DataFrame, key: str, c: str, min_count: int = 1, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per ``key`` with at least ``min_count`` non-NULL values: the exact count and an
    approximate median that is one of the key's values (rank error at most n / accuracy)."""
    vals = df.filter(F.col(key).isNotNull() & F.col(c).isNotNull())
    return (
        vals.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(c, 0.5, accuracy).alias("median_estimate"))
        .filter(F.col("n") >= F.lit(min_count))
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts.

    The row total is a count, which Parquet answers from file metadata; the per-key counts
    are one scan with map-side combining, and the threshold is a literal.  Counts are
    exact, which meets any error bound.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > F.lit(float(share) * total))
