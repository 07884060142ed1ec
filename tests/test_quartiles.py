"""Exact quartiles against numpy, on columns that a single buffer of distinct values couldn't hold at scale."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import profile


def assert_quartiles(df, values):
    row = profile.describe(df, "v").first()
    assert (row["count"], row["min"], row["max"]) == (len(values), min(values), max(values))
    assert [row.p25, row.p50, row.p75] == pytest.approx(list(np.percentile(values, [25, 50, 75])), rel=1e-12)


def test_all_distinct_values_over_many_magnitudes(spark):
    df = spark.range(0, 300_001, 1, 5).select(F.exp((F.xxhash64("id") % 1_000_003) / 5000.0).alias("v"))
    assert_quartiles(df, df.toPandas()["v"].to_numpy())


def test_small_and_tied_columns(spark):
    rng = np.random.default_rng(5)
    columns = [[3.0], [1.0, 2.0], [4.0, 1.0, 1.0], [7.0] * 50, [0.0] * 5000 + [1e-300, -1e300, 5.0], [1.0] * 2500 + [2.0] * 2501 + [3.0] * 5000]
    columns += [rng.integers(0, 40, n).astype(float).tolist() for n in (9, 100, 4003)]
    for values in columns:
        rows = [(v,) for v in values] + [(None,)] * 3
        assert_quartiles(spark.createDataFrame(rows, "v double"), values)


def test_without_values(spark):
    row = profile.describe(spark.createDataFrame([(None,)], "v double"), "v").first()
    assert tuple(row) == (0, None, None, None, None, None, None, None)
