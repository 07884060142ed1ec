"""Looking at raw infobox records: first, last, a positional slice, a seeded sample.

Input order is the ``record_id`` column, so results do not depend on file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import ordering
from kiln.sources import tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.wiki_films(spark, folder).select("record_id", "body")


def records_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` records in input order."""
    return ordering.head(_records(spark, folder), "record_id", n)


def records_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The last ``n`` records, returned in input order."""
    return ordering.tail(_records(spark, folder), "record_id", n)


def records_slice(spark: SparkSession, folder: str, start: int = 3600, stop: int = 3605) -> DataFrame:
    """Records at positions ``start`` to ``stop - 1`` in input order."""
    return ordering.slice_rows(_records(spark, folder), "record_id", start, stop)


def records_sample(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``min(n, rows)`` records without replacement."""
    return ordering.sample_n(_records(spark, folder), "record_id", n, seed)
