"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import fresh_work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it as read from there.

    Cuts the lineage: later steps neither repeat the work nor depend on an executor's
    local files.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Tells the rows of documents apart by doc_id and text, so that different texts with the same id, or none, are different rows."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A to Z only."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
