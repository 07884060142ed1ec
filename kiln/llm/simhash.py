"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles.

Two fingerprints that differ in at most four bits share at least four of their eight bytes
at the same positions.  The index files every distinct fingerprint under each choice of
four positioned bytes, so exactly the pairs with enough shared bytes meet; their bit
distance is then computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.buckets import link_buckets
from kiln.llm.components import components
from kiln.llm.storage import ascii_lower, let, table, written

SHINGLE = 4
MAX_BITS = 4
BYTES = 8


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """XXH64 of every run of ``size`` words; of the whole sequence if there are fewer."""
    found = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def of(ws: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(ws) - size + 1, F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(ws, i, size), " ")))
        return F.when(F.size(ws) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return let(found, of)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit hashes, as a signed number."""
    octets = hashes.astype("<i8").view(np.uint8).reshape(-1, BYTES)
    ones = np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (bigint) of every row; a text without words has fingerprint 0."""
    hashed = docs.select("doc_id", shingle_hashes(F.col("text"), size).alias("hashes"))

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            prints = [majority_bits(values[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return hashed.mapInArrow(printed, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint bigint")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every near pair is listed, but any two are connected through listed ones.
    """
    shared = BYTES - max_bits
    masks = [sum(0xFF << 8 * i for i in own) for own in combinations(range(BYTES), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    filed = (
        prints.select("fingerprint")
        .distinct()
        .select(F.col("fingerprint").alias("id"), F.posexplode(parts))
        .select("id", F.xxhash64("pos", "col").alias("bucket"))
    )
    return link_buckets(filed, max_bits)


def near_duplicates(docs: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links.  Null and empty texts have
    fingerprint 0 and link like any other; repeated rows are each returned; a null doc_id
    is never a component_id unless the whole component has no other.
    """
    prints = written(fingerprints(docs, size), "simhash")
    roots = components(link_fingerprints(prints, max_bits), "simhash-links")
    named = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, from each near-duplicate group.

    Rows are told apart by doc_id and text, so that different texts with the same doc_id or
    none all stay.  A row without doc_id stays only if its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_key", key)
    kept = (
        near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), size, max_bits)
        .where("doc_id = component_id")
        .select(F.col("doc_id").alias("_kept"))
    )
    return keyed.join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).drop("_key")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
