"""Removal of long passages that occur more than once in a corpus, exact to the byte.

A passage is repeated if some LENGTH bytes of it start at two places.  Every stretch of
LENGTH bytes is filed under one short gram inside it, the one of the smallest hash, so equal
stretches are filed alike wherever they lie.  Neighbouring stretches with the same gram form
a context.  Contexts that occur twice are repeated as a whole; only where one gram has
several different contexts are single stretches compared, one context standing for all its
copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import table, written

LENGTH = 400
GRAM = 32
BLOCK = 32
PART = ("shared", "whole", "place")
BASE = 0x9E3779B97F4A7C15
PLACE = (1 << 36) - 1  # low bits of a sort key that hold the position


class Hasher:
    """Hashes of any part of a byte string, equal for equal parts wherever they lie."""

    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    power = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(self.power) < n + 1:
            for name, factor in (("power", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(2 * n + 2, factor, np.uint64)
                steps[0] = 1
                setattr(Hasher, name, np.multiply.accumulate(steps))
        terms = self.codes[np.frombuffer(data, np.uint8)] * self.power[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x ^= x >> np.uint64(32)  # spread the high bits, the only well mixed ones
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def smallest_within(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(keys.dtype).max, keys.dtype)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def parts(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The parts of a text, each the neighbouring stretches that are filed under one gram.

    Returns the columns of PART: a hash of the bytes that all its stretches share (the
    gram), a hash of all its bytes, and where it lies (see ``_place``).
    """
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * len(PART)
    hasher, width = Hasher(data), min(GRAM, length)
    starts = np.arange(n - width + 1)
    grams = hasher.of(starts, starts + width)
    keys = (grams & ~np.uint64(PLACE)) | starts.astype(np.uint64)
    chosen = (smallest_within(keys, length - width + 1) & np.uint64(PLACE)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    return _described(hasher, grams[chosen[first]], chosen[first], first, last, length)


def split(data: bytes, wanted: list[dict], block: int, length: int) -> tuple[np.ndarray, ...]:
    """Split the ``wanted`` parts (shared, place) into parts of ``block`` stretches.

    Blocks are counted from the gram, so they lie alike in every copy.
    """
    hasher, found = Hasher(data), []
    for part in wanted:
        begin = part["place"] >> 32
        at, end = begin + (part["place"] >> 16 & 0xFFFF), begin + (part["place"] & 0xFFFF)
        number = np.arange((at - end) // block, (at - begin) // block + 1)
        nearest = at - number * block  # start of the stretch that holds the gram latest
        first, last = np.maximum(nearest - block + 1, begin), np.minimum(nearest, end)
        inner = hasher.of(nearest, nearest - block + 1 + length) ^ np.uint64(part["shared"] & (1 << 64) - 1)
        found.append(_described(hasher, inner ^ number.astype(np.uint64), np.full(len(number), at), first, last, length))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _described(hasher: Hasher, shared, at, first, last, length: int) -> tuple[np.ndarray, ...]:
    # Where the gram lies and how many stretches there are belongs to a part's identity.
    shape = ((at - first) << 16 | last - first).astype(np.uint64) * np.uint64(BASE)
    whole = hasher.of(first, last + length) ^ shape
    return shared.view(np.int64), whole.view(np.int64), _place(first, at, last)


def _place(first, at, last):
    """First start of a stretch, and from there the gram and the last start, in one number."""
    return first << 32 | at - first << 16 | last - first


def _mapped(rows: DataFrame, keys: list[str], extra: list[str], make, result: str, kind: str) -> DataFrame:
    """The ``keys`` and ``result``: ``make`` of each text's bytes and of the ``extra`` columns."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                values = [part.column(c).to_pylist() for c in ("data", *extra)]
                yield pa.record_batch([*(part.column(k) for k in keys), make(*values)], [*keys, result])

    kinds = [f"{k} {t}" for k, t in rows.dtypes if k in keys]
    return rows.select(*keys, "data", *extra).mapInArrow(added, ", ".join([*kinds, f"{result} {kind}"]))


def _listed(found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """One list of parts for each text."""
    ends = np.r_[0, np.cumsum([len(f[0]) for f in found])]
    columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(PART)))


def _exploded(texts: DataFrame, extra: list[str], make) -> DataFrame:
    kind = f"array<struct<{','.join(f'{c}:bigint' for c in PART)}>>"
    found = _mapped(texts, ["key"], extra, make, "found", kind)
    return written(found.select("key", F.explode("found").alias("p")).select("key", "p.*"), "parts")


def _beside(texts: DataFrame, rows: DataFrame, column: str, how: str) -> DataFrame:
    """``texts`` with the structs in ``rows`` of the same key as a list in ``column``."""
    fields = F.struct(*[c for c in rows.columns if c != "key"])
    return texts.join(rows.groupBy("key").agg(F.collect_list(fields).alias(column)), "key", how)


def _repeated(found: DataFrame) -> DataFrame:
    """Key and place of the parts that occur twice."""
    # Written first, so that Spark can split the join where one part has very many copies.
    twice = written(found.groupBy("whole").count().where("count > 1").select("whole"), "repeated-parts")
    return found.join(twice, "whole", "left_semi").select("key", "place")


def _doubtful(found: DataFrame) -> DataFrame:
    """One copy of each part that shares a gram with a different part."""
    kinds = written(found.groupBy("whole").agg(F.min(F.struct("shared", "key", "place")).alias("one")).select("one.*"), "part-kinds")
    several = kinds.groupBy("shared").count().where("count > 1").select("shared")
    return kinds.join(several, "shared", "left_semi")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text every byte of a ``length``-byte string that starts twice in ``docs``.

    Returns doc_id, n_bytes, removed (sorted spans of byte positions, end exclusive) and kept
    (the other bytes, in order; binary, since a cut may split a character).  Strings are
    judged on the input, may overlap, and do not cross documents; null counts as the empty
    text; repeated rows repeat each other.  ``length`` is 1 to 65,535.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = docs.select("doc_id", data.alias("data")).withColumn("key", F.xxhash64("doc_id", "data"))
    found = _exploded(texts, [], lambda data: _listed([parts(d, length) for d in data]))
    places, searched = _repeated(found), texts
    for block in (min(BLOCK, length), 1):

        def make(data: list[bytes], wanted: list[list[dict]], block: int = block) -> pa.Array:
            return _listed([split(d, w, block, length) for d, w in zip(data, wanted, strict=True)])

        holding = written(_beside(searched, _doubtful(found), "wanted", "inner"), "doubtful-texts")
        found = _exploded(holding, ["wanted"], make)
        places, searched = places.union(_repeated(found)), holding.select("key", "data")
    first = F.shiftright("place", 32)
    spans = places.select("key", first.alias("start"), (first + F.col("place").bitwiseAND(F.lit(0xFFFF)) + length).alias("end"))
    fields = {"n_bytes": pa.int64(), "removed": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "kept": pa.binary()}

    def cut(data: list[bytes], cuts: list[list[dict] | None]) -> pa.Array:
        rows = []
        for text, spans in zip(data, cuts, strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append({"n_bytes": len(text), "removed": [{"start": a, "end": b} for a, b in merged], "kept": kept})
        return pa.array(rows, pa.struct(fields))

    kind = "struct<n_bytes:bigint,removed:array<struct<start:bigint,end:bigint>>,kept:binary>"
    return _mapped(_beside(texts, spans, "cuts", "left"), ["doc_id"], ["cuts"], cut, "cut", kind).select("doc_id", "cut.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is removed as repeated, a digest of what is left, and that text.

    Where a cut splits a character, ``text`` holds a replacement character.
    """
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
