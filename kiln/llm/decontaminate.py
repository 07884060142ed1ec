"""Removal of benchmark passages from training text.

Both sides are split into lower-case words.  Every run of ten words of a benchmark item is
a window (a shorter item is one window).  Two bit tables, taken into the scan of the
documents, reject almost every document window at once: one holds hashes of the first two
words of the windows, the other of whole windows.  What is left is compared word by word
with the benchmark windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import ascii_lower, let, row_key, table, written

# Letters and digits of ASCII, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
# Longs in a bit table: 16 bits for each window, within these bounds (8 MB at most).
SMALLEST_TABLE, LARGEST_TABLE = 1 << 10, 1 << 20


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct (item_id, window, length) of the benchmark texts."""
    ws = F.col("ws")
    starts = F.sequence(F.lit(1), F.greatest(F.size(ws) - size + 1, F.lit(1)))
    return (
        items.select("item_id", words(F.col("text")).alias("ws"))
        .where(F.size("ws") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(ws, i, size))).alias("window"))
        .select("item_id", "window", F.size("window").alias("length"))
        .distinct()
    )


class BitTable:
    """Which hashes occur, as the bits of an array of longs; others may seem to occur."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column, h."""
        size = min(max(hashes.count() // 4, SMALLEST_TABLE), LARGEST_TABLE)
        self.size = 1 << (size - 1).bit_length()
        rows = (
            hashes.select(self._slot(F.col("h")).alias("slot"), F.expr("1L").alias("one"), self._bit(F.col("h")).alias("bit"))
            .groupBy("slot")
            .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
            .collect()
        )
        bits = [0] * self.size
        for slot, value in rows:
            bits[slot] = value
        self.bits = F.from_json(F.lit(str(bits)), "array<bigint>")

    def _slot(self, h: Column) -> Column:
        return h.bitwiseAND(F.lit(self.size - 1)).cast("int")

    def _bit(self, h: Column) -> Column:
        return F.shiftrightunsigned(h, 40).bitwiseAND(F.lit(63)).cast("int")

    def holds(self, h: Column) -> Column:
        return F.getbit(self.bits[self._slot(h)], self._bit(h)) == 1


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Where benchmark passages occur in each document.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns doc_id, n_words, hits (sorted distinct structs of start, the word position from
    0, and length) and items (sorted ids of the items found).  A null or empty text has no
    words and no hits, an item without words finds nothing, rows that share a doc_id
    (null included) are reported as one document with the hits of all of them.
    """
    spark = docs.sparkSession
    bench = written(windows(items, size), "benchmark-windows")
    lengths = sorted(r[0] for r in bench.select("length").distinct().collect())  # at most `size` values
    whole = BitTable(bench.select(F.xxhash64("window").alias("h")))
    starting = BitTable(bench.select(F.xxhash64(F.col("window")[0], F.get("window", F.lit(1))).alias("h")).distinct())

    def candidates(ws: Column) -> Column:
        def of(n: int) -> Column:
            places = F.when(F.size(ws) >= n, F.sequence(F.lit(0), F.size(ws) - n)).otherwise(F.array().cast("array<int>"))
            second = (lambda i: F.get(ws, i + 1)) if n > 1 else (lambda i: F.lit(None).cast("string"))
            likely = F.filter(places, lambda i: starting.holds(F.xxhash64(F.get(ws, i), second(i))))
            every = F.transform(likely, lambda i: F.struct(i.alias("start"), F.slice(ws, i + 1, n).alias("window")))
            return F.filter(every, lambda w: whole.holds(F.xxhash64(w["window"])))

        found = [of(n) for n in lengths]
        return F.concat(*found) if found else F.expr("array()").cast("array<struct<start:int,window:array<string>>>")

    scanned = written(
        docs.select(
            "doc_id",
            let(
                words(F.col("text")),
                lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), candidates(ws).alias("candidates")),
            ).alias("s"),
        ).select("doc_id", "s.*"),
        "benchmark-candidates",
    )
    hits = (
        scanned.where(F.size("candidates") > 0)
        .select("doc_id", F.explode("candidates").alias("c"))
        .select("doc_id", "c.*")
        .join(bench, "window")
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .withColumnRenamed("doc_id", "hit_id")
    )
    counted = scanned.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    none = F.array()
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hits", none.cast("array<struct<start:int,length:int>>")).alias("hits"),
        F.coalesce("items", none.cast(f"array<{dict(items.dtypes)['item_id']}>")).alias("items"),
    )


def covered_words(hits: Column) -> Column:
    """Number of words inside at least one hit (hits sorted by start)."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def step(acc: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(hit["start"], acc["end"]))
        return F.struct((acc["n"] + fresh).alias("n"), F.greatest(acc["end"], end).alias("end"))

    return F.aggregate(hits, start, step)["n"]


def without_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with the words of every benchmark passage cut out of ``text``.

    A cut also takes the separators before each removed word; all else stays as it was.
    Every text is judged by itself, whether or not it shares its doc_id.
    """
    keyed = docs.withColumn("_row", row_key())
    found = (
        find_passages(keyed.select(F.col("_row").alias("doc_id"), "text"), items, size)
        .where(F.size("hits") > 0)
        .select(F.col("doc_id").alias("_hit_row"), F.col("hits").alias("_hits"))
    )
    text, hits = F.col("text"), F.col("_hits")
    separated = F.regexp_extract_all(text, F.lit(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    rest = F.regexp_extract(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)

    def outside(_, i: Column) -> Column:
        return ~F.exists(hits, lambda h: (i >= h["start"]) & (i < h["start"] + h["length"]))

    kept = F.concat(F.array_join(F.filter(separated, outside), ""), rest)
    return (
        keyed.join(found, F.col("_row") == F.col("_hit_row"), "left")
        .withColumn("text", F.when(hits.isNull(), text).otherwise(kept))
        .select(*docs.columns)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage, whether or not others share their doc_id."""
    keyed = docs.withColumn("_row", row_key())
    found = find_passages(keyed.select(F.col("_row").alias("doc_id"), "text"), items, size).where(F.size("hits") > 0)
    return keyed.join(found.select(F.col("doc_id").alias("_hit_row")), F.col("_row") == F.col("_hit_row"), "left_anti").drop("_row")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words are benchmark text, and of which items."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    n_hit = covered_words(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
