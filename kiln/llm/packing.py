"""Packing of tokenised documents into training sequences of fixed length.

A cutting-stock problem: pieces of documents are cut from sequences of ``capacity`` tokens
with little left over.  Only the number of pieces of each length class matters, so the
linear program has a fixed size for any corpus.  Column generation solves it: a knapsack
finds the most valuable new pattern of lengths until none improves the solution.  Rounded
down, the patterns pack almost everything; the few pieces left are packed best-fit.  A
piece finds its place by its rank within its class.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kiln.llm.storage import table, written
from kiln.llm.word_ids import LETTERS, kept_in_worker, packed

CAPACITY = 2048
STEP = 8  # lengths are rounded up to a multiple of this
END_OF_TEXT = 1
KNOWN_WORDS = 800_000  # words, or pieces of words, whose ids a worker remembers
# What the classes in a tokenizer's pattern hold of the first 256 characters. Python's own
# patterns find these faster than those that know all of Unicode.
LATIN = {r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe", r"\s": "\t-\r \x85\xa0"}
WHITE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SHARES = 1024  # parts in which the pieces of a class are ranked


def normal(text: str) -> str:
    """``text`` composed and in lower case, letter by letter: a capital sigma has one small form, also at a word's end."""
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


def split_words(text: str) -> list[str]:
    """The words between white space.  Unlike ``str.split``, keeps the separators U+001C to U+001F, which have tokens."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [w for w in WHITE.split(text) if w]
    return text.split()


class WordIds(dict):
    """Token ids, as bytes, of words and of pieces of words, each by itself.

    For tokenizers that compose and lower-case letters, drop white space, then split by a
    pattern and encode each piece by itself, so that a text's ids are those of its pieces.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        pattern = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        for kind, letters in LATIN.items():
            pattern = pattern.replace(kind, letters)
        self.latin_pieces = re.compile(pattern).findall
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile("|".join(special) or r"(?!)").search

    def __missing__(self, word: str) -> bytes:
        """Encode a new word.  Most are plain letters, which need no more than the tokenizer's model."""
        if word.isalpha() and word == (word.lower() if word.isascii() else normal(word)) and not self.has_special(word):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(LETTERS)
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = packed(ids)
        return self[word]

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, or its words if it holds special tokens or characters that Python may not know."""
        if self.has_special(text):
            return split_words(text)
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            pieces = self.pieces(normal(text))
            return pieces if "".join(pieces).isprintable() else split_words(text)
        return self.latin_pieces(text.lower())

    def learn(self, words: Iterable[str]) -> list[bytes]:
        """The ids of each word.  New words are encoded and remembered, until there are too many."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return list(map(self.__getitem__, words))

    def of(self, words: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(self.learn(words)), "<u4")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each document into pieces of ``capacity`` ids.

    Returns doc_id, start, length, doc_tokens and ids (little-endian 32-bit numbers).  Each
    document ends with the id ``end``, so that a null or empty text is one id long.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_in_worker(f"packed words {tokenizer}", lambda: WordIds(tokenizer))
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                words = [known.split(t or "") for t in part.column("text").to_pylist()]
                rows = []
                for doc_id, ws in zip(part.column("doc_id").to_pylist(), words, strict=True):
                    ids = np.append(known.of(ws), np.uint32(end)).astype("<u4")
                    rows += [
                        (doc_id, i, min(capacity, len(ids) - i), len(ids), ids[i : i + capacity].tobytes())
                        for i in range(0, len(ids), capacity)
                    ]
                kinds = [part.schema.field("doc_id").type, *[pa.int64()] * 3, pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )


def best_pattern(value: np.ndarray, size: int) -> np.ndarray:
    """How often to take each class 1..size so that the sizes fit and the value is highest."""
    best, taken = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        worth = value[:room] + best[room - 1 :: -1]
        k = int(worth.argmax())
        best[room], taken[room] = (worth[k], k + 1) if worth[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(size, int), size
    while room:
        if taken[room]:
            pattern[taken[room] - 1] += 1
            room -= taken[room]
        else:
            room -= 1
    return pattern


def solve_patterns(counts: np.ndarray, gap: float = 0.003) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use them, so that they hold ``counts`` pieces of classes 1, 2, ...

    Column generation with the revised simplex method, until at most a share ``gap`` of the
    sequences could still be saved.
    """
    size = len(counts)
    present = np.flatnonzero(counts)
    basis = np.zeros((len(present), len(present)))  # a pattern in each column
    np.fill_diagonal(basis, size // (present + 1))
    inverse = np.diag(1 / np.diag(basis)) if len(present) else basis
    uses = inverse @ counts[present]
    for _ in range(50 * len(present)):
        prices = inverse.sum(0)
        value = np.zeros(size)
        value[present] = prices
        pattern = best_pattern(value, size)[present]
        if prices @ pattern <= 1 + gap:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        basis[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(present)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    solved = []
    for column, use in zip(basis.T, uses, strict=True):
        pattern = np.zeros(size, int)
        pattern[present] = column.round().astype(int)
        solved.append((pattern, float(use)))
    return solved


def plan_sequences(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of uses that hold exactly ``counts`` pieces of each class."""
    left, plan = counts.astype(int).copy(), []
    for pattern, use in solve_patterns(counts):
        held = pattern > 0
        whole = min(int(use + 1e-6), int((left[held] // pattern[held]).min())) if held.any() else 0
        if whole:
            plan.append((pattern, whole))
            left -= whole * pattern
    size, bins = len(counts), []  # the rest, at most one sequence for each pattern: longest first, best fit
    room = np.zeros(0, int)
    for k in np.repeat(np.arange(size), left)[::-1]:
        fitting = np.flatnonzero(room > k)
        if not len(fitting):
            bins.append(np.zeros(size, int))
            room = np.append(room, size)
            fitting = np.array([len(bins) - 1])
        at = fitting[room[fitting].argmin()]
        bins[at][k] += 1
        room[at] -= k + 1
    return plan + [(b, 1) for b in bins]


def pack(pieces: DataFrame, capacity: int = CAPACITY, step: int = STEP) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, start, length and any other columns).

    No sequence holds more than ``capacity`` tokens; its pieces lie without gaps from offset
    0.  Equal rows are separate pieces.  ``capacity`` is a multiple of ``step``.
    """
    size, spark = capacity // step, pieces.sparkSession
    share = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARES)).cast("int")
    sorted_out = pieces.select(
        F.monotonically_increasing_id().alias("id"),
        F.struct(*pieces.columns).alias("piece"),
        F.ceil(F.col("length") / step).cast("int").alias("class"),
        share.alias("share"),
    )
    kept = written(sorted_out, "pieces")
    shares = kept.groupBy("class", "share").agg(F.count("*").alias("n"))
    counts = np.zeros(size, int)
    for k, n in shares.groupBy("class").agg(F.sum("n")).collect():
        counts[k - 1] = n
    places, sequence, used = [], 0, np.zeros(size, int)
    for pattern, uses in plan_sequences(counts):
        for k in np.flatnonzero(pattern):
            held = int(pattern[k]) * uses
            places.append((int(k) + 1, int(used[k]), int(used[k]) + held, int(pattern[k]), sequence))
            used[k] += held
        sequence += uses
    plan = spark.createDataFrame(places, "class int, low bigint, high bigint, each bigint, first bigint")
    before = Window.partitionBy("class").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select("class", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("class", "share").orderBy("doc_id", "start", "id")
    # Places are found from the keys alone; the pieces' contents, token ids above all, move once, at the end.
    keys = kept.select("id", "class", "share", "piece.doc_id", "piece.start", "piece.length")
    ranked = keys.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["class", "share"])
    rank = F.col("rank") + F.col("before")
    placed = (
        ranked.select("id", "length", "class", rank.alias("rank"))
        .join(plan, "class")
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select("id", "length", "class", "rank", (F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))).alias("sequence_id"))
    )
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0))
    places = placed.select("id", "sequence_id", offset.alias("offset"))
    return kept.select("id", "piece").join(places, "id").select("piece.*", "sequence_id", "offset")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the packed sequences."""
    return pack(token_pieces(docs, tokenizer or word_tokenizer()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of all documents into training sequences, with a checksum of each piece's ids."""
    return pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
