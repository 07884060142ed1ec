"""Document fingerprints that reflect edit distance.

A walk shared by all texts reads each text character by character; a random function of
the step and the character, the same for every text, says when to move on.  Texts that
differ by a few edits fall back into step, so edit distance becomes Hamming distance
between the characters seen.  The fingerprint keeps one bit of the character seen at each
of a fixed number of sampled steps.  Documents that agree on a band of bits are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.buckets import link_buckets
from kiln.llm.components import components
from kiln.llm.storage import table, written

BITS = 512
BAND_BITS = 16
KINDS = 64  # characters are hashed to this many kinds
PERIOD = 4096  # the random function repeats after so many steps
LONGEST = 1 << 40  # steps of the longest text that sampling provides for
SLICE_ROWS = 2000


class Walk:
    """The shared random choices, the same in every process."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        moves = rng.random((KINDS, PERIOD)) < 0.5
        stay = np.zeros((KINDS, PERIOD), int)
        ahead = np.argmax(moves, 1)  # steps until the next move, counted backwards from the wrap
        for step in range(PERIOD - 1, -1, -1):
            ahead = np.where(moves[:, step], 0, ahead + 1)
            stay[:, step] = ahead + 1
        self.stay = stay.tolist()
        self.bits = rng.integers(0, 2, (BITS, KINDS), dtype=np.uint8)
        # Each bit samples the step with the smallest random number.  The step changes only
        # where a longer text brings a smaller number, so texts of similar length sample
        # mostly the same steps.
        steps = [self._records(rng) for _ in range(BITS)]
        self.steps = np.full((BITS, max(map(len, steps))), 2 * LONGEST)
        for row, own in zip(self.steps, steps, strict=True):
            row[: len(own)] = np.minimum(own, 2 * LONGEST)

    @staticmethod
    def _records(rng: np.random.Generator) -> np.ndarray:
        step, smallest, steps = 0, rng.random(), [0]
        while step < LONGEST:
            step += int(min(rng.geometric(max(smallest, 1e-15)), LONGEST))
            smallest *= rng.random()
            steps.append(step)
        return np.array(steps)

    def enter(self, kinds: bytes, step: int = 0) -> np.ndarray:
        """Step at which the walk reaches each character, and at which it leaves the last."""
        stay, mask = self.stay, PERIOD - 1
        return np.fromiter(accumulate(kinds, lambda t, c: t + stay[c][t & mask], initial=step), np.int64, len(kinds) + 1)

    def print_of(self, kinds: np.ndarray, entered: np.ndarray) -> bytes:
        if not len(kinds):
            return bytes(BITS // 8)
        sampled = self.steps[np.arange(BITS), (self.steps < 2 * len(kinds)).sum(1) - 1]
        seen = np.minimum(np.searchsorted(entered, sampled, "right") - 1, len(kinds) - 1)
        return np.packbits(self.bits[np.arange(BITS), kinds[seen]]).tobytes()


def kinds_of(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return (points * np.uint32(2654435761) >> np.uint32(26)).astype(np.uint8)


def likeness(a: bytes, b: bytes) -> float:
    """0 for fingerprints that agree by chance (on half the bits) or less, 1 for equal ones."""
    differing = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, 1 - 2 * differing / BITS)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (binary) of every row; null counts as the empty text."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk()
        for batch in batches:
            kinds = [kinds_of(t or "") for t in batch.column("text").to_pylist()]
            prints = [walk.print_of(k, walk.enter(k.tobytes())) for k in kinds]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.binary())], ["doc_id", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(printed, f"doc_id {kind}, fingerprint binary")


def with_groups(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """``prints`` (doc_id, fingerprint and any other columns) with group_id, the smallest
    doc_id reachable over links between documents with a likeness of ``least`` or more.

    Equal fingerprints count as one.  Candidates agree on a whole band of bits; at a
    likeness of 0.8 a pair agrees on at least one of the bands with probability 0.999.
    """
    known = prints.withColumn("id", F.xxhash64("fingerprint"))
    text = F.hex("fingerprint")
    digits = BAND_BITS // 4
    bands = F.array(*[F.substring(text, 1 + digits * i, digits) for i in range(BITS // BAND_BITS)])
    words = F.transform(
        F.sequence(F.lit(0), F.lit(BITS // 64 - 1)),
        lambda i: F.conv(F.substring(text, 1 + 16 * i, 16), 16, -10).cast("bigint"),
    )
    distinct = known.select("id", "fingerprint").distinct().select("id", words.alias("words"), bands.alias("bands"))
    filed = distinct.select("id", "words", F.posexplode("bands")).select("id", "words", F.xxhash64("pos", "col").alias("bucket"))
    roots = components(link_buckets(filed, int((1 - least) * BITS / 2)), "edit-links")
    named = known.join(roots, known.id == roots.node, "left").withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    return named.join(smallest, "root").select(*prints.columns, "group_id")


def similar_groups(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id and group_id of every row of ``prints``, as in ``with_groups``."""
    return with_groups(prints.select("doc_id", "fingerprint"), least).select("doc_id", "group_id")


def beside_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, slice and guest of ``docs`` in slices of ascending doc_id.

    Each slice ends with a guest row: the first document of the following slice (of the
    first slice after the last), so that every document lies beside its successor.
    """
    rows = docs.select("doc_id", "text")
    count = rows.count()
    shares = [i / max(1, count // SLICE_ROWS) for i in range(1, count // SLICE_ROWS)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] if shares else []
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast("array<bigint>")
    sliced = rows.withColumn("slice", F.size(F.filter(edges, lambda b: b <= F.col("doc_id"))))
    firsts = sorted(tuple(r) for r in sliced.groupBy("slice").agg(F.min(F.struct("doc_id"))["doc_id"]).collect())
    before = {here[0]: firsts[i - 1][0] for i, here in enumerate(firsts)}
    first = F.lit(None).cast("bigint")
    if firsts:
        first = F.element_at(F.create_map(*[F.lit(x) for k, v in firsts for x in (k, v)]), F.col("slice"))
        last = F.element_at(F.create_map(*[F.lit(x) for kv in before.items() for x in kv]), F.col("slice"))
    else:
        last = F.lit(0)
    home = F.struct("slice", F.lit(False).alias("guest"))
    away = F.struct(last.alias("slice"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").eqNullSafe(first), F.array(home, away)).otherwise(F.array(home))
    return sliced.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last half overwritten by the start of
    the next document's, to show how likeness follows the share of text in common.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (hex),
    near_edited and near_next.  Null counts as the empty text; rows of equal doc_id follow
    each other in the order of their texts, a null doc_id comes first.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk()
        held = None

        def walked(doc_id, text, place):
            kinds = kinds_of(text or "")
            entered = walk.enter(kinds.tobytes())
            return doc_id, text or "", place, kinds, entered, walk.print_of(kinds, entered)

        for batch in batches:
            out = []
            for doc_id, text, place, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "slice", "guest")), strict=True):
                now = walked(doc_id, text, place)
                if held and held[2] == place:
                    out.append(edited(walk, held, now))
                held = None if guest else now
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    def edited(walk, own, following):
        doc_id, text, _, kinds, entered, mark = own
        half = len(text) // 2
        kept, taken = len(text) - half, following[3][:half]
        changed = np.concatenate([kinds[:kept], taken])
        steps = np.concatenate([entered[:kept], walk.enter(taken.tobytes(), int(entered[kept]))])
        other = walk.print_of(changed, steps)
        digest = hashlib.sha256((text[:kept] + following[1][:half]).encode("utf-8", "surrogatepass")).hexdigest()
        return doc_id, len(text), digest, mark.hex(), other.hex(), likeness(mark, other), likeness(mark, following[5])

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return (
        beside_next(docs)
        .repartition("slice")
        .sortWithinPartitions("slice", "guest", "doc_id", "text")
        .mapInArrow(
            compared,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited text and to the next
    document, and the group of near copies that it belongs to."""
    prints = written(compare_with_edits(table(spark, folder, "documents")), "edit-prints")
    grouped = with_groups(prints.withColumn("fingerprint", F.unhex("fingerprint")))
    return grouped.withColumn("fingerprint", F.lower(F.hex("fingerprint")))
