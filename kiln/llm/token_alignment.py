"""How the tokens of two tokenizers correspond, in each text and over a whole corpus.

Both token sequences of a text cover the same bytes.  Merging the places where their tokens
end gives the pairs of tokens that overlap, and cuts the text into groups wherever both end
together.  The merge is divided by the merge path: a binary search on evenly spaced
diagonals finds where each of many pieces of equal work begins, so that all advance side by
side; groups that cross a border between pieces are joined by counting cuts over all.

Texts are taken in blocks.  Tokens never cross the space before a word, so that each word of
a block is aligned once.  A block reports its pairs of ids with their counts; the counts
over the corpus come back to it, so that only pairs, not links, are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import table, written
from kiln.llm.word_ids import ByteTokens, PieceTokens, WordIds, kept_in_worker

STEPS = 64  # tokens that a piece of the merge takes
AT_ONCE = 1 << 23  # bytes of text in a block
ROWS = 500
SUMS = ("n_a", "n_b", "n_groups", "n_links")


def merge_ends(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Align two sequences of tokens by the places ``a`` and ``b`` where they end, rising to the same last one.

    Returns the links, as numbers of an ``a`` and a ``b`` token that overlap, and the cuts,
    as how many tokens of each come before it; links and cuts are in order.
    """
    diagonal = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while len(at := np.flatnonzero(low < high)):
        middle = (low[at] + high[at]) >> 1
        before = a[middle] <= b[diagonal[at] - 1 - middle]
        low[at] = np.where(before, middle + 1, low[at])
        high[at] = np.where(before, high[at], middle)
    i, j = low, diagonal - low
    past = np.iinfo(np.int64).max
    a_end, b_end, a_start = np.r_[a, past], np.r_[b, past], np.r_[0, a]
    seen_i, seen_j, linked = (np.empty((len(diagonal), steps), t) for t in (np.int64, np.int64, np.int8))
    for step in range(steps):
        ends, other = a_end[i], b_end[j]
        seen_i[:, step], seen_j[:, step] = i, j
        linked[:, step] = np.where(j == len(b), -1, other > a_start[i])  # else both have just ended here
        i = np.minimum(i + (ends <= other), len(a))
        j = j + (ends > other)
    link, cut = linked.ravel() == 1, linked.ravel() == 0
    return (seen_i.ravel()[link], seen_j.ravel()[link]), (seen_i.ravel()[cut], seen_j.ravel()[cut] + 1)


class Side:
    """One of the two tokenizers, with the words it knows."""

    def __init__(self, tokens: ByteTokens | PieceTokens):
        self.tokens, self.bytes = tokens, tokens.token_bytes()
        self.lengths = np.array(list(map(len, self.bytes)), np.int64)
        self.known = WordIds(lambda words: self.checked(words, tokens.encode_words(words)))

    def checked(self, texts: list[str], found: list[bytes]) -> list[bytes | None]:
        """None for texts whose tokens don't give back a space and the text."""
        numbers = [np.frombuffer(ids, "<u4").tolist() for ids in found]
        same = [b"".join(map(self.bytes.__getitem__, n)) == b" " + t.encode() for t, n in zip(texts, numbers, strict=True)]
        return [ids if ok else None for ids, ok in zip(found, same, strict=True)]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``ends``."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][ends])


class Block:
    """The words of some texts, each aligned once."""

    def __init__(self, texts: list[str], a: Side, b: Side):
        numbers: dict[str, int] = {}
        self.words = []  # of each text, by number
        for at in range(0, len(texts), ROWS):
            split = [t.split(" ") if t else [] for t in texts[at : at + ROWS]]
            for word in set(chain.from_iterable(split)):
                numbers.setdefault(word, len(numbers))
            self.words += [np.fromiter(map(numbers.__getitem__, ws), "<u4", len(ws)) for ws in split]
        ids = []
        for side in (a, b):
            side.known.learn([list(numbers)])
            ids.append(list(map(side.known.__getitem__, numbers)))
        alone = np.array([x is None or y is None for x, y in zip(*ids, strict=True)], bool)
        for k in np.flatnonzero([alone[w].any() for w in self.words]) if alone.any() else ():  # taken as one word
            whole = [a.checked([texts[k]], a.tokens.encode([" " + texts[k]]))[0], b.checked([texts[k]], b.tokens.encode([texts[k]]))[0]]
            self.words[k] = np.array([len(ids[0])] if None not in whole else [], "<u4")
            for side_ids, found in zip(ids, whole, strict=True):
                side_ids.append(found)
        used = np.array([x is not None and y is not None for x, y in zip(*ids, strict=True)], bool)
        ids = [[x if ok else b"" for x, ok in zip(side, used, strict=True)] for side in ids]
        tokens = [np.frombuffer(b"".join(side), "<u4") for side in ids]
        edges = [np.r_[0, np.cumsum([len(x) // 4 for x in side], dtype=np.int64)] for side in ids]
        ends = [side.lengths[t].cumsum() for side, t in zip((a, b), tokens, strict=True)]
        (i, j), cuts = merge_ends(*ends)
        self.link_edges, group_edges = np.searchsorted(i, edges[0]), np.searchsorted(cuts[0], edges[0], "right")
        group_edges[0] = 0
        self.sums = dict(zip(SUMS, [*map(np.diff, edges), np.diff(group_edges), np.diff(self.link_edges)], strict=True))
        groups = [pc.binary_join(_lists(np.r_[0, c], pa.array(t).cast("string")), ",") for c, t in zip(cuts, tokens, strict=True)]
        self.groups = pc.binary_join(_lists(group_edges, pc.binary_join_element_wise(*groups, "|")), ";")
        pairs, self.links = np.unique(tokens[0][i].astype(np.int64) << 32 | tokens[1][j], return_inverse=True)
        often = np.bincount(np.concatenate([*self.words, np.zeros(0, "<u4")]), minlength=len(used))
        self.pairs = {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": np.bincount(self.links, np.repeat(often, np.diff(self.link_edges)), len(pairs)).astype(np.int64)}


def _lists(edges: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values)


def _aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """A row for each document (doc_id, SUMS, groups, block, words) and one for each block (block, links, link_edges, pairs)."""
    kind = dict(docs.dtypes)["doc_id"]
    schema = (
        f"doc_id {kind}, {', '.join(f'{c} bigint' for c in SUMS)}, groups string, block bigint, words binary, "
        "links binary, link_edges binary, pairs array<struct<a:bigint,b:bigint,n:bigint>>"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = kept_in_worker(f"side {byte_tokenizer}", lambda: Side(ByteTokens(byte_tokenizer, special=False)))
        b = kept_in_worker(f"side {piece_tokenizer}", lambda: Side(PieceTokens(piece_tokenizer)))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            edges = np.r_[0, np.flatnonzero(np.diff(size // AT_ONCE)) + 1, len(size)]
            for first, last in zip(edges, edges[1:]):
                if first < last:
                    part, number = batch.slice(first, last - first), number + 1
                    yield from rows(part.column("doc_id"), Block([t or "" for t in part.column("text").to_pylist()], a, b), number)

    def rows(doc_ids: pa.Array, block: Block, number: int) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(doc_ids), ROWS):
            words = block.words[at : at + ROWS]
            ends, flat = np.r_[0, np.cumsum(list(map(len, words)))], np.concatenate(words)
            found = {c: pa.array(_sums(v[flat], ends)) for c, v in block.sums.items()}
            groups = pc.binary_join(_lists(ends, block.groups.take(pa.array(flat))), ";")
            yield filled(len(words), doc_id=doc_ids[at : at + ROWS], **found, groups=groups, block=pa.array([number] * len(words)), words=pa.array([w.tobytes() for w in words], pa.binary()))
        listed = pa.StructArray.from_arrays([pa.array(v) for v in block.pairs.values()], list(block.pairs))
        links, edges = (pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in (block.links, block.link_edges))
        yield filled(1, block=pa.array([number]), links=links, link_edges=edges, pairs=_lists(np.array([0, len(listed)]), listed), doc_id=pa.nulls(1, doc_ids.type))

    kinds = {**dict.fromkeys((*SUMS, "block"), pa.int64()), "groups": pa.string(), **dict.fromkeys(("words", "links", "link_edges"), pa.binary())}
    kinds["pairs"] = pa.list_(pa.struct([(c, pa.int64()) for c in "abn"]))
    names = ["doc_id", *SUMS, "groups", "block", "words", "links", "link_edges", "pairs"]

    def filled(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([columns[c] if c in columns else pa.nulls(n, kinds[c]) for c in names], names)

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of each text (doc_id, text) by a byte-level BPE tokenizer, A, and a SentencePiece model, B.

    Both encode the text with a space before it, in which the strings of special tokens are
    ordinary text.  Returns doc_id and

    - n_a, n_b, n_groups, n_links: tokens, groups between places where tokens of both end,
      and pairs of tokens that share a byte;
    - n_best: links whose ids are linked at least as often, over all texts, as any other A
      id is with that B id; count_sum: how often the ids of each link are linked, added up;
    - groups: what ``keep`` makes of the groups, which are written as "1,2|3;4|5,6", A ids
      first.  These texts are several times as large as the documents.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have
    no tokens.  Every row counts, also if it repeats another or has no doc_id.
    """
    rows = _aligned(docs, byte_tokenizer, piece_tokenizer)
    kept = written(rows.withColumn("groups", keep(F.col("groups"))), "aligned")
    pairs = kept.where("pairs is not null").select(F.col("block").alias("source"), F.posexplode("pairs").alias("place", "pair")).select("source", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = written(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = pairs.join(judged, ["a", "b"]).select("source", "place", "count", "best")
    names = ["doc_id", *SUMS, "n_best", "count_sum", "groups"]

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        whole = left.filter(pc.is_valid(left["links"]))
        links, edges = (np.frombuffer(whole[c][0].as_py(), "<u4") for c in ("links", "link_edges"))
        texts = left.filter(pc.is_null(left["links"]))
        words = texts["words"].to_pylist()
        flat, ends = np.frombuffer(b"".join(words), "<u4"), np.r_[0, np.cumsum([len(w) // 4 for w in words], dtype=np.int64)]
        place = right["place"].to_numpy()
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            values = np.zeros(len(place), np.int64)
            values[place] = right[column].to_numpy()
            texts = texts.append_column(name, pa.array(_sums(_sums(values[links], edges)[flat], ends)))
        return texts.select(names)

    kinds = dict(kept.dtypes) | {"n_best": "bigint", "count_sum": "bigint"}
    both = kept.drop("pairs").groupBy("block").cogroup(back.groupBy("source"))
    return both.applyInArrow(add_up, ", ".join(f"{c} {kinds[c]}" for c in names))


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of both tokenizers correspond in every document, with a digest of the groups."""
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokens(table(spark, folder, "documents"), *paths, keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")
