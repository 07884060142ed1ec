"""Stretches of words that repeat themselves: lists, loops and stuck generators.

A run with period q is a stretch in which words q apart are equal.  If it is long enough, it
holds a block of 2^k words, at a multiple of 2^k, that occurs again q words later, where
2^k is between q/4 and q/2.  So every block is looked up in the window where such periods
put its next occurrence: the block's suffixes are neighbours in the suffix array, and a
wavelet tree over the array finds those in the window.  Occurrences closer together than
the block is long are evenly spaced, which gives them all from the first two.  Each distance
is a candidate period; the stretch that has it is measured and kept if it is long enough.

Texts are worked on together, many small ones at a time.  Nothing depends on how repetitive
they are: a level has at most a few candidates for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_LENGTH = 12
AT_ONCE = 1 << 20  # bytes of text worked on together


class Suffixes:
    """Suffix array of ``text`` (small integers; the last one occurs once).

    ``names[k]`` numbers the substrings of 2^k words by where they start: two are equal if
    their numbers are.  A number is the first place in ``order`` of a suffix that begins so.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.order = np.argsort(text, kind="stable").astype(np.int32)
        values = text[self.order]
        self.parted = np.where(np.r_[True, values[1:] != values[:-1]], 0, 99).astype(np.int8)  # level from which a suffix differs from the one before
        place = np.arange(n, dtype=np.int32)
        name = np.empty(n, np.int32)
        name[self.order] = np.maximum.accumulate(np.where(self.parted == 0, place, 0))
        self.names = [name]
        for level in range(1, 64):
            alone = self.parted < 99
            open_ = np.flatnonzero(~(alone & np.r_[alone[1:], True]))
            if not len(open_):
                break
            starts = self.order[open_]
            keys = name[starts].astype(np.int64) * n + name[np.minimum(starts + (1 << level - 1), n - 1)]
            sorting = np.argsort(keys, kind="stable")
            starts, keys = starts[sorting], keys[sorting]
            first = np.r_[True, keys[1:] != keys[:-1]]
            self.order[open_] = starts
            self.parted[open_[first & (self.parted[open_] == 99)]] = level
            name = name.copy()
            name[starts] = np.maximum.accumulate(np.where(first, open_, 0))
            self.names.append(name)

    def range_of(self, starts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) in ``order`` of the suffixes that begin like those at ``starts``."""
        first = self.names[level][starts]
        edges = np.r_[np.flatnonzero(self.parted <= level), len(self.order)]
        return first, edges[np.searchsorted(edges, first, "right")]

    def stretch(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the text around each ``a`` equals that around ``b``: start and end, as seen from ``a``."""
        start, end, apart = a.copy(), a.copy(), b - a
        for level in reversed(range(len(self.names))):
            name, size = self.names[level], 1 << level
            end += np.where(name[end] == name[end + apart], size, 0)
            low = np.maximum(start - size, 0)
            start -= np.where((start >= size) & (name[low] == name[low + apart]), size, 0)
        return start, end


class WaveletTree:
    """Answers questions about the values in any range of places, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            high = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(high, dtype=np.int32)], len(values) - int(high.sum())))
            values = np.concatenate([values[~high], values[high]])

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range are under the limit."""
        count = np.zeros(len(start), np.int64)
        for bit, highs, lows in self.levels:
            a, b = highs[start], highs[end]
            high = (limit >> bit & 1).astype(bool)
            count += np.where(high, end - b - start + a, 0)
            start, end = np.where(high, lows + a, start - a), np.where(high, lows + b, end - b)
        return count

    def ranked(self, start: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each range that has ``rank`` smaller ones there."""
        value = np.zeros(len(start), np.int64)
        for bit, highs, lows in self.levels:
            a, b = highs[start], highs[end]
            low = end - b - start + a
            high = rank >= low
            rank = np.where(high, rank - low, rank)
            value |= high.astype(np.int64) << bit
            start, end = np.where(high, lows + a, start - a), np.where(high, lows + b, end - b)
        return value


def windows(longest: int, min_length: int) -> dict[int, tuple[int, int]]:
    """For each level k, the smallest and the largest period whose runs hold a block of 2^k words twice, one period apart."""
    periods = np.arange(1, longest // 2 + 1)
    shared = np.maximum(min_length - periods, periods)  # words of the shortest run that occur again one period later
    level = np.frexp(shared + 1)[1] - 2  # any 2^(k+1) - 1 words hold a whole block
    return {int(k): (int(periods[level == k].min()), int(periods[level == k].max())) for k in np.unique(level)}


def find_runs(text: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of ``text`` with ``min_length`` words and two periods or more.

    ``text`` holds small integers and begins and ends with one that occurs once, as do the
    borders inside it; no part between borders has over ``longest``.
    """
    suffixes = Suffixes(text)
    tree, n, found = WaveletTree(suffixes.order), len(text), [np.zeros((3, 0), np.int64)]
    for level, (low, high) in windows(longest, min_length).items():
        if level >= len(suffixes.names):
            continue  # no block of this size occurs twice
        size = 1 << level
        blocks = np.arange(0, n, size)
        first, last = suffixes.range_of(blocks, level)
        several = last - first > 1
        blocks, first, last = blocks[several], first[several], last[several]
        for period in range(low, high + 1, size):
            begin = np.minimum(blocks + period, n)
            earlier = tree.below(first, last, begin)
            count = tree.below(first, last, np.minimum(blocks + min(period + size, high + 1), n)) - earlier
            hit = np.flatnonzero(count)
            count, places = count[hit], (first[hit], last[hit])
            one = tree.ranked(*places, earlier[hit])
            two = tree.ranked(*places, earlier[hit] + (count > 1))
            number = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
            again = np.repeat(one, count) + np.repeat(two - one, count) * number
            block = np.repeat(blocks[hit], count)
            start, end = suffixes.stretch(block, again)
            end += again - block
            long = end - start >= np.maximum(min_length, 2 * (again - block))
            found.append(np.unique(np.stack([start, end, again - block])[:, long], axis=1))
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    return start[smallest], end[smallest], period[smallest]


def _collapsed(doc_ids: pa.Array, texts: pa.Array, min_length: int) -> pa.RecordBatch:
    """The output rows of some documents."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(words, "")
    ends = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][ends]
    words, lengths = words.filter(real), np.diff(ends)
    codes = words.dictionary_encode()
    borders = ends + np.arange(len(ends))
    text = np.empty(borders[-1] + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[borders] = False
    text[inside] = codes.indices.to_numpy()
    text[borders] = len(codes.dictionary) + np.arange(len(borders))
    start, end, period = find_runs(text, int(lengths.max(initial=0)), min_length)

    doc = np.searchsorted(borders, start, "right") - 1
    order = np.lexsort((period, start))
    fields = {"start": start - borders[doc] - 1, "length": end - start, "period": period}
    listed = pa.StructArray.from_arrays([pa.array(v[order]) for v in fields.values()], list(fields))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], np.arange(len(ends))), pa.int32()), listed)

    repeated = np.zeros(len(text) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = repeated.cumsum()[:-1][inside] == 0
    left = np.r_[0, kept.cumsum()][ends]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    return pa.record_batch([doc_ids, runs, collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Find the runs of each text and take out all of a run but its first period.

    Returns doc_id, runs and collapsed.  ``runs`` lists start (number of a word, from 0),
    length and period of each stretch of ``min_length`` words or more whose words repeat
    with that smallest period, twice at least, and which no word beside it continues; by
    start, then period.  Runs may overlap.  ``collapsed`` is the text without the words that
    some run contains after its first period, joined by single spaces.  Words are separated
    by ASCII white space.  A null or empty text has no runs and collapses to the empty text;
    every row is judged by itself, whatever its doc_id.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            edges = np.r_[0, np.flatnonzero(np.diff(size // AT_ONCE)) + 1, len(size)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    part = batch.slice(a, b - a)
                    yield _collapsed(part.column("doc_id"), part.column("text"), min_length)

    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(collapse, kinds)
