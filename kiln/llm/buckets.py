"""Links between fingerprints that share a bucket and differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def spanning_links(ids: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all rows of ``prints`` (unsigned words) within ``max_bits`` of each other.

    Each row reached is compared with those not yet reached only, and every row is reached
    once, so there are fewer links than rows.
    """
    links, rest = [], np.arange(len(ids))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[x]).sum(1) <= max_bits
            links += [(int(ids[x]), int(ids[y])) for y in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def link_buckets(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of ``rows`` (bucket, id and, unless the id is itself the
    fingerprint, words).

    Not every near pair of a bucket is listed, but all are connected through listed ones.
    Buckets are sorted and read as a stream; a task holds one bucket at a time.
    """
    own = "words" in rows.columns

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last bucket of a batch may go on in the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, ids = batch.column("bucket").to_numpy(), batch.column("id").to_numpy()
            words = batch.column("words").flatten().to_numpy() if own else ids
            now = (bucket, ids, words.view(np.uint64).reshape(len(ids), -1))
            if held is not None:
                now = tuple(np.concatenate(pair) for pair in zip(held, now, strict=True))
            starts = np.flatnonzero(np.r_[True, now[0][1:] != now[0][:-1]])
            held = tuple(x[starts[-1] :] for x in now)
            yield found(*now[1:], starts)
        if held is not None:
            yield found(*held[1:], np.array([0, len(held[0])]))

    def found(ids: np.ndarray, prints: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        several = np.flatnonzero(np.diff(starts) > 1)
        links = [x for i in several for x in spanning_links(ids[starts[i] : starts[i + 1]], prints[starts[i] : starts[i + 1]], max_bits)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked, "a bigint, b bigint").distinct()
    )
