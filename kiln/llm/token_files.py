"""Files of token ids, compressed by planes and readable from any position.

A file holds the ids of many documents in a row.  Blocks of BLOCK ids are transposed: the
lowest bytes of all ids form one plane, the next bytes another (or single bits do, with
``bits=1``), and each plane is compressed by itself, since the high ones hardly vary.  An
index with the size of every plane ends the file, so that a reader fetches only the blocks
it needs:

    the blocks, each of 32 / bits zstandard frames, lowest plane first
    zstandard frame: Arrow stream of the documents (doc_id, n_tokens), in order
    zstandard frame: size of every plane of every block, 32-bit numbers
    TRAILER: sizes of the last two frames, number of ids, bits a plane, MAGIC

All numbers are little-endian.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.storage import table
from kiln.llm.word_ids import ByteTokens, WordIds, kept_in_worker
from kiln.session import fresh_work_path

BLOCK = 1 << 16
MAGIC = b"IDPLANES"
TRAILER = "<QQQQ8s"
READ_AT_ONCE = 1 << 20  # ids
END_OF_TEXT = 0
KNOWN_WORDS = 900_000  # about 150 MB in each worker, twice that at most


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of ``ids``, lowest first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits == 1:
        planes = np.packbits((planes[:, None] >> np.arange(8, dtype=np.uint8)[:, None] & 1).reshape(32, -1), axis=1)
    return [p.tobytes() for p in planes]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` took apart."""
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if bits == 1:
        single = np.unpackbits(rows, axis=1, count=n).reshape(4, 8, n)
        rows = (single << np.arange(8, dtype=np.uint8)[:, None]).sum(1, dtype=np.uint8)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; ``close`` completes it."""

    def __init__(self, path: str, bits: int = 8):
        system, place = FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self.out, self.bits = system.open_output_stream(place), bits
        self.press = zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.sizes, self.docs, self.n_ids = np.zeros(0, "<u4"), [], [], 0

    def add(self, doc_ids: pa.Array, ids: list[bytes]) -> None:
        """Append documents, the ids of each as little-endian 32-bit numbers."""
        lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
        self.docs.append(pa.record_batch([doc_ids, lengths], ["doc_id", "n_tokens"]))
        self.waiting = np.concatenate([self.waiting, np.frombuffer(b"".join(ids), "<u4")])
        whole = len(self.waiting) // BLOCK * BLOCK
        self._write(self.waiting[:whole])
        self.waiting = self.waiting[whole:]

    def _write(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        for at in range(0, len(ids), BLOCK):
            frames = [self.press(p) for p in to_planes(ids[at : at + BLOCK], self.bits)]
            self.sizes += map(len, frames)
            self.out.write(b"".join(frames))

    def close(self) -> None:
        self._write(self.waiting)
        listed = pa.BufferOutputStream()
        with pa.ipc.new_stream(listed, self.docs[0].schema) as stream:
            for batch in self.docs:
                stream.write_batch(batch)
        ends = [self.press(listed.getvalue().to_pybytes()), self.press(np.array(self.sizes, "<u4").tobytes())]
        self.out.write(b"".join(ends) + struct.pack(TRAILER, *map(len, ends), self.n_ids, self.bits, MAGIC))
        self.out.close()


class TokenFile:
    """Reads one file; only the index is read at first."""

    def __init__(self, path: str):
        system, place = FileSystem.from_uri(path)
        self.file, self.unpress = system.open_input_file(place), zstandard.ZstdDecompressor().decompress
        size = struct.calcsize(TRAILER)
        end = self.file.size() - size
        docs, sizes, self.n_ids, self.bits, magic = struct.unpack(TRAILER, self.file.read_at(size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        self.docs = pa.ipc.open_stream(self.unpress(self.file.read_at(docs, end - sizes - docs))).read_all()
        self.sizes = np.frombuffer(self.unpress(self.file.read_at(sizes, end - sizes)), "<u4").reshape(-1, 32 // self.bits)
        self.starts = np.r_[0, self.sizes.sum(1, dtype=np.int64).cumsum()]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        found = [np.zeros(0, "<u4")]
        for block in range(start // BLOCK, -(-stop // BLOCK)):
            data = self.file.read_at(int(self.starts[block + 1] - self.starts[block]), int(self.starts[block]))
            edges = np.r_[0, self.sizes[block].cumsum(dtype=np.int64)]
            planes = [self.unpress(data[a:b]) for a, b in zip(edges, edges[1:])]
            found.append(from_planes(planes, min(BLOCK, self.n_ids - block * BLOCK), self.bits))
        skipped = start // BLOCK * BLOCK
        return np.concatenate(found)[start - skipped : stop - skipped]


def text_ids(texts: list[str], known: WordIds, tokens: ByteTokens) -> list[bytes]:
    """The ids of each text, as the tokenizer gives them."""
    words = [t.split(" ") for t in texts]
    known.learn([w[1:] for w in words])
    firsts = tokens.encode([w[0] for w in words])
    rests = [known.of(w[1:]) for w in words]
    whole = iter(tokens.encode([t for t, rest in zip(texts, rests, strict=True) if rest is None]))
    return [next(whole) if rest is None else first + rest for first, rest in zip(firsts, rests, strict=True)]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END_OF_TEXT, bits: int = 8) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to files in the new folder ``folder``.

    Documents lie in ascending order of doc_id, null first, equal ids by text; the id ``end``
    closes each, so that a null or empty text is one id long.  Equal rows are separate
    documents.  ``folder``/files lists the complete files with their first document.  A task that is repeated
    writes a new file, and only one of them is listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_in_worker(f"tokens {tokenizer}", lambda: ByteTokens(tokenizer))
        known = kept_in_worker(f"words {tokenizer}", lambda: WordIds(tokens.encode_words, KNOWN_WORDS))
        path, writer, last = f"{folder}/{uuid4().hex}.ids", None, struct.pack("<I", end)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                writer = writer or TokenFileWriter(path, bits)
                texts = [t or "" for t in part.column("text").to_pylist()]
                writer.add(part.column("doc_id"), [ids + last for ids in text_ids(texts, known, tokens)])
        if writer:
            writer.close()
            place = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]), pa.array([writer.n_ids])]
            yield pa.record_batch([*place, writer.docs[0].column("doc_id")[:1]], ["part", "file", "n_ids", "first_doc"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    listed = ordered.mapInArrow(write, f"part int, file string, n_ids bigint, first_doc {dict(docs.dtypes)['doc_id']}")
    listed.write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian 32-bit numbers)."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(row["file"])
            ends = np.r_[0, file.docs["n_tokens"].to_numpy().cumsum()]
            doc = 0
            while doc < file.docs.num_rows:
                stop = max(doc + 1, int(np.searchsorted(ends, ends[doc] + READ_AT_ONCE, "right")) - 1)
                data, part = file.ids(int(ends[doc]), int(ends[stop])), file.docs.slice(doc, stop - doc).combine_chunks()
                edges = pa.py_buffer(((ends[doc : stop + 1] - ends[doc]) * 4).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), stop - doc, [None, edges, pa.py_buffer(data)])
                columns = [part["doc_id"].chunk(0), pa.array(ends[doc:stop] + row["first"]), part["n_tokens"].chunk(0), ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                doc = stop

    kind = dict(files.dtypes)["first_doc"]
    return placed.repartition(max(1, files.count())).mapInArrow(read, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def document_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to files of token ids, read these back and return where each document lies, with a checksum of its ids."""
    files = fresh_work_path(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, folder, "documents"), files, tokenizer)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
