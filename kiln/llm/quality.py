"""Document quality from random-indexing word vectors and a small neural network.

Every token has a sparse random index vector.  A token's context vector is the sum of the
index vectors of its neighbours over the whole corpus; tokens share a fixed number of
rows, so the vector table has a fixed size.  A document is the mean of its tokens' vectors.
A network with one hidden layer, fitted on a bounded sample of labelled documents, scores
it, and a temperature fitted on documents left out of the training calibrates the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import row_key, table, written

ROWS = 1 << 15  # rows of the vector table; tokens are hashed to them
SIZE = 48  # numbers in a vector
NONZERO = 4  # entries of +1 or -1 in an index vector
REACH = 2  # neighbours on either side
ACCEPTED = 0.7


def token_rows(text: Column) -> Column:
    """Vector-table row of every token: runs of letters, of digits, and of other signs."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(ROWS)).cast("int"))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of every row's index vector."""
    rng = np.random.default_rng(7)
    return rng.integers(0, SIZE, (ROWS, NONZERO)), rng.choice([-1.0, 1.0], (ROWS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors over all of ``docs`` as a ROWS x SIZE table of unit-length rows.

    Each task sums its share; the partial tables are added up row by row in Spark, so the
    driver receives one table of fixed size.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, sign = index_vectors()
        total = np.zeros(ROWS * SIZE)
        for lists in (b.column("tokens").slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            text = np.repeat(np.arange(len(lists)), np.diff(ends))
            ids = ids[ends[0] : ends[-1]]
            for gap in range(1, REACH + 1):
                same = text[gap:] == text[:-gap]
                left, right = ids[:-gap][same].astype(np.int64), ids[gap:][same].astype(np.int64)
                for here, there in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        total += np.bincount(here * SIZE + where[there, k], sign[there, k], ROWS * SIZE)
        used = np.flatnonzero(total.reshape(ROWS, SIZE).any(1))
        for part in np.array_split(used, max(1, len(used) // 4096)):
            flat = total.reshape(ROWS, SIZE)[part].ravel()
            vectors = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, SIZE, dtype=np.int32), flat)
            yield pa.record_batch([pa.array(part, pa.int32()), vectors], ["row", "vector"])

    added = F.array(*[F.sum(F.col("vector")[i]) for i in range(SIZE)])
    rows = (
        docs.select(token_rows(F.col("text")).alias("tokens"))
        .mapInArrow(sums, "row int, vector array<double>")
        .groupBy("row")
        .agg(added.alias("vector"))
        .collect()
    )
    vectors = np.zeros((ROWS, SIZE), np.float32)
    for row, vector in rows:
        vectors[row] = vector
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(docs: DataFrame, vectors: np.ndarray, score=None) -> DataFrame:
    """``docs`` (key columns and text) with the mean vector of each text, or ``score`` of it.

    A text without tokens has the zero vector.
    """
    keys = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            x = np.zeros((len(lists), SIZE), np.float32)
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                if b > a:
                    x[i] = shared.value[ids[a:b]].mean(0)
            if score:
                out = pa.array(score(x), pa.float64())
            else:
                out = pa.FixedSizeListArray.from_arrays(x.ravel().astype(float), SIZE).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*(batch.column(k) for k in keys), out], [*keys, "pooled"])

    fields = [f"`{k}` {t}" for k, t in docs.dtypes if k in keys]
    kind = "double" if score else "array<double>"
    return docs.select(*keys, token_rows(F.col("text")).alias("tokens")).mapInArrow(
        means, ", ".join([*fields, f"pooled {kind}"])
    )


class Network(NamedTuple):
    """Two layers with a ReLU between them; ``temperature`` divides the output before the sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows and the temperature on the rest.

    With no rows, or one class only, the score is the share of label 1 (0.5 without rows).
    """
    if len(set(y.tolist())) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        size = x.shape[1]
        return Network(np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    mean, scale = x[used].mean(0), x[used].std(0) + 1e-6
    p = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    m, v, t = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    z = (x - mean) / scale
    for _ in range(epochs):
        rng.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // 128)):
            before = z[rows] @ p[0] + p[1]
            h = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, p[2]) * (before > 0)
            t += 1
            for i, g in enumerate((z[rows].T @ back + 1e-4 * p[0], back.sum(0), h.T @ error, error.sum(keepdims=True))):
                m[i] += 0.1 * (g - m[i])
                v[i] += 0.001 * (g * g - v[i])
                p[i] = p[i] - 0.003 * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    fitted = Network(mean, scale, p[0], p[1], p[2], float(p[3][0]))
    if not len(held):
        return fitted
    logit = fitted.logit(x[held])

    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(y[held] == 1, -logit, logit) / temperature).mean())

    return fitted._replace(temperature=min(np.geomspace(0.5, 10, 60), key=loss))


def quality_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row of ``docs`` (doc_id, text).

    ``labelled`` holds text and quality (0 or 1), a sample of bounded size to fit the
    network on; word vectors are counted over all of ``docs``.  Null and empty texts get the
    score of a text without words; repeated rows are each scored.
    """
    vectors = word_vectors(docs)
    rows = pooled(labelled.select("text", F.col("quality").cast("double").alias("quality")), vectors).toPandas()
    x, y = np.array(rows["pooled"].tolist(), float).reshape(-1, SIZE), rows["quality"].to_numpy(float)
    order = np.lexsort([y, *x.T])  # the same fit whatever order the rows arrive in
    network = fit_network(x[order], y[order])
    return pooled(docs.select("doc_id", "text"), vectors, network.score).withColumnRenamed("pooled", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of all fitting, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learnable(docs: DataFrame, labels: DataFrame, columns: list[str], max_sample: int = 20_000) -> DataFrame:
    """text and label ``columns`` of labelled documents that are not held out.

    At most ``max_sample`` documents, drawn by a hash of their id; rows with a null label
    are left out.
    """
    known = (
        labels.where(~held_out(F.col("doc_id")))
        .select("doc_id", *columns)
        .dropna()
        .orderBy(F.xxhash64("doc_id"), *columns)
        .limit(max_sample)
    )
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", *columns)


def accept(docs: DataFrame, labels: DataFrame, threshold: float = ACCEPTED) -> DataFrame:
    """``docs`` without the texts that score below ``threshold``, whether or not others share their doc_id."""
    keyed = docs.withColumn("_row", row_key())
    scores = written(quality_scores(keyed.select(F.col("_row").alias("doc_id"), "text"), learnable(docs, labels, ["quality"])), "quality")
    good = scores.where(F.col("score") >= threshold).select(F.col("doc_id").alias("_good_row"))
    return keyed.join(good, F.col("_row") == F.col("_good_row"), "left_semi").drop("_row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return quality_scores(docs, learnable(docs, labels, ["quality"])).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= ACCEPTED, 1).otherwise(0).alias("predicted"),
    )
