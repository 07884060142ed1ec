"""Toxicity categories by a chain of linear models.

The categories are predicted one after the other.  Each model sees the words of a text and
the probabilities of the categories before it.  In training those come from models that
did not see the row (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.quality import learnable
from kiln.llm.storage import table

WORDS = 128  # words a model uses: those most associated with its category
MIN_TEXTS = 3  # texts a word must occur in
FOLDS = 4
TOXIC = 0.3  # by cross-validation finds more than 0.5 does, with as few false alarms


def distinct_words(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda w: F.xxhash64(w)))


class Texts(NamedTuple):
    """Word hashes of several texts, one after the other; text i ends at ends[i + 1]."""

    words: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))

    def holding(self, wanted: np.ndarray) -> np.ndarray:
        """Which text holds which of the sorted ``wanted`` words, as 0 and 1."""
        held = np.zeros((len(self.ends) - 1, len(wanted)))
        if len(wanted):
            at = np.minimum(np.searchsorted(wanted, self.words), len(wanted) - 1)
            found = wanted[at] == self.words
            held[self.rows()[found], at[found]] = 1
        return held


class Model(NamedTuple):
    words: np.ndarray
    weights: np.ndarray  # a weight for each word, for each earlier category, and the offset

    def probability(self, texts: Texts, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_inputs(texts, self.words, earlier) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _inputs(texts: Texts, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack([texts.holding(words), earlier, np.ones(len(earlier))])


def fit_model(texts: Texts, used: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> Model:
    """Logistic regression on the rows marked in ``used``, by Newton's method."""
    mine = used[texts.rows()]
    words, at = np.unique(texts.words[mine], return_inverse=True)
    count = np.bincount(at, minlength=len(words))
    share = np.clip(y[used].mean() if used.any() else 0, 1e-6, 1 - 1e-6)
    surplus = np.bincount(at, y[texts.rows()[mine]], len(words)) - count * share
    strength = np.where(count >= MIN_TEXTS, np.abs(surplus) / np.sqrt(np.maximum(count, 1) * share * (1 - share)), 0)
    words = np.sort(words[np.argsort(-strength, kind="stable")[:WORDS]])
    x, y = _inputs(texts, words, earlier)[used], y[used]
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
    return Model(words, weights)


def fit_chain(texts: Texts, labels: np.ndarray) -> list[Model]:
    """One model for each column of ``labels``; later ones use the probabilities of earlier ones."""
    n, chain = len(labels), []
    fold = np.random.default_rng(7).integers(0, FOLDS, n)
    earlier = np.zeros((n, 0))
    for y in labels.T:
        chain.append(fit_model(texts, np.ones(n, bool), earlier, y))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            unseen[fold == k] = fit_model(texts, fold != k, earlier, y).probability(texts, earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain


def _texts(lists: pa.ListArray) -> Texts:
    ends = lists.offsets.to_numpy()
    return Texts(lists.values.to_numpy()[ends[0] : ends[-1]], ends - ends[0])


def toxicity(docs: DataFrame, labelled: DataFrame, categories: Sequence[str]) -> DataFrame:
    """doc_id and one probability for each of ``categories``, for every row of ``docs``.

    ``labelled`` holds text and a 0/1 column for each category, in bounded number.  Null
    and empty texts get the probability of a text without words; without labelled rows
    every probability is near 0.
    """
    sample = labelled.select(distinct_words(F.col("text")).alias("words"), *categories).toArrow()
    known = _texts(sample["words"].combine_chunks())
    labels = np.column_stack([sample[c].to_numpy().astype(float) for c in categories])
    chain = fit_chain(known, labels)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column("words"))
            earlier = np.zeros((batch.num_rows, 0))
            for model in chain:
                earlier = np.column_stack([earlier, model.probability(texts, earlier)])
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, earlier.T)], ["doc_id", *categories])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", distinct_words(F.col("text")).alias("words")).mapInArrow(
        judged, ", ".join([f"doc_id {kind}", *(f"`{c}` double" for c in categories)])
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: its probability, and whether it is toxic.

    The labels mark low quality and toxicity; the chain predicts them in that order.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    judged = toxicity(docs, learnable(docs, labels, ["quality", "toxic"]), ["quality", "toxic"])
    return judged.select("doc_id", F.col("toxic").alias("toxicity"), (F.col("toxic") >= TOXIC).alias("toxic"))
