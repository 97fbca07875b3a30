"""Toxic text, learned from confirmed toxic documents and unlabelled text.

Non-negative positive-unlabelled learning: the risk of a linear classifier is
estimated from the toxic examples and from unlabelled documents, of which a
known share (the class prior) is toxic as well. The estimate of the risk on
clean text is kept from falling below zero, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.linear import descend, drawn, sigmoid
from edulake.llm.storage import read_corpus
from edulake.llm.words import LOWER, NOT_LETTERS, counted, find_words, hash_words, slices

#: At most so many toxic and so many unlabelled documents are used for training.
MOST_TOXIC, MOST_UNLABELLED = 4_000, 16_000
FEATURES = 4_096
BEGINNINGS = (6, 8)
THRESHOLD = 0.3


@dataclass
class ToxicWords:
    """A linear model over the presence of words, by their sorted hashes."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        if not len(self.words):
            return np.full(n, sigmoid(np.array(self.bias)))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return sigmoid(self.bias + np.bincount(rows, np.where(self.words[at] == words, self.weights[at], 0), n))


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and 32-bit hash of every distinct word of a run of texts, and of every beginning of one.

    Words are runs of letters, in lower case. Beginnings of six and eight bytes
    catch the inflected and compound forms of a word.
    """
    starts, ends, rows = find_words(data, offsets, NOT_LETTERS)
    hashes = [hash_words(data, starts, ends, LOWER)]
    for size in BEGINNINGS:
        longer = ends - starts >= size
        hashes.append(np.where(longer, hash_words(data, starts, np.minimum(ends, starts + size), LOWER) + np.uint64(size << 40), hashes[0]))
    keys = np.concatenate([rows.astype(np.uint64) << np.uint64(32) | h >> np.uint64(32) for h in hashes])
    keys, _ = counted(np.sort(keys))
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def word_sets(docs: DataFrame, text: str) -> list[np.ndarray]:
    """The distinct words of each document, on the driver; only for bounded samples."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                rows, words = distinct_words(data, offsets)
                ends = np.searchsorted(rows, np.arange(len(offsets)))
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words.astype(np.uint32).view(np.int32)))], ["words"])

    column = docs.select(text).mapInArrow(find, "words array<int>").toArrow()["words"]
    return [np.asarray(x.values.to_numpy()).view(np.uint32).astype(np.int64) for x in column if x.values is not None]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicWords:
    """Train on the words of toxic and of unlabelled documents.

    The features are the words that most exceed their share in unlabelled text.
    """
    if not toxic or not unlabelled:
        return ToxicWords(np.empty(0, np.int64), np.empty(0), -5.0)
    n, m = len(toxic), len(unlabelled)
    words, times = np.unique(np.concatenate(toxic), return_counts=True)
    others, of_others = counted(np.sort(np.concatenate(unlabelled)))
    at = np.minimum(np.searchsorted(others, words), max(len(others) - 1, 0))
    share = (np.where(others[at] == words, of_others[at], 0) + 1) / (m + 1) if len(others) else np.full(len(words), 1 / (m + 1))
    excess = (times / n - share) / np.sqrt(share / n)
    good = np.flatnonzero((times >= max(3, 0.005 * n)) & (excess > 4))
    chosen = np.sort(words[good[np.argsort(-excess[good])[:FEATURES]]])

    def matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        every = np.concatenate(sets)
        place = np.minimum(np.searchsorted(chosen, every), max(len(chosen) - 1, 0))
        found = chosen[place] == every if len(chosen) else np.zeros(len(every), bool)
        return rows[found], place[found]

    (rows_p, cols_p), (rows_u, cols_u) = matrix(toxic), matrix(unlabelled)
    size = len(chosen)

    def gradient(model: np.ndarray) -> np.ndarray:
        score = lambda rows, cols, count: sigmoid(model[size] + np.bincount(rows, model[cols], count))
        p, u = score(rows_p, cols_p, n), score(rows_u, cols_u, m)
        # sigmoid loss: 1 - s for toxic, s for clean
        clean_risk = u.mean() - prior * p.mean()
        slope_p, slope_u = p * (1 - p) / n, u * (1 - u) / m
        if clean_risk < 0:
            slope_p, slope_u = prior * slope_p, -slope_u
        else:
            slope_p = -2 * prior * slope_p
        out = np.bincount(cols_p, slope_p[rows_p], size + 1) + np.bincount(cols_u, slope_u[rows_u], size + 1)
        out[size] = slope_p.sum() + slope_u.sum()
        return out + 1e-5 * np.r_[model[:size], 0]

    model = descend(gradient, size + 1)
    return ToxicWords(chosen, model[:size], float(model[size]))


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicWords:
    """A model from at most 4,000 toxic and about 16,000 other documents outside the held-out quarter.

    The class prior is the toxic share of the labelled rows that may be used.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    positive = known.where("toxic = 1").select(doc_id).distinct().orderBy(F.xxhash64(doc_id), doc_id).limit(MOST_TOXIC)
    usable = docs.where(F.col(doc_id).isNotNull() & ~held_out(doc_id)).select(doc_id, text)
    toxic = word_sets(usable.join(F.broadcast(positive), doc_id), text)
    unlabelled = word_sets(usable.where(drawn(doc_id, MOST_UNLABELLED / max(1, usable.count()))), text)
    return fit(toxic, unlabelled, min(max(prior, 0.001), 0.9))


def toxicity(docs: DataFrame, model: ToxicWords, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and `score`, from 0 to 1, of every row, on its whole text.

    Null and empty texts get the score of a text without any telling word.
    Repeated rows and null ids are scored like others.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                yield pa.record_batch([batch.column(0)[first : first + n], pa.array(model.score(*distinct_words(data, offsets), n))], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"doc_id {kind}, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on the labels that may be used."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = toxicity(docs, train(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
