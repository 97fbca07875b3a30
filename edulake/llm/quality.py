"""Document quality from heuristics alone, without labelled documents.

Overlapping heuristics vote whether a text is junk. Expectation-maximisation
over the votes of all documents estimates how often each heuristic votes on
junk and on good text. The resulting probabilities are the labels of a linear
scorer over hashed word shapes, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.linear import descend, drawn, sigmoid
from edulake.llm.storage import read_corpus
from edulake.llm.words import HASH_MASK, ROW_SHIFT, breaks, find_words, hash_words, shingle_keys, slices

HEURISTICS = ("symbols", "marked words", "capitals", "word repeated at once", "repeated passages", "bars", "exclamations", "few different words")
#: The linear scorer is trained on about so many documents.
MOST_SAMPLED = 20_000
BUCKETS = 1 << 12
REPEATED, PASSAGES, BIAS = BUCKETS, BUCKETS + 1, BUCKETS + 2

_SYMBOL, _MARK, _BAR = breaks(b"#*$%&|<>"), breaks(b"!"), breaks(b"|")
_UPPER, _LETTER = breaks(bytes(range(65, 91))), breaks(bytes(b for b in range(128) if chr(b).isalpha()))
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = ord("a"), ord("A"), ord("0"), ord("a")


class Measures:
    """What heuristics and scorer look at, for every row of a run of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = self.n = len(offsets) - 1
        starts, ends, rows = find_words(data, offsets)
        self.rows, self.words = rows, np.bincount(rows, minlength=n)
        per_word = np.maximum(self.words, 1)
        within = lambda table: np.diff(np.r_[0, np.cumsum(table[data])][offsets])
        self.symbols = within(_SYMBOL) / np.maximum(np.diff(offsets), 1)
        self.bars, self.marks = within(_BAR) / per_word, within(_MARK) / per_word
        self.capitals = within(_UPPER) / np.maximum(within(_LETTER), 1)
        last = data[ends - 1] if len(ends) else np.empty(0, np.uint8)
        self.marked = np.bincount(rows, _SYMBOL[last] | _MARK[last], n) / per_word
        hashes = hash_words(data, starts, ends)
        again = np.r_[False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])] if len(rows) else np.empty(0, bool)
        self.repeated = np.bincount(rows, again, n) / per_word
        different = np.unique(rows.astype(np.uint64) << ROW_SHIFT | hashes & HASH_MASK)
        self.variety = np.bincount((different >> ROW_SHIFT).astype(np.int64), minlength=n) / per_word
        keys = shingle_keys(data, offsets)
        twice = np.r_[False, keys[1:] == keys[:-1]] if len(keys) else np.empty(0, bool)
        self.passages = np.bincount((keys >> ROW_SHIFT).astype(np.int64), twice, n) / per_word
        # runs of a kind count once in a shape, so shapes do not depend on word length
        shape = _SHAPE[data]
        fresh = np.r_[True, shape[1:] != shape[:-1]] if len(shape) else np.empty(0, bool)
        fresh[starts] = True
        kept = np.r_[0, np.cumsum(fresh)]
        self.shapes = (hash_words(shape[fresh], kept[starts], kept[ends]) & np.uint64(BUCKETS - 1)).astype(np.int64)

    def votes(self) -> np.ndarray:
        """For every row a bit per heuristic that takes it for junk."""
        junk = (
            self.symbols > 0.04, self.marked > 0.3, self.capitals > 0.5, self.repeated > 0.15,
            self.passages > 0.25, self.bars > 0.15, self.marks > 0.3, (self.words > 40) & (self.variety < 0.15 + 5 / np.sqrt(np.maximum(self.words, 1)) / 8),
        )
        return sum(x.astype(np.int64) << k for k, x in enumerate(junk))

    def score(self, weights: np.ndarray) -> np.ndarray:
        shapes = np.bincount(self.rows, weights[self.shapes], self.n) / np.maximum(self.words, 1)
        return sigmoid(shapes + weights[REPEATED] * self.repeated + weights[PASSAGES] * self.passages + weights[BIAS])


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that documents with each pattern of votes are junk.

    Expectation-maximisation for two classes whose heuristics vote
    independently; it starts from votes that are rare on good text.
    """
    votes = (patterns[:, None] >> np.arange(len(HEURISTICS)) & 1).astype(float)
    junk_share, on_junk, on_good = 0.1, np.full(votes.shape[1], 0.3), np.full(votes.shape[1], 0.01)
    junk = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = votes @ np.log(on_junk / on_good) + (1 - votes) @ np.log((1 - on_junk) / (1 - on_good))
        junk = sigmoid(odds + np.log(junk_share / (1 - junk_share)))
        bad, good = counts * junk, counts * (1 - junk)
        junk_share = np.clip(bad.sum() / counts.sum(), 1e-4, 0.5)
        on_junk = np.clip((bad @ votes + 0.3) / (bad.sum() + 1), 1e-4, 0.999)
        on_good = np.clip((good @ votes + 0.01) / (good.sum() + 1), 1e-4, 0.2)
    return junk


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights of the scorer.

    The votes of all documents are counted, at most 256 patterns of them. The
    scorer is fitted to about 20,000 documents, drawn by the hash of their id.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                patterns, counts = np.unique(Measures(data, offsets).votes(), return_counts=True)
                yield pa.record_batch({"votes": patterns, "n": counts})

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                m = Measures(data, offsets)
                cells, times = np.unique(m.rows * BUCKETS + m.shapes, return_counts=True)
                rows = cells // BUCKETS
                ends = np.searchsorted(rows, np.arange(m.n + 1)).astype(np.int32)
                lists = lambda x: pa.ListArray.from_arrays(pa.array(ends), pa.array(x))
                yield pa.record_batch([pa.array(m.votes()), pa.array(m.repeated), pa.array(m.passages), lists(cells % BUCKETS), lists(times / m.words[rows])], ["votes", "repeated", "passages", "shapes", "shares"])

    counted = docs.select(text).mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toArrow()
    patterns, counts = counted["votes"].to_numpy(), counted["n"].to_numpy()
    weights = np.zeros(BUCKETS + 3)
    if not len(patterns):
        return weights
    chosen = docs.where(drawn(doc_id, MOST_SAMPLED / counts.sum())).select(text)
    rows = chosen.mapInArrow(sample, "votes long, repeated double, passages double, shapes array<long>, shares array<double>").toArrow().combine_chunks()
    if not len(rows):
        return weights
    good = 1 - posteriors(patterns, counts)[np.searchsorted(patterns, rows["votes"].to_numpy())]
    own = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["shapes"]).to_numpy())
    shapes, shares = (pc.list_flatten(rows[c]).to_numpy() for c in ("shapes", "shares"))
    repeated, passages = rows["repeated"].to_numpy(), rows["passages"].to_numpy()

    def gradient(w: np.ndarray) -> np.ndarray:
        score = np.bincount(own, w[shapes] * shares, len(rows)) + w[REPEATED] * repeated + w[PASSAGES] * passages + w[BIAS]
        slope = (sigmoid(score) - good) / len(rows)
        out = np.bincount(shapes, slope[own] * shares, len(w))
        out[REPEATED:] = slope @ repeated, slope @ passages, slope.sum()
        return out + 1e-6 * w

    return descend(gradient, len(weights), steps=600, rate=0.1)


def quality(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and `quality`, from 0 to 1, of every row, on its whole text.

    Null and empty texts get the score of a text without any shape. Repeated
    rows and null ids are scored like others.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                m = Measures(data, offsets)
                yield pa.record_batch([batch.column(0)[first : first + m.n], pa.array(m.score(weights))], ["doc_id", "quality"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"doc_id {kind}, quality double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document and whether to keep it."""
    docs = read_corpus(spark, data_dir, "documents")
    return quality(docs, train(docs)).withColumn("kept", F.col("quality") >= 0.5)
