"""Phrases whose words occur together more often than apart, per language.

A phrase is two to five neighbouring words of one piece of text between
punctuation marks or line ends. Its occurrences are counted by fingerprints and
only frequent phrases are ever written out:

1. Prefix polynomials over the word hashes (Rabin-Karp) give the fingerprint of
   any run of words by one subtraction. Every task counts the runs of its texts
   by fingerprint, and a shuffle adds the counts up: of words and pairs first,
   then of three words. Frequent ones mark the bits of a table of fixed size, and
   longer runs are only looked at if all their parts are marked.
2. The last pass writes phrases out. For every fingerprint a task keeps a pointer
   to one occurrence, compares the text of all others with it, and writes the
   phrase found there with its count. Occurrences that merely share the
   fingerprint are written as the phrases they are.
3. These counts are added up by text, so they are exact. When far more phrases
   are frequent than the table has bits, more rows reach this last shuffle; the
   result stays the same.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.storage import read_corpus, written
from edulake.llm.words import LOWER, breaks, counted, find_words, hash_words, mix, slices, spaced_text, spans

LONGEST = 5
#: Words and pairs are counted by fingerprint first, then runs of three.
MARKED = (0, 2, 3)
LEAST_COUNT = 100
REPORTED = 2000
NO_LANGUAGE = "und"

ENDS = breaks(b".,;:!?\n\v\f\r")
BETWEEN_WORDS = ENDS | breaks(b" \t")
TABLE_BITS = 26
HELD = 1 << 21
HELD_PHRASES, ADDED_PHRASES = 3 << 17, 1 << 17
SLICE, COMPARED = 1 << 20, 1 << 16
SENT = 1 << 18

_BASE = 0xD1342543DE82EF95
_UNBASE = pow(_BASE, -1, 1 << 64)


class Phrases:
    """All runs of words in a stretch of texts, by first word and number of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        starts, ends, self.rows = find_words(data, offsets, BETWEEN_WORDS)
        self.piece = np.cumsum(ENDS[data], dtype=np.int32)[starts] + self.rows
        self.text, self.starts, self.ends = spaced_text(data, starts, ends, LOWER)
        n = len(starts)
        words = hash_words(self.text, self.starts, self.ends)
        powers = np.ones((2, n + 1), np.uint64)
        powers[0, 1:], powers[1, 1:] = np.uint64(_BASE), np.uint64(_UNBASE)
        power, self.shift = np.cumprod(powers, axis=1)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(words * power[:n], out=self.prefix[1:])
        self.language = languages[self.rows]

    def firsts(self, n: int) -> np.ndarray:
        """First words of the runs of n words within a piece."""
        return np.flatnonzero(self.piece[: len(self.piece) - n + 1] == self.piece[n - 1 :]) if len(self.piece) >= n else np.empty(0, np.int64)

    def fingerprints(self, at: np.ndarray, n: int) -> np.ndarray:
        return mix((self.prefix[at + n] - self.prefix[at]) * self.shift[at] + self.language[at])


def _languages(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The languages of some rows, and a number for each that depends on its name alone."""
    named = column.fill_null(NO_LANGUAGE).dictionary_encode()
    names = [x.encode() for x in named.dictionary.to_pylist()]
    ends = np.cumsum([0, *map(len, names)])
    codes = hash_words(np.frombuffer(b"".join(names), np.uint8), ends[:-1], ends[1:]) if len(names) else np.empty(0, np.uint64)
    return named.dictionary, np.stack([named.indices.to_numpy().astype(np.uint64), codes[named.indices.to_numpy()]])


def is_marked(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bit = fingerprints >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def possible_runs(phrases: Phrases, table: np.ndarray, marked: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of words with the first words of all runs that can be frequent.

    The table holds marks for runs of up to `marked` words. A run is possible if
    all of its words but the first are, all but the last are, and it is marked.
    """
    possible = np.ones(len(phrases.starts) + 1, bool)
    for n in range(1, longest + 1):
        at = phrases.firsts(n)
        at = at[possible[at] & possible[at + 1]]
        if n <= marked:
            at = at[is_marked(table, phrases.fingerprints(at, n))]
        possible = np.zeros(len(possible), bool)
        possible[at] = True
        yield n, at


def with_marks(texts: DataFrame, table: np.ndarray, marked: int, longest: int, least: int) -> np.ndarray:
    """The table with marks for runs of up to `longest` words that are found `least` times or more.

    `texts` has the columns language and text. `table` has the marks for runs of
    up to `marked` words. It has 2 ** 26 bits for any number of phrases.
    """
    known = texts.sparkSession.sparkContext.broadcast(table)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def report() -> Iterator[pa.RecordBatch]:
            every = np.concatenate(held)
            held.clear()
            every.sort()
            values, n = counted(every)
            for a in range(0, len(values), SENT):
                yield pa.record_batch({"fingerprint": values[a : a + SENT].view(np.int64), "n": n[a : a + SENT]})

        for batch in batches:
            _, languages = _languages(batch.column(0))
            for first, data, offsets in slices(batch.column(1), SLICE):
                phrases = Phrases(data, offsets, languages[1, first : first + len(offsets) - 1])
                held += [phrases.fingerprints(at, n) for n, at in possible_runs(phrases, known.value, marked, longest) if n > marked]
                if sum(map(len, held)) >= HELD:
                    yield from report()
        if held:
            yield from report()

    counts = texts.mapInArrow(tally, "fingerprint long, n long").repartition("fingerprint").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least).select(F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS).alias("bit"))
    cells = frequent.groupBy(F.expr("bit div 8").alias("cell")).agg(F.expr("bit_or(shiftleft(1, cast(bit % 8 as int)))").alias("bits")).toArrow()
    table = table.copy()
    table[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().astype(np.uint8)
    return table


def _written_out(phrases: Phrases, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each different run of n words among those at `at`, and how often it occurs.

    Occurrences with one fingerprint are compared with the text of the first.
    Those that differ come back one by one.
    """
    values = phrases.fingerprints(at, n)
    order = np.argsort(values, kind="stable")
    at, values = at[order], values[order]
    firsts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(at) else np.empty(0, np.int64)
    group = np.cumsum(np.bincount(firsts, minlength=len(at))) - 1 if len(at) else firsts
    pointer = at[firsts][group]
    length = phrases.ends[at + n - 1] - phrases.starts[at]
    same = length == phrases.ends[pointer + n - 1] - phrases.starts[pointer]
    every = np.flatnonzero(same)
    for a in range(0, len(every), COMPARED):
        each = every[a : a + COMPARED]
        unequal = phrases.text[spans(phrases.starts[at[each]], length[each])] != phrases.text[spans(phrases.starts[pointer[each]], length[each])]
        if unequal.any():
            same[each[np.unique(np.repeat(np.arange(len(each)), length[each])[unequal])]] = False
    other = at[~same]
    return np.r_[at[firsts], other], np.r_[np.bincount(group[same], minlength=len(firsts)), np.ones(len(other), np.int64)]


def partial_counts(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """`lang`, `phrase`, `n_words` and `n` of all runs that can be frequent, as each task counts them.

    Every task meets most of the frequent phrases and returns each of them. So
    there is one task for each core, however many files the texts fill.
    """
    known = texts.sparkSession.sparkContext.broadcast(table)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, languages = _languages(batch.column(0))
            for first, data, offsets in slices(batch.column(1), SLICE):
                rows = slice(first, first + len(offsets) - 1)
                phrases = Phrases(data, offsets, languages[1, rows])
                of = languages[0, rows].astype(np.int64)
                words = np.bincount(of[phrases.rows], minlength=len(names))
                spoken = np.flatnonzero(words)
                yield pa.record_batch([names.take(pa.array(spoken)), pa.array([""] * len(spoken), pa.string()), pa.array(np.zeros(len(spoken), np.int32)), pa.array(words[spoken])], ["lang", "phrase", "n_words", "n"])
                for n, at in possible_runs(phrases, known.value, MARKED[-1], LONGEST):
                    at, times = _written_out(phrases, at, n)
                    length = phrases.ends[at + n - 1] - phrases.starts[at]
                    ends = np.r_[0, np.cumsum(length)]
                    body = phrases.text[spans(phrases.starts[at], length)]
                    text = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(body))
                    yield pa.record_batch([names.take(pa.array(of[phrases.rows[at]])), text, pa.array(np.full(len(at), n, np.int32)), pa.array(times)], ["lang", "phrase", "n_words", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        known_phrases = 0

        def added_up() -> list[pa.RecordBatch]:
            total = pa.Table.from_batches(held).group_by(["lang", "phrase", "n_words"]).aggregate([("n", "sum")])
            return total.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "n_words", "n"]).to_batches(SENT)

        for batch in found(batches):
            held.append(batch)
            if sum(map(len, held)) >= known_phrases + ADDED_PHRASES:
                held = added_up()
                known_phrases = sum(map(len, held))
                if known_phrases > HELD_PHRASES:
                    yield from held
                    held, known_phrases = [], 0
        if held:
            yield from added_up()

    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, "lang string, phrase string, n_words int, n long")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """`lang`, `phrase`, `n_words` and `n` of all runs of one to five words found `least` times or more.

    The empty phrase, of no words, counts all words of a language. A null text
    counts as empty and a null language as `und`. Repeated rows count each time.
    Other columns are ignored.
    """
    texts = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for marked, longest in itertools.pairwise(MARKED):
        table = with_marks(texts, table, marked, longest, least)
    counts = partial_counts(texts, table)
    return counts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = REPORTED, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language by how much more often than by chance their parts meet.

    A phrase found `a` times is cut in two where that explains it best: with
    `l` and `r` occurrences of the parts among `n` words, its `score` is the
    least floor(1000 * a * n / (l * r)) over all cuts, the first such cut
    counting. A phrase that a longer frequent one contains and that never occurs
    without it is left out. Ties in score go to the more frequent phrase, then to
    the lesser one by bytes. Nulls and repeated rows count as in
    `frequent_phrases`; without documents there are no phrases.
    """
    found = written(frequent_phrases(docs, least, text, lang), "phrases")
    totals = found.where("n_words = 0").select("lang", F.col("n").alias("total"))
    counts = found.where("n_words > 0").select("lang", "phrase", "n")
    long = found.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    cuts = long.select("lang", "phrase", "a", "n_words", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("n_words")).alias("rest"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(cast(a as decimal(15)) * 1000 * cast(total as decimal(18))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a", F.col("total").alias("n"))).alias("cut"))

    inner = long.where("n_words > 2").select("lang", "a", "n_words", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("first"))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("within is null or within < cut.a").select("lang", "phrase", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents.

    Null texts count as empty, null languages as `und`.
    """
    return collocations(read_corpus(spark, data_dir, "documents"))
