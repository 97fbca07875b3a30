"""Collocations against a plain count, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edulake.llm import collocations

COLUMNS = "doc_id long, text string, lang string, phrase string, n long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", 0) for i, (text, lang) in enumerate(rows)], COLUMNS)


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        long = {p for p in f if len(p) > 1 and f[p] >= least}
        within = {q[i : i + n] for q in long for n in range(2, len(q)) for i in range(len(q) - n + 1) if f[q] >= f[q[i : i + n]]}
        found = []
        for p in long - within:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["a", "B", "c", "é", "漢", "new york", "new  York\tcity", "A b a b a", "d e", "x#"]
    texts = [("".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", ", ", "\n", ". ", "\t"]) for _ in range(rng.randint(0, 80))), rng.choice(["en", "en", "fr", None, "und", ""])) for _ in range(250)]
    return [*texts, (None, "en"), ("", None), (" .,;", "xx"), ("word", "yy"), ("ends here", "en"), ("begins here", "en"), *texts[:3]]


def test_collocations_equal_a_plain_count(spark, rows):
    got = collocations.collocations(documents(spark, rows), least=12, top=40)
    want = sorted(plain_collocations(rows, 12, 40))
    assert len(want) > 60
    assert sorted(tuple(r) for r in got.collect()) == want


def test_shared_fingerprints_do_not_mix_phrases(spark, rows, monkeypatch):
    few = lambda self, at, n: (self.prefix[at + n] - self.prefix[at]) * self.shift[at] % np.uint64(50) << np.uint64(58)
    import pyarrow as pa

    monkeypatch.setattr(collocations.Phrases, "fingerprints", few)
    texts = pa.array([t or "" for t, _ in rows])
    for _, data, offsets in collocations.slices(texts):
        phrases = collocations.Phrases(data, offsets, np.zeros(len(rows), np.uint64))
        for n in (1, 3):
            got = Counter()
            for at, times in zip(*collocations._written_out(phrases, phrases.firsts(n), n), strict=True):
                got[phrases.text[phrases.starts[at] : phrases.ends[at + n - 1]].tobytes()] += times
            assert got == Counter(phrases.text[phrases.starts[at] : phrases.ends[at + n - 1]].tobytes() for at in phrases.firsts(n))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, left, right, n = 987_654_321_012, 3_000_000_000_017, 2_123_456_789_013, 88_888_888_888_889
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)], "lang string, phrase string, n_words int, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts)
    assert [tuple(r) for r in collocations.collocations(counts).collect()] == [("en", 1, "x y", a, left, right, n, 1000 * a * n // (left * right))]


def test_partial_counts_do_not_grow_with_the_number_of_files(spark):
    texts = spark.range(6400).selectExpr("'en' lang", "'one two three' text").repartition(64)
    every = np.full(1 << (collocations.TABLE_BITS - 3), 255, np.uint8)
    counts = collocations.partial_counts(texts, every).groupBy("phrase").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).collect()
    assert {r.phrase: r.n for r in counts} == {"": 19200} | dict.fromkeys(["one", "two", "three", "one two", "two three", "one two three"], 6400)
    assert max(r.rows for r in counts) <= spark.sparkContext.defaultParallelism


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(documents(spark, [("a", "en")]).limit(0)).count() == 0
