"""Runs of repeated words against a plain search, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from edulake.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - first + period
            if length >= max(12, 2 * period):
                found.setdefault((first, length), period)
            first = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def sequences():
    rng = random.Random(2)
    for kind in range(900):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(0, 60))]
        if kind % 3 == 0:
            for _ in range(rng.randint(1, 4)):
                a, size = rng.randint(0, len(words)), rng.randint(1, 12)
                words[a:a] = (words[a : a + size] * rng.randint(2, 9))[: rng.randint(2, 90)]
        yield words


def test_runs_equal_a_plain_search():
    seen = 0
    for words in sequences():
        if words:
            want = plain_runs(words)
            assert [tuple(r) for r in periodic_runs.runs(np.array([ord(w) for w in words])).tolist()] == want
            seen += len(want)
    assert seen > 500


def test_texts_without_repeats_equal_a_plain_search(spark):
    rng = random.Random(3)
    each = [*sequences(), ["é漢", "x"] * 9, ["w"] * 30_000, [f"{i % 7_000}" for i in range(20_000)]]
    texts = ["".join(w + rng.choice([" ", "\n", " \t "]) for w in words) for words in each]
    docs = spark.createDataFrame([*((f"n-{i}", t, "x", 0) for i, t in enumerate(texts)), (None, None, "x", 0), ("", " \n", "x", 0)], "doc_id string, text string, runs string, id long")
    got = periodic_runs.without_repeats(docs.union(docs.where("doc_id = 'n-0'"))).collect()
    assert len(got) == len(texts) + 3
    for row in got:
        words = each[int(row.doc_id[2:])] if row.doc_id else []
        want = [(0, 30_000, 1)] if len(words) == 30_000 else [(0, 20_000, 7_000)] if len(words) == 20_000 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed(words, want)


def test_no_documents_have_no_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.without_repeats(docs).select(F.size("runs")).count() == 0
