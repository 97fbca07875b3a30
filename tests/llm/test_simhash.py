"""SimHash fingerprints and groups against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edulake.llm import simhash

COLUMNS = "doc_id long, text string, id string, fingerprint long, component_id string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0, "y") for i, t in enumerate(texts)], COLUMNS)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The least position reachable over pairs at most three bits apart."""
    values = np.array(values, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    least = np.arange(len(values))
    while True:
        after = np.where(near, least, len(values)).min(axis=1)
        if (after == least).all():
            return least.tolist()
        least = after


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé漢XYZ") for _ in range(rng.randint(1, 6)))
    texts = [None, "", " \n", "one", "One", "one two", "One\ttwo", "a  b\x0bc", "a b c", "w " * 3000]
    for _ in range(12):
        base = [word() for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            copy[rng.randrange(400)] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    docs = documents(spark, texts)
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    assert 12 < len(set(groups)) < len(set(prints))
    want = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups, strict=True))]
    got = simhash.simhash_groups(docs.union(docs.where("doc_id = 3")))
    assert sorted(tuple(r) for r in got.collect()) == sorted([*want, want[3]])


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(values)[:20]:  # dense groups, and chains whose ends are far apart
        at = centre
        for _ in range(40):
            at = (at if rng.random() < 0.5 else centre) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
            values.add(at)
    values = sorted(values)
    groups = plain_groups(values)
    signed = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    found = simhash.links(signed).collect()
    place = {v: i for i, v in enumerate(values)}
    least = list(range(len(values)))
    pairs = [(place[r.a % (1 << 64)], place[r.b % (1 << 64)]) for r in found]
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert least == groups


def test_text_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b c d", "a b c d", "other words here"]).withColumn("doc_id", F.concat(F.lit("a-"), "doc_id"))
    got = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs).collect()}
    assert got == {"a-0": "a-0", "a-1": "a-0", "a-2": "a-2"}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
