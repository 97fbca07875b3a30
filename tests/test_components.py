"""Connected components and people with several accounts, against a plain union-find."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from edulake.operators.components import connected_components
from edulake.sinks.warehouse import Scratch


def roots(links) -> dict:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_of_chains_stars_and_loops(spark, scratch):
    chain = list(range(100, 160))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), *((500, k) for k in range(400, 520)), (1, 2), (2, 3), (3, 1), (7, 7), (1, 2)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, f"{scratch}/components"))
    assert {r.node: r.root for r in got.collect()} == {x: r for x, r in roots(links).items() if x != r}
    assert got.count() == got.select("node").distinct().count()
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, f"{scratch}/components")).count() == 0


def expected_people(members) -> list[tuple]:
    links = []
    for r in members.select("uid", "dn", "phone", "email", "qq").collect():
        account = (0, r.uid, r.dn)
        links.append((account, account))
        for kind, value in (("phone", r.phone), ("email", r.email), ("qq", r.qq)):
            value = "".join(c.lower() if c.isascii() else c for c in (value or "").strip(" "))
            if value and not (kind == "phone" and len(value) < 11):
                links.append((account, (1, kind, value)))
    owners = {x: r for x, r in roots(links).items() if x[0] == 0}
    sizes = Counter(owners.values())
    return sorted((*x[1:], *r[1:], sizes[r]) for x, r in owners.items())
