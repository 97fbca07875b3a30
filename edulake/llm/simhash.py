"""Groups of documents with nearly equal SimHash fingerprints.

A fingerprint has 64 bits, each decided by the majority of a text's three-word
shingles. Two documents are linked if at most three bits differ; a group joins
those linked directly or through others.

Links are found with the pigeonring principle. The bits form a ring of eight
segments. If three bits differ in all, then from at least one segment on every
chain of k segments differs in at most 3k/8 bits: none in the first two, at most
one in the first five. Of the third to fifth segment two are therefore equal,
so linked fingerprints share one of 24 keys of 32 bits: eight starts, and three
choices of two segments. Fingerprints that share a key are compared segment by
segment along the chain, and only what stays within every budget is measured in
full.

Equal fingerprints count once. Those that share a key are compared in blocks of
bounded size, each a row of its own, and a block returns at most one link for
each of its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edulake.llm.near_duplicates import components, least_reachable
from edulake.llm.storage import read_corpus, written
from edulake.llm.words import LOWER, find_words, slices, spaced_text

SHINGLE = 3
SEED = 42
DIFFERENT = 3
SEGMENTS, SEGMENT_BITS = 8, 8
#: Most differing bits in the first k segments of a viable chain, k = 1 to 8.
BUDGETS = [DIFFERENT * k // SEGMENTS for k in range(1, SEGMENTS + 1)]
#: The first two segments with the third and fourth, third and fifth, or fourth and fifth.
KEPT_BITS = [0x00_FFFF_FFFF, 0xFF_00FF_FFFF, 0xFF_FF00_FFFF]
BLOCK = 4096


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of every text, zero for a text without words."""
    starts, ends, rows = find_words(data, offsets)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(rows):
        return out
    text, starts, ends = spaced_text(data, starts, ends, LOWER)
    per_row = np.bincount(rows, minlength=len(out))
    last = np.cumsum(per_row)[rows] - 1
    at = np.arange(len(rows))
    # a text of fewer words than a shingle has one of all its words
    first = (at + SHINGLE - 1 <= last) | np.r_[True, rows[1:] != rows[:-1]]
    at = at[first]
    ends = ends[np.minimum(at + SHINGLE - 1, last[at])]
    body = text.tobytes()
    hashes = np.array([xxh64_intdigest(body[a:b], SEED) for a, b in zip(starts[at].tolist(), ends.tolist(), strict=True)], np.uint64)
    owner = rows[at]
    groups = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    half = np.diff(np.r_[groups, len(owner)])[:, None] / 2
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    for k in range(8):  # eight bits at a time, as each takes a byte while it is counted
        bits = np.unpackbits(octets[:, k, None], axis=1, bitorder="little")
        majority = np.packbits(np.add.reduceat(bits, groups, axis=0, dtype=np.int64) > half, axis=1, bitorder="little")
        out[owner[groups]] |= majority[:, 0].astype(np.uint64) << np.uint64(8 * k)
    return out


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id` and `fingerprint`, as a signed number, of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                yield pa.record_batch([batch.column(0)[first : first + len(offsets) - 1], fingerprints(data, offsets).view(np.int64)], ["id", "fingerprint"])

    kind = docs.select(F.col(doc_id).alias("id")).schema["id"].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(sign, f"id {kind}, fingerprint long")


def chain_keys(prints: DataFrame) -> DataFrame:
    """`start`, `choice`, `key` and `fingerprint`: the 24 keys of every fingerprint.

    Turned to its start, a fingerprint has its first segment in the lowest bits.
    The key keeps the first two segments and two of the next three.
    """
    turned = ["fingerprint", *(f"(shiftrightunsigned(fingerprint, {k}) | shiftleft(fingerprint, {64 - k}))" for k in range(SEGMENT_BITS, 64, SEGMENT_BITS))]
    keys = [f"struct({start} AS start, {choice} AS choice, {ring} & {mask}L AS key)" for start, ring in enumerate(turned) for choice, mask in enumerate(KEPT_BITS)]
    return prints.select("fingerprint", F.expr(f"inline(array({', '.join(keys)}))"))


def linked(start: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs stay within the budget of every chain from their start on."""
    turn = (SEGMENT_BITS * start).astype(np.uint64)
    differ = left ^ right
    differ = differ >> turn | differ << (np.uint64(64) - turn) % np.uint64(64)
    alive = np.arange(len(differ))
    for k, budget in enumerate(BUDGETS, 1):
        if k == SEGMENTS or budget < BUDGETS[k]:  # the longest chain under a budget decides for the shorter ones
            mask = np.uint64((1 << SEGMENT_BITS * k) - 1)
            alive = alive[np.bitwise_count(differ[alive] & mask) <= budget]
    return alive


def links_of_blocks(start: np.ndarray, size: np.ndarray, asked: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs within each block join.

    Block i holds the next `size[i]` values. Its first `asked[i]` are compared
    with all values behind them. The k-th neighbours of all values are compared
    at once, for one k after the other.
    """
    ends = np.cumsum(size)
    of = np.repeat(np.arange(len(size)), size)
    at = np.flatnonzero(np.arange(len(values)) - (ends - size)[of] < asked[of])
    end, start = ends[of], start[of]
    found = [(np.empty(0, np.uint64),) * 2]
    held, k = 0, 1
    while len(at := at[at + k < end[at]]):
        near = at[linked(start[at], values[at], values[at + k])]
        found.append((values[near], values[near + k]))
        held, k = held + len(near), k + 1
        if held > 1 << 20:
            found = [least_reachable(*map(np.concatenate, zip(*found, strict=True)))]
            held = len(found[0][0])
    return least_reachable(*map(np.concatenate, zip(*found, strict=True)))


def links(prints: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between different fingerprints that join each group."""
    keys = chain_keys(prints)
    sizes = keys.groupBy("start", "choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keys.join(sizes, ["start", "choice", "key"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    shared = shared.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    # every block meets itself and each other one
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    blocks = shared.select("start", "choice", "key", "fingerprint", "own", F.explode(pairs).alias("pair")).groupBy("start", "choice", "key", "pair").agg(
        F.collect_list(F.when(F.col("own") == F.col("pair.i"), F.col("fingerprint"))).alias("asked"),
        F.collect_list(F.when(F.col("own") != F.col("pair.i"), F.col("fingerprint"))).alias("others"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, asked, values = batch.columns
            size = np.diff(values.offsets.to_numpy())
            a, b = links_of_blocks(start.to_numpy(), size, asked.to_numpy(), values.flatten().to_numpy().view(np.uint64))
            yield pa.record_batch([a.view(np.int64), b.view(np.int64)], ["a", "b"])

    rows = blocks.select("start", F.size("asked").alias("asked"), F.concat("asked", "others").alias("values"))
    return rows.mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id`, the least id of the group.

    Words stand between white space; A to Z count as lower case. A text of fewer
    than three words is one shingle; null, empty and wordless texts have
    fingerprint zero and are linked like any other. Repeated rows stay repeated.
    A row without an id takes part, but gives no group its id. Other columns are
    left out.
    """
    signed = written(with_fingerprints(docs, doc_id, text), "fingerprints")
    prints = written(signed.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    joined = written(components(links(prints.select("fingerprint"))).toDF("fingerprint", "component"), "components")
    of = prints.join(joined, "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = of.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = of.join(least, "component").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and group of every document.

    Null texts count as empty; every row gives one.
    """
    return simhash_groups(read_corpus(spark, data_dir, "documents"))
