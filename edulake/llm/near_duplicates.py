"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles. A shingle weighs its
count in the text times its inverse document frequency, (1 + ln n/f) / (1 + ln n)
if f of n documents have it: 1 if one has it, 0.94 if two of 50,000 do, 0.08 if all
do. In a collection of a few hundred documents all weigh more alike. Documents that
are copies of one another count as one for this, or the text of a large group of near
copies would pass for common and the few words in which they differ would tear
them apart. Two documents are near duplicates if the weighted Jaccard similarity
of their sets is at least 0.8; a class joins documents that are linked directly or
through others.

1. Two passes estimate document frequencies in tables of fixed size, a third draws
   42 improved consistent weighted samples a text and folds them into 14 bands.
2. Equal texts become one node. Nodes that share a band, or two bands in a row,
   are compared with three nodes of their bucket. That joins most of a large
   group at a cost linear in its size.
3. Where a bucket still holds several classes, all its nodes outside the largest
   one are compared with all nodes of the bucket, block by block. A task holds
   two blocks of bounded size and returns at most one row per class, so no link
   within a bucket is missed and no pairs are written.

At a similarity of 0.8 two texts share no band with probability 4e-5.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.storage import read_corpus, written
from edulake.llm.words import HASH_MASK, ROW_SHIFT, SLICE_BYTES, counted, mix, shingle_keys, slices, text_bytes

SIMILARITY = 0.8
BANDS, ROWS = 14, 3
#: Every shingle counts in two tables of this many counters, whatever the size of the corpus.
COUNTERS = 1 << 20
COUNTER_BITS, COUNTER_MASK = np.uint64(20), np.uint64(COUNTERS - 1)
#: So few documents hardly tell what is common from what was copied; their frequencies count half.
FEW = 300
COPY_KEYS = 8
WHOLE, HELD_DOCUMENTS, BLOCK_COUNTERS = 1 << 10, 1 << 18, 1 << 12
DRAWS = 3
BLOCK_SHINGLES, NODE_SHINGLES = 1 << 19, 512

_rng = np.random.default_rng(7)
_SEEDS = _rng.integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RATE = _rng.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_SHIFT = _rng.random(1 << 16, dtype=np.float32)
_LOG_COST = np.log(_rng.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
_UNIT = _RATE * (_SHIFT - 1)


def summed(texts: DataFrame, add: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of what `add` counts among the shingles of every run of texts: `size` numbers, however many texts there are."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(-(-size // BLOCK_COUNTERS) * BLOCK_COUNTERS, np.int32), 0

        def report() -> pa.RecordBatch:
            blocks = held.reshape(-1, BLOCK_COUNTERS)
            used = np.flatnonzero(blocks.any(axis=1))
            return pa.record_batch({"block": used, "counts": pa.array([blocks[k].tobytes() for k in used], pa.binary())})

        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                if n + len(offsets) > HELD_DOCUMENTS:
                    yield report()
                    held[:], n = 0, 0
                held[:size] += add(shingle_keys(data, offsets)).astype(np.int32)
                n += len(offsets) - 1
        if n:
            yield report()

    def total(block: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in block["counts"])
        return pa.table({"block": block["block"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    rows = texts.mapInArrow(tally, "block long, counts binary").groupBy("block").applyInArrow(total, "block long, counts binary").toArrow()
    out = np.zeros((-(-size // BLOCK_COUNTERS), BLOCK_COUNTERS), np.int64)
    for block, counts in zip(rows["block"].to_pylist(), rows["counts"].to_pylist(), strict=True):
        out[block] = np.frombuffer(counts, np.int64)
    return out.ravel()[:size]


def copy_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First key of each text that has shingles, and eight counters that near copies mostly share.

    Each stands for the least shingle in another order.
    """
    firsts = np.flatnonzero(np.r_[True, keys[1:] >> ROW_SHIFT != keys[:-1] >> ROW_SHIFT])
    part = 2 * COUNTERS // COPY_KEYS
    least = [np.minimum.reduceat(mix((keys & HASH_MASK) * seed), firsts) for seed in _SEEDS[:COPY_KEYS]]
    return firsts, np.stack([k * part + (mix(h) % np.uint64(part)).astype(np.int64) for k, h in enumerate(least)])


def counters(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each shingle in the first table and in the second, which follows it."""
    return (keys & COUNTER_MASK).astype(np.int64), (keys >> COUNTER_BITS & COUNTER_MASK).astype(np.int64) + COUNTERS


def common_shingles(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Sorted counters of the shingles in more than one document, with their IDF.

    The first pass counts how many copies a document has: as many as share two of
    its eight keys, for one is easily shared with pages of the same frame. In the
    second each of n copies counts 1/n for its shingles. The median counter of a table, which holds
    what rare shingles add up to by chance, is taken off. Both need the same memory
    for any number and length of documents.
    """
    texts = docs.select(text)

    def groups(keys: np.ndarray) -> np.ndarray:
        return np.bincount(copy_keys(keys)[1].ravel(), minlength=2 * COUNTERS) if len(keys) else np.zeros(2 * COUNTERS)

    copies = summed(texts, groups, 2 * COUNTERS)
    copies = np.maximum(copies - int(np.median(copies)), 1)

    def frequencies(keys: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(2 * COUNTERS + 1)
        keys = counted(keys)[0]
        firsts, shared = copy_keys(keys)
        share = np.maximum(WHOLE // np.partition(copies[shared], -2, axis=0)[-2], 1)
        found = np.bincount(np.concatenate(counters(keys)), np.tile(np.repeat(share, np.diff(np.r_[firsts, len(keys)])), 2), 2 * COUNTERS)
        return np.r_[found, share.sum()]

    found = summed(texts, frequencies, 2 * COUNTERS + 1)
    tables, n = found[:-1].reshape(2, COUNTERS), max(found[-1] / WHOLE, 1)
    often = np.clip((tables - np.median(tables, axis=1, keepdims=True)).ravel() / WHOLE, 1, n)
    common = np.flatnonzero(often > 1)
    return common, (1 - n / (n + FEW) * np.log(often[common]) / (1 + math.log(n))).astype(np.float32)


def inverse_frequencies(keys: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The IDF of each shingle; of its two counters the one with fewer documents is nearer the truth."""
    numbers, idf = common
    out = np.ones(len(keys), np.float32)
    if not len(numbers):
        return out
    left = np.arange(len(keys))
    found = []
    for own in counters(keys):
        own = own[left]
        at = np.minimum(np.searchsorted(numbers, own), len(numbers) - 1)
        hit = numbers[at] == own
        found = [x[hit] for x in found] + [idf[at[hit]]]
        left = left[hit]
    out[left] = np.maximum(*found)
    return out


def weighted_set(data: np.ndarray, offsets: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys (row and shingle) of a run of texts, and the TF-IDF weight of each."""
    keys, times = counted(shingle_keys(data, offsets))
    return keys, times.astype(np.float32) * inverse_frequencies(keys, common)


def samples(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have shingles, and for each its 42 consistent weighted samples.

    A sample is the shingle and level with the least cost ln a = ln c - r(t - b) - r,
    where t = floor(ln w / r + b); r, c and b come from the shingle's hash.
    """
    rows = (keys >> ROW_SHIFT).astype(np.int64)
    firsts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    out = np.empty((len(firsts), len(_SEEDS)), np.uint64)
    hashes = keys & HASH_MASK
    other = np.flatnonzero(weights != 1)
    log_weight = np.log(weights[other])
    least = np.empty(len(keys), np.uint64)
    step = 1 << 16
    for k, seed in enumerate(_SEEDS):
        for a in range(0, len(keys), step):
            part = slice(a, a + step)
            h = hashes[part] * seed
            h ^= h >> np.uint64(29)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(32)
            one, two = (h >> np.uint64(48)).astype(np.intp), (h >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.intp)
            cost = _UNIT[one]
            cost += _LOG_COST[two]
            level = None
            lo, hi = np.searchsorted(other, (a, a + step))
            if hi > lo:
                at = other[lo:hi] - a
                rate, shift = _RATE[one[at]], _SHIFT[one[at]]
                t = np.floor(log_weight[lo:hi] / rate + shift)
                cost[at] = _LOG_COST[two[at]] - rate * (t - shift) - rate
                level = t.astype(np.int64).astype(np.uint64)
                h[at] = mix(h[at] + level)
            cost += np.float32(1 << 12)
            np.clip(cost, 1, None, out=cost)
            least[part] = cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | h & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(least, firsts)
    return rows[firsts], out


def with_bands(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `digest` of the text and `bands`, null for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(2)):
                n = len(offsets) - 1
                keys, weights = weighted_set(data, offsets, common)
                bands, known = np.zeros((n, BANDS), np.int64), np.zeros(n, bool)
                if len(keys):
                    rows, drawn = samples(keys, weights)
                    folded = np.zeros((len(rows), BANDS), np.uint64)
                    for k in range(ROWS):
                        folded = mix(folded * np.uint64(31) + drawn[:, k::ROWS])
                    bands[rows], known[rows] = folded.view(np.int64), True
                lists = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.ravel())
                lists = pc.if_else(pa.array(known), lists, pa.scalar(None, lists.type))
                yield pa.record_batch([batch.column(0)[first : first + n], batch.column(1)[first : first + n], lists], ["id", "digest", "bands"])

    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("digest"), F.col(text))
    return source.mapInArrow(sign, "id long, digest binary, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Those pairs (`a`, `b`) whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.add(pc.binary_length(batch.column(2)), pc.binary_length(batch.column(3))).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths.astype(np.int64)) // SLICE_BYTES)) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(lengths)], strict=True):
                part = batch.slice(lo, hi - lo)
                yield part.select([0, 1]).filter(pa.array(jaccard(part.column(2), part.column(3), common) >= SIMILARITY - 1e-6))

    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def jaccard(left: pa.Array, right: pa.Array, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row."""
    (a, of_a), (b, of_b) = (weighted_set(*text_bytes(x), common) for x in (left, right))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = lambda keys, weights: np.bincount((keys >> ROW_SHIFT).astype(np.int64), weights, len(left))
    shared = total(a[at_a], np.minimum(of_a[at_a], of_b[at_b]))
    return shared / np.maximum(total(a, of_a) + total(b, of_b) - shared, 1e-9)


def components(links: DataFrame) -> DataFrame:
    """`id` and `class_id`, the least id reachable over the links (`a`, `b`).

    Every round takes the least class among a node's neighbours and then that
    class's own class, so the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct().toDF("id", "other"), "edges")
    classes = written(edges.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("class_id")), "classes")
    while True:
        near = edges.join(classes.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near"))
        better = classes.join(near, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id"))
        above = classes.toDF("class_id", "above")
        after = written(better.join(above, "class_id", "left").select("id", "old", F.coalesce("above", "class_id").alias("class_id")), "classes")
        if after.where("old != class_id").isEmpty():
            return after.select("id", "class_id")
        classes = after.select("id", "class_id")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and `class_id`, the least id of its class.

    A document without near duplicates, and one with a null, empty or wordless
    text, is a class of its own. Repeated rows of one id give one row. Rows
    without an id are left out. Other columns are ignored.
    """
    docs = docs.where(F.col(doc_id).isNotNull())
    common = common_shingles(docs, text)
    signed = written(with_bands(docs, common, doc_id, text), "signatures")
    nodes = signed.where("bands is not null").groupBy("digest").agg(F.min("id").alias("node"), F.any_value("bands").alias("bands"))
    nodes = written(nodes, "nodes")
    # two bands together make finer buckets, in which the similar few of a large bucket meet
    both = F.transform("bands", lambda key, i: F.xxhash64(key, F.get("bands", (i + 1) % BANDS)))
    member = nodes.select(F.posexplode(F.concat("bands", both)).alias("band", "key"), "node")
    buckets = member.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(member.join(buckets, ["band", "key"]).select("band", "key", "node"), "buckets")
    involved = shared.select(F.col("node").alias("id")).distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).join(involved, "id", "left_semi")
    texts = written(texts.groupBy("id").agg(F.min("text").alias("text")), "texts")

    links = written(verified(first_pairs(shared), texts, common), "links")
    placed = shared.where(F.col("band") < BANDS).join(components(links).withColumnRenamed("id", "node"), "node", "left")
    placed = placed.select("band", "key", "node", F.coalesce("class_id", "node").alias("class_id"))
    more = written(links_between_classes(placed, texts, common), "links")
    classes = components(links.union(more))

    of_text = nodes.select("digest", "node").join(classes.withColumnRenamed("id", "node"), "node", "left")
    of_text = of_text.select("digest", F.coalesce("class_id", "node").alias("class_id"))
    found = signed.select("id", F.when(F.col("bands").isNotNull(), F.col("digest")).alias("digest")).join(of_text, "digest", "left")
    return found.groupBy("id").agg(F.min(F.coalesce("class_id", "id")).alias("class_id")).withColumnRenamed("id", doc_id)


def first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of each node and three nodes of its bucket, those with the least hashes."""
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("hash"), F.col("node").alias("other"))) for k in range(DRAWS)]
    pairs = shared.join(shared.groupBy("band", "key").agg(F.array(*drawn).alias("drawn")), ["band", "key"])
    pairs = pairs.select("node", F.inline("drawn")).where("node != other")
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def links_between_classes(placed: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Pairs of class ids (`a`, `b`) that similar nodes of one bucket link.

    The nodes outside the largest class of a bucket are asked for among all its
    nodes. Both sides are dealt into blocks by the length of their texts, and
    every block of one side meets every block of the other. Buckets of two nodes
    are left out: `first_pairs` has compared them.
    """

    def compare(block: pa.Table) -> pa.Table:
        asked, of = block["asked"].to_numpy(), block["class_id"].to_numpy()
        similar = similarities(block["text"].combine_chunks(), asked, common) >= SIMILARITY - 1e-5
        row, column = np.nonzero(similar & (of[asked][:, None] != of[~asked]))
        a, b = least_reachable(of[asked][row], of[~asked][column])
        return pa.table({"a": a, "b": b})

    cost = texts.select(F.col("id").alias("node"), (F.octet_length("text") / 4 + NODE_SHINGLES).alias("cost"))
    sizes = placed.join(cost, "node").groupBy("band", "key", "class_id").agg(F.count("*").alias("n"), F.sum("cost").alias("cost"))
    largest = F.max(F.struct("cost", "class_id", "n"))
    buckets = sizes.groupBy("band", "key").agg(largest.alias("main"), F.sum("cost").alias("cost"), F.sum("n").alias("n"))
    buckets = buckets.where("n > 2 and n > main.n").select(
        "band", "key", F.col("main.class_id").alias("main"),
        F.ceil((F.col("cost") - F.col("main.cost")) / BLOCK_SHINGLES).alias("asked_blocks"), F.ceil(F.col("cost") / BLOCK_SHINGLES).alias("blocks"))
    open_nodes = written(placed.join(buckets, ["band", "key"]), "open-buckets")
    own = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    columns = ["band", "key", "node", "class_id"]
    asked = open_nodes.where("class_id != main").select(*columns, F.lit(True).alias("asked"), own("asked_blocks").alias("i"), every("blocks").alias("j"))
    others = open_nodes.select(*columns, F.lit(False).alias("asked"), every("asked_blocks").alias("i"), own("blocks").alias("j"))
    rows = asked.union(others).join(texts.withColumnRenamed("id", "node"), "node")
    return rows.groupBy("band", "key", "i", "j").applyInArrow(compare, "a long, b long")


def similarities(texts: pa.Array, asked: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of every asked text (row) and every other one (column).

    A shingle found n times counts as n different ones, so that the weight two
    texts share is a product of matrices.
    """
    keys = shingle_keys(*text_bytes(texts))
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    nth = np.arange(len(keys)) - np.repeat(firsts, np.diff(np.r_[firsts, len(keys)]))
    rows, hashes = (keys >> ROW_SHIFT).astype(np.int64), keys & HASH_MASK
    weights = inverse_frequencies(keys, common).astype(np.float64)
    total = np.bincount(rows, weights, len(texts))
    _, shingle = np.unique(hashes << np.uint64(20) | nth.astype(np.uint64), return_inverse=True)
    one, two = (np.bincount(shingle[side[rows]], minlength=len(keys)) > 0 for side in (asked, ~asked))
    number = np.cumsum(one & two) - 1
    kept = np.flatnonzero((one & two)[shingle])
    kept = kept[np.argsort(number[shingle[kept]], kind="stable")]
    rows, column, weights = rows[kept], number[shingle[kept]], np.sqrt(weights[kept]).astype(np.float32)
    shared = np.zeros((asked.sum(), (~asked).sum()), np.float32)
    step = max(1, (1 << 22) // max(1, len(texts)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, (first, first + step))
        part = np.zeros((len(texts), min(step, int(column[-1]) + 1 - first)), np.float32)
        part[rows[lo:hi], column[lo:hi] - first] = weights[lo:hi]
        shared += part[asked] @ part[~asked].T
    return shared / np.maximum(total[asked][:, None] + total[~asked] - shared, 1e-9)


def least_reachable(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that the links join to a lesser id, and the least id each can reach."""
    ids, at = np.unique(np.r_[left, right], return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    least = np.arange(len(ids))
    while True:
        after = least.copy()
        np.minimum.at(after, a, least[b])
        np.minimum.at(after, b, least[a])
        after = after[after]
        if np.array_equal(after, least):
            break
        least = after
    joined = least != np.arange(len(ids))
    return ids[joined], ids[least[joined]]


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
