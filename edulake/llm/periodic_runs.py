"""Stretches of a text that repeat themselves, and the text without the repeats.

A run is a stretch of at least twelve words that consists of two or more copies
of its first `period` words, the last of them possibly cut off, and that no
neighbouring word continues. Templates filled in over and over, stuck generators
and pasted blocks leave such runs.

Any run starts from a Lyndon root: from one of its words on, the next smaller
suffix, in one of the two orders of the words, lies exactly one period further.
So each word gives two candidates. How far a candidate reaches to either side is
the length of a common extension (LCE), and that is the depth of the lowest
common ancestor of two leaves in the suffix tree of the words, or in that of the
reversed words. The trees are built by Ukkonen's algorithm; a table of minima
over the Euler tour then answers each question in constant time.

Words of a run are covered by sixes of words that occur twice within it. So trees
are only built of stretches with such repeats; they and their time grow in
proportion to the stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.llm.words import find_words, mix, slices, spaced_text

SHORTEST = 12
#: A run repeats at least so many neighbouring words one period later.
REPEATED = SHORTEST // 2


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for every word, the same for equal words only."""
    text, starts, ends = spaced_text(data, starts, ends)
    # neighbouring spaces belong to the words: none contains one, so equality stays the same
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(text))), pa.py_buffer(text)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def stretches_with_repeats(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of all stretches that can hold a run."""
    part, inside = rows, np.arange(len(words))
    while True:
        # `inside` are the words of the current parts, each a stretch of one text
        own, of = words[inside], part
        n = len(own) - REPEATED + 1
        if n <= 0:
            return (np.empty(0, np.int64),) * 2
        whole = np.flatnonzero((of[:n] == of[REPEATED - 1 :]) & (inside[REPEATED - 1 :] - inside[:n] == REPEATED - 1))
        keys = of[whole].astype(np.uint64)
        for k in range(REPEATED):
            keys = mix(keys * np.uint64(31) + own[whole + k].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(own) + 1, np.int64)
        again = whole[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
        np.add.at(twice, again, 1)
        np.add.at(twice, again + REPEATED, -1)
        covered = np.flatnonzero(np.cumsum(twice[:-1]) > 0)
        at = inside[covered]
        fresh = np.r_[True, (np.diff(at) != 1) | (of[covered][1:] != of[covered][:-1])] if len(at) else np.empty(0, bool)
        if len(at) == len(inside):
            firsts = at[fresh]
            return firsts, at[np.r_[fresh[1:], True]] + 1
        part, inside = np.cumsum(fresh), at


class CommonExtensions:
    """How many words two suffixes of a sequence share, from its suffix tree."""

    def __init__(self, words: np.ndarray):
        """`words` are numbers from 1 on."""
        text = [*words.tolist(), 0]
        width = max(text) + 1
        child, start, end = _suffix_tree(text, width)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        nodes = np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(-keys)  # pushed last, the least word is visited first
        parents = keys[order] // width
        first = np.searchsorted(-parents, -np.arange(len(start))).tolist()
        after = np.searchsorted(-parents, -np.arange(len(start)), "right").tolist()
        below = nodes[order].tolist()
        above = np.zeros(len(start), np.int64)
        above[nodes] = keys // width

        tour, stack = [], [0]
        while stack:
            node = stack.pop()
            tour.append(node)
            stack += below[first[node] : after[node]]
        length = (np.array(end) - np.array(start)).tolist()
        depth, parent = [0] * len(start), above.tolist()
        for node in tour[1:]:
            depth[node] = depth[parent[node]] + length[node]
        depth, tour = np.array(depth), np.array(tour)
        # between two leaves, the tour comes no higher than their lowest common ancestor
        is_leaf = np.array(end)[tour] == len(text)
        is_leaf[0] = False
        leaves = np.flatnonzero(is_leaf)
        height = depth[above[tour]].astype(np.int32)
        self.suffixes = len(text) - depth[tour[leaves]]
        self.rank = np.empty(len(text), np.int64)
        self.rank[self.suffixes] = np.arange(len(text))
        self.minima = [np.minimum.reduceat(height, np.r_[0, leaves[:-1] + 1])]
        while 2 << (len(self.minima) - 1) <= len(text):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words of the suffixes from i and from j on, for different i and j."""
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.minima[k][a[at]], self.minima[k][b[at] - (1 << int(k))])
        return out


def _suffix_tree(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Children by node * width + first word, and each node's edge as a slice of the text.

    Ukkonen's algorithm. The last word of the text occurs nowhere else. Node 0
    is the root; the edge of a leaf reaches to the end of the text.
    """
    n = len(text)
    child: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = edge = length = open_suffixes = 0
    for i, word in enumerate(text):
        open_suffixes += 1
        last = 0
        while open_suffixes:
            if not length:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                link[last], last = (node, 0) if last else (0, 0)
            else:
                at = start[below]
                size = end[below] - at
                if length >= size:
                    node = below
                    edge += size
                    length -= size
                    continue
                at += length
                if text[at] == word:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle = len(start)
                start += start[below], i
                end += at, n
                link += 0, 0
                child[key] = middle
                child[middle * width + word] = middle + 1
                child[middle * width + text[at]] = below
                start[below] = at
                if last:
                    link[last] = middle
                last = middle
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - open_suffixes + 1
    return child, start, end


def _next_lower(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a lower rank, or the end."""
    out, open_places = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out, np.int64)


def runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of a sequence, a row each, by start and period."""
    n = len(words)
    words = np.unique(words, return_inverse=True)[1] + 1
    after, before = CommonExtensions(words), CommonExtensions(words[::-1])
    rank = after.rank[:n]
    found = []
    for ranks in (rank, -rank):
        i, j = np.arange(n), _next_lower(ranks.tolist())
        right, left = np.zeros(n, np.int64), np.zeros(n, np.int64)
        at = np.flatnonzero(j < n)
        right[at] = after(i[at], j[at])
        left[1:] = before(n - i[1:], n - j[1:])
        period = j - i
        at = np.flatnonzero((left + right >= period) & (left + right + period >= SHORTEST))
        found.append(np.stack([i - left, left + right + period, period], axis=1)[at])
    each = np.concatenate(found)
    each = each[np.lexsort((each[:, 2], each[:, 1], each[:, 0]))]
    # a root may be several copies of a shorter one; the same stretch then comes with both periods
    each = each[np.r_[True, (each[1:, :2] != each[:-1, :2]).any(axis=1)]] if len(each) else each
    return each[np.lexsort((each[:, 2], each[:, 0]))]


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, the `runs` of every text, and the `collapsed` text that keeps one period of each.

    Words stand between white space and are numbered from 0. A run has a `start`,
    a `length` and a `period`, all in words; runs come by start, then period. A
    word that any run contains after its first period is dropped, the others are
    joined by one space. Null, empty and wordless texts have no runs and an
    empty collapsed text. Repeated rows and null ids stay as they are; other
    columns are left out. Memory grows with the longest repetitive stretch of a
    text, by some 500 bytes a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                count = len(offsets) - 1
                starts, ends, rows = find_words(data, offsets)
                numbers = word_numbers(data, starts, ends)
                found = [np.empty((0, 3), np.int64)]
                for a, b in zip(*stretches_with_repeats(numbers, rows), strict=True):
                    found.append(runs(numbers[a:b]) + [a, 0, 0])
                each = np.concatenate(found)
                again = np.zeros(len(starts) + 1, np.int64)
                np.add.at(again, each[:, 0] + each[:, 2], 1)
                np.add.at(again, each[:, 0] + each[:, 1], -1)
                kept = np.cumsum(again[:-1]) == 0
                of = rows[each[:, 0]]
                begin = np.searchsorted(rows, np.arange(count))
                fields = [each[:, 0] - begin[of], each[:, 1], each[:, 2]]
                lists = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(count + 1)).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.record_batch([batch.column(0)[first : first + count], lists, joined(data, starts[kept], ends[kept], rows[kept], count)], ["id", "runs", "collapsed"])

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(search, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", doc_id)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """The words of each of `count` rows, joined by one space."""
    text, _, ends = spaced_text(data, starts, ends)
    last = np.flatnonzero(np.r_[rows[1:] != rows[:-1], True]) if len(rows) else rows
    size = np.zeros(count, np.int64)
    size[rows[last]] = np.diff(np.r_[-1, ends[last]]) - 1
    return pa.LargeStringArray.from_buffers(count, pa.py_buffer(np.r_[0, np.cumsum(size)]), pa.py_buffer(np.delete(text, ends[last]))).cast(pa.string())
