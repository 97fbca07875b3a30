"""Encoding and decoding texts with a SentencePiece BPE model, in numpy.

The distinct words of a batch lie in one flat array of symbols. Every round
finds the best pair of each word, merges it in all words at once, leftmost
first, and closes the gaps, until no word has a pair left. Results equal those
of the sentencepiece library.

Models must be of the BPE kind with byte fallback, no normalisation and white
space kept, and must not join characters across a word's beginning.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.storage import read_corpus

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
CACHED_WORDS = 300_000
NONE = np.iinfo(np.int32).max


class PieceModel:
    """The pieces of a model, read once and sent to the tasks."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.scores = [model.get_score(i) for i in ids]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)} | set(self.bytes.values())
        self.normal = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.special = special
        if any(SPACE in p.lstrip(SPACE) for p in self.normal):
            raise ValueError("the model has pieces that reach into the next word")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("merges", "symbols", "size", "spelling")}

    @cached_property
    def symbols(self) -> dict[str, int]:
        """Pieces by their ids; characters that only occur inside pieces follow behind."""
        inner = sorted({c for p in self.normal for c in p} - self.normal.keys())
        return self.normal | {c: len(self.pieces) + k for k, c in enumerate(inner)}

    @cached_property
    def size(self) -> int:
        """All symbols are less than this."""
        return max(self.symbols.values()) + 1

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the pairs that merge, their ranks and pieces; ranks to merge one at a time.

        A rank is merged once a round in a word if several pieces share it, or
        if its piece can at once be part of a better pair.
        """
        size = self.size
        order = {s: r for r, s in enumerate(sorted({self.scores[i] for i in self.normal.values()}, reverse=True))}
        rank = {i: order[self.scores[i]] for i in self.normal.values()}
        found = sorted(
            (self.symbols[p[:k]] * size + self.symbols[p[k:]], rank[i], i, max(rank.get(self.symbols[p[:k]], 0) if k > 1 else 0, rank.get(self.symbols[p[k:]], 0) if len(p) - k > 1 else 0))
            for p, i in self.normal.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols
        )
        keys, ranks, merged, parts = (np.array(x, np.int64) for x in zip(*found, strict=True))
        single = np.bincount(list(rank.values()), minlength=len(order)) > 1
        single[parts[parts >= ranks]] = True
        return keys, ranks.astype(np.int32), merged.astype(np.int32), single

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all pieces and where each piece begins; special pieces have none."""
        value = {i: bytes([b]) for b, i in self.bytes.items()}
        parts = [value.get(i, b"" if i in self.special else p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)]
        return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and the number of ids of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    distinct, at = np.unique(points, return_inverse=True)
    symbols = np.array([model.symbols.get(chr(c), -1 - int(c)) for c in distinct], np.int64)[at]
    owner = np.repeat(np.arange(len(words)), lengths)
    keys, ranks, merged, single = model.merges

    def pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the pairs that begin at the given symbols."""
        left, right = symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)]
        joined = (left >= 0) & (right >= 0) & (at + 1 < len(symbols)) & (owner[at] == owner[np.minimum(at + 1, len(owner) - 1)])
        pair = np.where(joined, left * model.size + right, -1)
        place = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where(keys[place] == pair, ranks[place], NONE), merged[place]

    rank, whole = pairs(np.arange(len(symbols)))
    ready: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.r_[firsts, len(owner)]))
        rest = best != NONE
        ready.append((symbols[~rest], owner[~rest]))
        chosen = np.flatnonzero((rank == best) & rest)
        if not len(chosen):
            break
        # of pairs that overlap, every other one counts, from the left
        run = np.r_[True, np.diff(chosen) > 1]
        begins = np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
        once = single[rank[chosen]] & ~np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]
        chosen = chosen[((np.arange(len(chosen)) - begins) % 2 == 0) & ~once]
        symbols[chosen] = whole[chosen]
        rest[chosen + 1] = False
        moved = (np.cumsum(rest) - 1)[chosen]
        symbols, owner, rank, whole = symbols[rest], owner[rest], rank[rest], whole[rest]
        changed = np.r_[moved, moved[moved > 0] - 1]
        rank[changed], whole[changed] = pairs(changed)
    symbols, owner = (np.concatenate(x) for x in zip(*ready, strict=True))
    order = np.argsort(owner, kind="stable")
    return _with_bytes(model, symbols[order], owner[order], len(words))


def _with_bytes(model: PieceModel, symbols: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no pieces by the pieces of their bytes."""
    inner = {i: c for c, i in model.symbols.items() if i >= len(model.pieces)}
    odd = np.flatnonzero((symbols < 0) | (symbols >= len(model.pieces)))
    if len(odd):
        spelled = {int(s): [model.bytes[b] for b in (inner.get(int(s)) or chr(-1 - int(s))).encode()] for s in np.unique(symbols[odd])}
        times = np.ones(len(symbols), np.int64)
        times[odd] = [len(spelled[s]) for s in symbols[odd].tolist()]
        begins = np.cumsum(times) - times
        out = np.repeat(symbols, times)
        for k in range(4):
            longer = odd[times[odd] > k]
            out[begins[longer] + k] = [spelled[s][k] for s in symbols[longer].tolist()]
        symbols, owner = out, np.repeat(owner, times)
    return symbols.astype(np.int32), np.bincount(owner, minlength=n)


def _gather(flat: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of `flat` that begin at `begins`, in a row."""
    ends = np.cumsum(lengths)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)]


def text_words(text: str) -> list[str]:
    """Words without the one space before each; further spaces stay."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ") if text else []


class Encoder:
    """Encodes texts and remembers the words that it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.begins, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        words = [text_words(t) for t in texts]
        if len(self.index) > CACHED_WORDS:
            self.forget()
        fresh = list(set(chain.from_iterable(words)).difference(self.index))
        if fresh:
            ids, lengths = encode_words(self.model, [SPACE + w.replace(" ", SPACE) for w in fresh])
            self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh)), strict=True))
            self.begins = np.r_[self.begins, len(self.ids) + np.cumsum(lengths) - lengths]
            self.lengths, self.ids = np.r_[self.lengths, lengths], np.r_[self.ids, ids]
        per_text = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), np.int64, per_text.sum())
        totals = np.r_[0, np.cumsum(self.lengths[at])]
        ends = np.cumsum(per_text)
        return _gather(self.ids, self.begins[at], self.lengths[at]), totals[ends] - totals[ends - per_text]


def decode(model: PieceModel, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
    """The texts of ids in a row; the space before the first word goes.

    Bytes that are no UTF-8 become replacement characters.
    """
    spelling, starts = model.spelling
    sizes = np.diff(starts)[ids]
    data = _gather(spelling, starts[ids], sizes).tobytes()
    ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(lengths)]].tolist()
    texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return [t[1:] if t[:1] == " " else t for t in texts]


def _runs(texts: list[str], most: int = 2 << 20) -> Iterator[tuple[int, int]]:
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= most or k == len(texts) - 1:
            yield first, k + 1
            first, size = k + 1, 0


def with_pieces(docs: DataFrame, model: PieceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `ids` and `decoded` of every row; a null text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for a, b in _runs(texts):
                ids, lengths = encoder.encode(texts[a:b])
                offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
                yield pa.record_batch([batch.column(0)[a:b], pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(decode(model, ids, lengths), pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return piece_digests(with_pieces(read_corpus(spark, data_dir, "documents"), model))
