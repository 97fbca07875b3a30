"""State of one (learner, courseware, video) key: merged watched ranges and sums.

For callers that keep merged ranges instead of plays: each batch brings the key's new plays.
Plays are taken in (ps, pe, ts, te) order; a play's new seconds are the part of
its range covered neither by the stored ranges nor by earlier plays of the
batch. Everything is vectorised with NumPy over the batch's plays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def encode(starts: np.ndarray, ends: np.ndarray) -> str:
    return ";".join(f"{int(s)},{int(e)}" for s, e in zip(starts, ends))


def decode(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    if not text:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    pairs = np.array([p.split(",") for p in text.split(";")], dtype=np.int64)
    return pairs[:, 0], pairs[:, 1]


def _covered_below(starts: np.ndarray, ends: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Length of the stored (sorted, disjoint) ranges below each point x."""
    if len(starts) == 0:
        return np.zeros(len(x), dtype=np.int64)
    cum = np.concatenate([[0], np.cumsum(ends - starts)])
    prev = np.searchsorted(starts, x, side="right") - 1
    safe = np.clip(prev, 0, None)
    part = np.clip(np.minimum(x, ends[safe]) - starts[safe], 0, None)
    return np.where(prev >= 0, cum[safe] + part, 0)


def merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of ranges; overlapping and touching ranges merge."""
    if len(starts) == 0:
        return starts, ends
    order = np.lexsort((ends, starts))
    s, e = starts[order], ends[order]
    run_max = np.maximum.accumulate(e)
    new_island = np.concatenate([[True], s[1:] > run_max[:-1]])
    ids = np.cumsum(new_island) - 1
    out_s = s[new_island]
    out_e = np.zeros(len(out_s), dtype=np.int64)
    np.maximum.at(out_e, ids, e)
    return out_s, out_e


def fold(stored: str | None, plays: pd.DataFrame) -> tuple[str, int, int, int]:
    """Fold a batch of plays into the stored ranges.

    Returns (ranges, added total seconds, added effective seconds, added new seconds).
    """
    ts = plays["ts"].to_numpy(np.int64)
    te = plays["te"].to_numpy(np.int64)
    ps_all = plays["ps"].to_numpy(np.int64)
    pe_all = plays["pe"].to_numpy(np.int64)
    diff = te - ts
    wall = np.sign(diff) * (np.abs(diff) // 1000)
    total = int(wall.sum())
    valid = pe_all > ps_all
    if not valid.any():
        return (stored or ""), total, 0, 0
    s0, e0 = decode(stored)
    order = np.lexsort((te[valid], ts[valid], pe_all[valid], ps_all[valid]))
    ps, pe, w = ps_all[valid][order], pe_all[valid][order], wall[valid][order]
    prev_max = np.empty_like(pe)
    prev_max[0] = np.iinfo(np.int64).min
    prev_max[1:] = np.maximum.accumulate(pe)[:-1]
    seg_lo = np.minimum(np.maximum(ps, prev_max), pe)
    new = (pe - seg_lo) - (_covered_below(s0, e0, pe) - _covered_below(s0, e0, seg_lo))
    prod = w * new
    effect = np.sign(prod) * (np.abs(prod) // (pe - ps))
    s1, e1 = merge(np.concatenate([s0, ps]), np.concatenate([e0, pe]))
    return encode(s1, e1), total, int(effect.sum()), int(new.sum())
