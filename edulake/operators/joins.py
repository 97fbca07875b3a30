"""Join strategies for skewed keys and bounded lookups.

- `checked_broadcast` broadcasts a side only after counting it against a row
  bound; above the bound it returns the side unchanged and the planner falls
  back to a shuffle join (with AQE's skew-join splitting).
- `salted_left_join` spreads a hot key over `salts` sub-keys: the big side
  gets a salt from a hash of its own columns (stable when a task is retried),
  the small side is copied once per salt. No row is dropped or capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds above which a lookup side is not broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _size_probe(df: DataFrame, max_rows: int) -> DataFrame:
    """Rows and JSON bytes of at most max_rows + 1 rows of `df` (stops early)."""
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes"))


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """(side, broadcast?) - the side hinted for broadcast when it has at most
    `max_rows` rows and `max_bytes` bytes (as JSON text, an upper estimate of
    its in-memory size); otherwise unchanged, for a shuffle join."""
    return checked_broadcast_many([df], max_rows, max_bytes)[0]


def checked_broadcast_many(dfs: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS,
                           max_bytes: int = DEFAULT_BROADCAST_BYTES) -> list[tuple[DataFrame, bool]]:
    """`checked_broadcast` for several sides with one counting job."""
    if not dfs:
        return []
    probes = [_size_probe(df, max_rows).withColumn("_i", F.lit(i)) for i, df in enumerate(dfs)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    sizes = {r["_i"]: (r["rows"], r["bytes"] or 0) for r in union.collect()}
    out = []
    for i, df in enumerate(dfs):
        rows, size = sizes.get(i, (0, 0))
        small = rows <= max_rows and size <= max_bytes
        out.append((F.broadcast(df), True) if small else (df, False))
    return out


def salted_left_join(big: DataFrame, small: DataFrame, keys: list[str], salts: int,
                     salt_from: list[str] | None = None) -> DataFrame:
    """`big` left-joined to `small` on `keys`, with each key split `salts` ways.

    The salt of a big-side row is pmod(xxhash64(salt_from), salts): a pure
    function of the row, so a retried task salts its rows the same way.
    """
    cols = salt_from or big.columns
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, keys + ["_salt"], "left").drop("_salt")
