"""Ranking operators: first row per key, top-n per group, top distinct values.

`top_n_per_group` filters `row_number` on a literal bound, which Spark plans
as a `WindowGroupLimit`: each task keeps only its n best rows per group before
the shuffle, so a huge group ships n rows per task, not all of them.

`rows_with_top_values` ranks *distinct* values (dense rank) without sorting the
groups themselves: values are first reduced to distinct (group, value) pairs by
a partial aggregate, ranked there, and the few winning pairs are broadcast back
to the rows. A group holding a third of all rows is then never sorted in one task.

`first_per_key` is an aggregate, not a window, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edulake.operators.joins import checked_broadcast


def _ascending_key(order: list[tuple[str, bool]]) -> Column:
    """A struct that sorts ascending like `order` ((column, nulls_last) pairs):
    each column is preceded by its NULL flag, so NULL sorts last or first."""
    parts = []
    for i, (c, nulls_last) in enumerate(order):
        flag = F.col(c).isNull() if nulls_last else F.col(c).isNotNull()
        parts += [flag.alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: list[str], order: list[str], nulls_last: bool = True) -> DataFrame:
    """One row per key: the smallest by the columns `order`, ascending.

    An aggregate (`min_by` over a sortable struct), not a window: each task
    keeps one candidate per key before the shuffle, so a key holding a third of
    all rows costs one row per task. Ties on every order column must not matter.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), _ascending_key([(c, nulls_last) for c in order])).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def first_per_key_latest(df: DataFrame, keys: list[str], latest: str, order: list[str]) -> DataFrame:
    """One row per key: greatest `latest` (NULL only when all are NULL), then the
    smallest by `order`. Two partial aggregates and a join on the key."""
    top = df.groupBy(*keys).agg(F.max(latest).alias("_top"))
    cond = [df[k] == top[k] for k in keys] + [df[latest].eqNullSafe(top["_top"])]
    candidates = df.join(top, cond, "left_semi")
    return first_per_key(candidates, keys, order)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rownum") -> DataFrame:
    """The first n rows per group by `order`, numbered 1..n in `rank_col`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_values(df: DataFrame, keys: list[str], value: str, n: int, descending: bool, rank_col: str = "rk") -> DataFrame:
    """The n best distinct values of each group with their dense rank.

    NULL counts as a value of its own, ranked after every number when descending
    and before every number when ascending.
    """
    distinct = df.groupBy(*keys, value).agg(F.lit(1).alias("_one")).drop("_one")
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    return distinct.withColumn(rank_col, F.dense_rank().over(Window.partitionBy(*keys).orderBy(order))).where(F.col(rank_col) <= n)


def rows_with_top_values(df: DataFrame, keys: list[str], value: str, n: int, descending: bool,
                         rank_col: str = "rk") -> DataFrame:
    """Every row whose `value` is among the n best distinct values of its group.

    Ranks are those of `top_values`.
    """
    winners = top_values(df, keys, value, n, descending, rank_col).select(
        *[F.col(k).alias(f"_w_{k}") for k in keys], F.col(value).alias("_w_value"), rank_col
    )
    winners, _ = checked_broadcast(winners)
    cond = [df[k] == winners[f"_w_{k}"] for k in keys] + [df[value].eqNullSafe(winners["_w_value"])]
    joined = df.join(winners, cond, "inner")
    return joined.drop(*[f"_w_{k}" for k in keys], "_w_value")


def ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows by some columns, descending where a minus stands before the name.

    Ties go by the other columns, so that the order is always the same. It sorts
    all rows: meant for reports that people read, not for tables on their way.
    """
    first = [F.desc(k[1:]) if k.startswith("-") else F.asc(k) for k in keys]
    return df.orderBy(*first, *[c for c in df.columns if c not in {k.removeprefix("-") for k in keys}])
