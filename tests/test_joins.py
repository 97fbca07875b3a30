"""Join strategies: the size check falls back to a shuffle join above its
bound, and every sales strategy returns the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from edulake.jobs.common import Inputs
from edulake.operators.joins import checked_broadcast, salted_left_join
from edulake.plans import sales as S
from edulake.sources import specs


def test_checked_broadcast_respects_row_and_byte_bounds(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert checked_broadcast(df, max_rows=2)[1]
    assert not checked_broadcast(df, max_rows=1)[1]
    assert not checked_broadcast(df, max_rows=10, max_bytes=5)[1]


def test_salted_join_keeps_every_row_of_a_hot_key(spark):
    # Made-up rows: one key holds most of the big side, one key has no match.
    big = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 0), (3, 0)], "k long, i long")
    small = spark.createDataFrame([(1, "hot"), (2, "cold")], "k long, name string")
    out = salted_left_join(big, small, ["k"], salts=7)
    got = {(r.k, r.name): r.c for r in out.groupBy("k", "name").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {(1, "hot"): 500, (2, "cold"): 1, (3, None): 1}


def test_sales_strategies_agree(spark, sf001):
    i = Inputs(spark, sf001)
    day = i.sales_day
    courses = i.log(specs.SALE_COURSE, day)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    broadcast = rows(S.sales_wide(courses, i.cart_lines, i.course_payments, day))
    salted = rows(S.sales_wide(courses, i.cart_lines, i.course_payments, day, max_broadcast_rows=0))
    plain = rows(S.sales_detail(courses, i.cart_lines, i.course_payments, day))
    assert broadcast == salted == plain
