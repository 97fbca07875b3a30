"""First row per key by aggregate: NULL placement and a hot key."""

from __future__ import annotations

from edulake.jobs import reports
from edulake.operators.ranking import first_per_key, first_per_key_latest
from edulake.sinks.warehouse import Warehouse


def test_first_per_key_puts_null_last(spark):
    # Made-up rows: key 1 is hot (most rows), key 2 has only NULL in its first order column.
    rows = [(1, None, "z")] + [(1, f"b{i:03d}", "y") for i in range(300)] + [(1, "a", None), (2, None, "x"), (2, None, "w")]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    got = {r.k: (r.a, r.b) for r in first_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("a", None), 2: (None, "w")}


def test_latest_then_smallest(spark):
    rows = [(1, "2024-01-02", "b"), (1, "2024-01-02", "a"), (1, "2024-01-01", "0"), (1, None, "0"),
            (2, None, "q"), (2, None, "p")]
    df = spark.createDataFrame(rows, "k long, lastlogin string, other string")
    got = {r.k: (r.lastlogin, r.other) for r in first_per_key_latest(df, ["k"], "lastlogin", ["other"]).collect()}
    assert got == {1: ("2024-01-02", "a"), 2: (None, "p")}


def test_reports_are_read_in_their_order(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh_reports")
    monkeypatch.setattr(reports, "context", lambda *_: (None, wh))
    rows = [(3, 1, "d1", "a"), (1, 5, "d1", "b"), (2, 5, "d1", "a"), (4, None, "d1", "a"), (5, 9, "d2", "a")]
    wh.replace_partitions(spark.createDataFrame(rows, "questionid long, errcount long, dt string, dn string"), "ads_user_question_detail")
    assert [r.questionid for r in reports.report(spark, "made-up", "ads_user_question_detail", "d1").collect()] == [1, 2, 3, 4]
