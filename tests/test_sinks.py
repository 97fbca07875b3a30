"""Sinks: replaying a batch id changes nothing, reruns are idempotent, and the
payment history keeps its laws."""

from __future__ import annotations

from edulake.jobs import loads
from edulake.jobs.common import Inputs
from edulake.sinks import serving
from edulake.sinks.serving import BatchSnapshots, KeyedUpserts
from edulake.sinks.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_keyed_upserts_replay_and_latest_wins(spark, scratch):
    log = KeyedUpserts(spark, f"{scratch}/upserts", ["k"])
    log.write(spark.createDataFrame([(1, 10), (2, 20)], "k long, v long"), 0)
    log.write(spark.createDataFrame([(2, 25), (None, 5)], "k long, v long"), 1)
    before = rows(log.read())
    log.write(spark.createDataFrame([(2, 25), (None, 5)], "k long, v long"), 1)
    assert rows(log.read()) == before
    assert before == sorted([(1, 10), (2, 25), (None, 5)], key=str)


def test_merged_upserts_equal_all_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(serving, "MERGE_AFTER", 3)
    log, want = KeyedUpserts(spark, f"{scratch}/merged", ["k"]), {}
    for batch in range(9):
        changed = {None if batch == 4 else batch % 4: batch, 10 + batch: batch}
        want |= changed
        for _ in range(1 + batch % 2):  # every other batch is replayed
            log.write(spark.createDataFrame(list(changed.items()), "k long, v long"), batch)
        assert rows(log.read()) == sorted(want.items(), key=str)
        merged, batches = log._parts()
        assert len(batches) <= 4
    assert merged == 5


def test_batch_snapshots_take_the_newest(spark, scratch):
    snap = BatchSnapshots(spark, f"{scratch}/snaps")
    assert snap.read() is None
    snap.write(spark.createDataFrame([("a", 1)], "p string, n long"), 3)
    snap.write(spark.createDataFrame([("a", 2)], "p string, n long"), 4)
    assert rows(snap.read()) == [("a", 2)]


def test_partition_replace_is_idempotent(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_idem")
    df = spark.createDataFrame([(1, "20190722", "a"), (2, "20190723", "a")], "x long, dt string, dn string")
    wh.replace_partitions(df, "t")
    wh.replace_partitions(df.where("dt = '20190723'"), "t")
    wh.replace_partitions(df.where("dt = '20190723'"), "t")
    assert rows(wh.read("t").select("x", "dt", "dn")) == [(1, "20190722", "a"), (2, "20190723", "a")]


def test_partitions_that_lose_all_rows_are_left_out(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_emptied")
    frame = lambda *rows: spark.createDataFrame(rows, "x long, dt string, dn string")
    table = lambda: rows(wh.read("t").select("x", "dt", "dn"))
    wh.replace_partitions(frame((1, "d1", "a"), (2, "d1", ""), (3, "d1", None), (4, "d2", "a"), (5, "d2", "b")), "t", covers={})
    assert table() == rows(frame((1, "d1", "a"), (2, "d1", ""), (3, "d1", None), (4, "d2", "a"), (5, "d2", "b")))
    wh.replace_partitions(frame((6, "d1", "b")), "t", covers={"dt": ["d1"]})
    assert table() == [(4, "d2", "a"), (5, "d2", "b"), (6, "d1", "b")]
    wh.append(frame((7, "d1", ""), (8, "d2", "a")), "t")
    assert table() == [(4, "d2", "a"), (5, "d2", "b"), (6, "d1", "b"), (7, "d1", ""), (8, "d2", "a")]
    wh.replace_partitions(frame((9, "d1", None)), "t")
    wh.replace_partitions(frame(), "t", covers={"dt": ["d2"]})
    assert table() == [(6, "d1", "b"), (7, "d1", ""), (9, "d1", None)]


def test_a_repaired_line_leaves_the_quarantine(spark, scratch, sf0001, monkeypatch):
    # Made-up log lines; the first is cut off, and its repaired form names no day.
    monkeypatch.setattr(loads, "context", lambda *_: (made, wh))
    wh, made = Warehouse(spark, f"{scratch}/wh_repaired"), None
    answers = Inputs(spark, sf0001).raw("qz_answer_log").limit(0)
    for line, rejected, points in (('{"pointid": 1, "dn": "a"', 1, []), ('{"pointid": 1, "dn": "a"}', 0, [(1, "20240301", "a"), (2, "20240301", "a")])):
        made = Inputs(spark, "made-up")
        every = [("qz_point.log", "20240301", line), ("qz_major.log", "20240302", "[]")] + [("qz_point.log", "20240301", '{"pointid": 2, "dn": "a"}')] * (not rejected)
        made._raw |= {"qz_answer_log": answers, "log_lines": spark.createDataFrame(every, "logname string, dt string, line string")}
        for day in ("20240301", "20240302"):
            loads.quiz_detail_load(spark, "made-up", day)
        assert wh.read(loads.QUARANTINE).count() == 1 + rejected
        if points:
            assert rows(wh.read("dwd_qz_point").select("pointid", "dt", "dn")) == points


def test_published_rows_outlive_a_replaced_partition(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_published")
    frame = lambda *rows: spark.createDataFrame(rows, "x long, dt string, dn string")
    first = wh.published(frame((1, "d1", "a"), (2, "d1", ""), (3, "d1", None)), "t")
    assert wh.read("t").count() == 3
    wh.published(frame((4, "d1", "a"), (5, "d1", "")), "t")
    assert rows(first) == [(1, "d1", "a"), (2, "d1", ""), (3, "d1", None)]
    assert rows(wh.read("t").select("x", "dt", "dn")) == [(3, "d1", None), (4, "d1", "a"), (5, "d1", "")]


def test_partitions_can_be_written_side_by_side(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_open_files")
    df = spark.range(60, numPartitions=1).selectExpr("id", "'d1' AS dt", "concat('s', id % 3) AS dn")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    for most in (4, 2):  # three partitions: all at once, and more than may be open
        wh.replace_partitions(df, f"t{most}", open_files=most)
        assert rows(wh.read(f"t{most}").select(df.columns)) == rows(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
