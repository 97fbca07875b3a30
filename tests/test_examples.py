"""Worked examples of the business rules, on small rows built here.

The rows are made up for these tests; names, phones and ids are invented.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.plans import activity as A
from edulake.plans import quizzes as Q
from edulake.sources import specs
from edulake.sources.json_lines import json_rejects, parse_log
from edulake.streaming import video_state


def lines(spark, logname, *texts):
    return spark.createDataFrame([(logname, "20190722", t) for t in texts], "logname string, dt string, line string")


def test_json_ints_default_to_zero_and_bad_lines_are_rejected(spark):
    df = lines(spark, "ad.log", '{"adid":"7","dn":"a"}', "{}", '{"adid":1', "[1]", '{"adid": 3,}', "null", "",
               "   ", '  {"adid": 4, "adname": "x"}  ', '{"adid": "x7"}', '{"adid": " "}', '{"adid": 5} x')
    got = sorted(parse_log(df, specs.BASE_AD).collect(), key=lambda r: str(r))
    assert [tuple(r) for r in got] == sorted(
        [(7, None, "a"), (0, None, None), (4, "x", None), (None, None, None), (0, None, None)], key=str)
    rejected = {r.line for r in json_rejects(df).collect()}
    assert rejected == {'{"adid":1', "[1]", '{"adid": 3,}', "null", "", "   ", '{"adid": 5} x'}


def test_odd_keys_are_read_first(spark):
    df = lines(spark, "qz_point_question.log",
               '{"pointid": 1, "questionid": 2, "questtype": "5", "questype": "9"}',
               '{"pointid": 1, "questionid": 3, "questype": "9"}',
               '{"pointid": 1, "questionid": 4, "questtype": null, "questype": "9"}')
    got = sorted((r.questionid, r.questype) for r in parse_log(df, specs.QZ_POINT_QUESTION).collect())
    assert got == [(2, 5), (3, 9), (4, 0)]


def test_masks(spark):
    df = spark.createDataFrame(
        [("Robin", "13800001234"), (" al", "12345"), (None, None), ("", "138000012345")], "n string, p string")
    got = df.select(C.mask_name("n").alias("n"), C.mask_phone("p").alias("p"), C.mask_password("p").alias("w")).collect()
    assert [tuple(r) for r in got] == [("Rxx", "138*****1234", "******"), (" xx", None, "******"),
                                       (None, None, "******"), (None, "138*****1234", "******")]


def test_scores_round_half_up(spark):
    df = spark.createDataFrame([("2.25",), ("2.24",), ("59.95",), ("60.05",), ("-5",), ("n/a",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(C.text_to_decimal("s", C.SCORE_TYPE)).collect()]
    assert got == [Decimal("2.3"), Decimal("2.2"), Decimal("60.0"), Decimal("60.1"), Decimal("-5.0"), None, None, None]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (1, 3), (2, 3), (-1, 8)], "a long, b long")
    got = [r[0] for r in df.select(C.half_up_ratio("a", "b", 2, "decimal(4,2)")).collect()]
    assert got == [Decimal("0.13"), Decimal("0.58"), Decimal("0.33"), Decimal("0.67"), Decimal("-0.13")]


def test_trailing_tabs_are_stripped_before_counting_fields(spark):
    msgs = spark.createDataFrame(
        [("1\t2\tt", 1), ("1\t2\t", 2), ("1\t2\tt\t", 3), ("1\t\tt", 4), ("1\t9\tt", 5)], "value string, kafka_offset long")
    msgs = msgs.withColumn("arrival_ts", F.current_timestamp()).withColumn("kafka_partition", F.lit(0))
    got = sorted((r.kafka_offset, r.platform) for r in A.registrations(msgs).collect())
    assert got == [(1, "APP"), (3, "APP"), (4, "Other"), (5, "Other")]


def test_quiz_messages_need_six_fields_and_integer_ids(spark):
    msgs = spark.createDataFrame([("1\t2\t3\t4\t1\tt\t",), ("1\t2\t3\t4\t1",), ("x\t2\t3\t4\t1\tt",),
                                  ("1\t2\t3\t\ttrue\tt",)], "value string")
    msgs = msgs.withColumn("arrival_ts", F.current_timestamp()).withColumn("kafka_partition", F.lit(0)) \
        .withColumn("kafka_offset", F.monotonically_increasing_id())
    got = sorted((r.userid, r.questionid, r.istrue) for r in A.quiz_answers(msgs).collect())
    assert got == [(1, "", "true"), (1, "4", "1")]


def _history_inputs(spark):
    pay = spark.createDataFrame(
        [(1, "10", 1, "20190722", "s"), (1, "5", 1, "20190724", "s"), (2, "x", 1, "20190722", "s"),
         (3, "7", 9, "20190722", "s")],
        "uid long, paymoney string, vip_id long, dt string, dn string")
    vip = spark.createDataFrame([(1, "gold", "s"), (1, "gold", "s")], "vip_id long, vip_level string, dn string")
    return pay, vip


def test_top_scores_dense_rank_keeps_ties(spark):
    cols = [c for c in Q.RANKED_COLUMNS if c != "rk"]
    rows = [(i, 7, "p", "c", "pt", "sc", "co", "m", "sh", "pa", Decimal(s), "20190722", "s")
            for i, s in enumerate(["90", "90", "80", "70", "60"])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c in ('userid', 'paperviewid') else 'decimal(4,1)' if c == 'score' else 'string'}" for c in cols))
    got = sorted((r.rk, float(r.score)) for r in Q.paper_top_scores(df).collect())
    assert got == [(1, 90.0), (1, 90.0), (2, 80.0), (3, 70.0)]
    low = sorted((r.rk, float(r.score)) for r in Q.paper_bottom_scores(df).collect())
    assert low == [(1, 60.0), (2, 70.0), (3, 80.0)]


def test_score_bands_and_pass_rate(spark):
    df = spark.createDataFrame(
        [(1, "p1", Decimal(s), 9, "20190722", "s", i) for i, s in enumerate(["0", "60", "60.1"])]
        + [(2, "p2", Decimal(s), 9, "20190722", "s", 5) for s in ["70", "80"]],
        "paperviewid long, paperviewname string, score decimal(4,1), userid long, dt string, dn string, x long")
    rate = [(r.paperviewid, r.unpasscount, r.passcount, r.rate) for r in Q.paper_pass_rate(df).collect()]
    assert rate == [(1, 2, 1, Decimal("0.33"))]
    bands = spark.createDataFrame([(Decimal(s),) for s in ["0", "20", "20.1", "100", "100.1"]], "score decimal(4,1)")
    assert [r[0] for r in bands.select(Q.score_band()).collect()] == ["0-20", "0-20", "20-40", "80-100", None]


def test_mastery_example(spark):
    answers = spark.createDataFrame([(1, 1, 1, "q1", "1", "t1"), (1, 1, 1, "q1", "0", "t2"), (1, 1, 1, "q2", "1", "t3"),
                                     (1, 1, 1, "q3", "1", "t4")],
                                    "userid long, courseid long, pointid long, questionid string, istrue string, createtime string")
    r = A.mastery_from_state(A.point_state(answers)).first()
    assert (r.qz_sum, r.qz_count, r.qz_istrue, r.correct_rate) == (4, 3, 3, 0.75)
    assert abs(r.mastery_rate - 0.075) < 1e-12 and (r.createtime, r.updatetime) == ("t1", "t4")


def _views(spark, counts):
    rows = [("u", "a", "d", "1.1.1.1", "0", str(p), "0") for p, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in A.PAGE_FIELDS))


def test_funnel_rates(spark):
    got = {r.page_id: r.jump_rate for r in A.page_funnel(A.page_totals(A.page_views_clean(_views(spark, {1: 8, 2: 1, 3: 3})))).collect()}
    assert got == {1: "100%", 2: "12%", 3: "300%"}
    got = {r.page_id: r.jump_rate for r in A.page_funnel(A.page_totals(A.page_views_clean(_views(spark, {1: 8, 3: 3})))).collect()}
    assert got == {1: "100%", 3: "0%"}


def _plays(spark, plays):
    rows = [(1, 1, 1, 0, 0, 0, "app", 1000 * i, 1000 * i + wall * 1000, ps, pe) for i, (ps, pe, wall) in enumerate(plays)]
    return spark.createDataFrame(rows, "uid long, cwareid long, videoid long, chapterid long, edutypeid long, "
                                       "subjectid long, sourceType string, ts long, te long, ps long, pe long")


def test_watch_time_and_intervals(spark):
    p = A.plays(_plays(spark, [(0, 10, 10), (5, 25, 10)]))
    r = A.video_watch_time(p).first()
    assert (r.totaltime, r.effecttime, r.completetime) == (20, 17, 25)
    p = A.plays(_plays(spark, [(0, 10, 1), (10, 20, 1), (21, 30, 1), (40, 40, 7)]))
    assert [tuple(x) for x in A.watched_intervals(p).first().play_interval] == [(0, 20), (21, 30)]
    assert A.video_watch_time(p).first().totaltime == 10


def test_wall_seconds_truncate(spark):
    df = spark.createDataFrame([(0, 1999), (0, -1999)], "ts long, te long")
    assert [r[0] for r in df.select(C.wall_seconds("ts", "te")).collect()] == [1, -1]


def test_state_fold_across_batches():
    import pandas as pd

    def run(batches):
        state, tot, eff, comp = "", 0, 0, 0
        for b in batches:
            df = pd.DataFrame([{"ts": 0, "te": w * 1000, "ps": ps, "pe": pe} for ps, pe, w in b])
            state, t, e, c = video_state.fold(state, df)
            tot, eff, comp = tot + t, eff + e, comp + c
        return tot, eff, comp

    assert run([[(0, 10, 10), (5, 25, 10)]]) == (20, 17, 25)
    assert run([[(5, 25, 10)], [(0, 10, 10)]]) == (20, 15, 25)
    assert run([[(0, 20, 20)], [(5, 10, 5)]]) == (25, 20, 20)
    assert run([[(0, 10, 10)], [(0, 20, 20)]]) == (30, 20, 20)
    assert run([[(10, 20, 10)], [(0, 20, 20)]]) == (30, 20, 20)
    assert run([[(0, 10, 10), (20, 40, 20)]]) == (30, 30, 30)


def test_only_strict_json_objects_are_accepted(spark):
    good = ['{"a":1}', ' {"a":1}\t', '{"a":1}\r', "{}", '{"a":{"b":[1,2]}}']
    bad = ["{'a':1}", '{"a":NaN}', '{"a":1}{"a":2}', '{"a":1},"x":{"a":2}', '{"a":1', "[1]", "null", "", "x", '{"a":1} x', '"a"', "3"]
    lines = spark.createDataFrame([("t.log", "20240310", x) for x in good + bad], "logname string, dt string, line string")
    assert sorted(r.line for r in json_rejects(lines).collect()) == sorted(bad)


def test_half_up_ratio_of_large_groups(spark):
    df = spark.createDataFrame([(20_000_001, 40_000_003), (20_000_002, 40_000_003)], "a long, b long")
    assert [int(r[0]) for r in df.select(C.half_up_ratio("a", "b", 0, "decimal(20,0)")).collect()] == [0, 1]


def test_utc_day_ignores_the_session_zone(spark):
    times = spark.sql("SELECT timestamp'2024-03-01 23:30:00 UTC' AS t UNION ALL SELECT timestamp'1969-12-31 23:59:59 UTC'")
    for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert sorted(r[0] for r in times.select(C.utc_day("t")).collect()) == ["19691231", "20240301"]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
