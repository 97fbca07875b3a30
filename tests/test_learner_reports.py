"""Reports on learners and campaigns, on small rows made up for these tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edulake.jobs import quizzes as JQ
from edulake.jobs.common import Inputs
from edulake.plans import activity as A
from edulake.plans import quizzes as Q

PLAYS = "uid long, cwareid long, videoid long, ts long, te long"


def test_sessions_end_after_more_than_half_an_hour(spark):
    ms = lambda minute: int(minute * 60000)
    plays = [(1, 1, 1, ms(0), ms(50)), (1, 1, 1, ms(0), ms(50)), (1, 1, 2, ms(10), ms(12)), (1, 1, 1, ms(80), None), (1, 1, 1, ms(110) + 1, ms(100)), (2, 1, 1, ms(5), ms(5))]
    answers = [(1, "1970-01-01 00:40:00"), (1, "soon"), (1, None), (3, "1970-01-01 01:00:00"), (3, "1970-01-01 01:00:00")]
    got = A.study_sessions(spark.createDataFrame(plays, PLAYS), spark.createDataFrame(answers, "userid long, lasttime string"))
    rows = sorted((r.uid, r.session_start.timestamp(), r.session_end.timestamp(), r.plays, r.answers, r.videos) for r in got.collect())
    assert rows == [(1, 0, 4800, 3, 1, 2), (1, 6600.001, 6600.001, 1, 0, 1), (2, 300, 300, 1, 0, 1), (3, 3600, 3600, 0, 1, 0)]


def test_sessions_count_equal_rows_once_also_without_a_learner(spark):
    plays = [(None, 1, None, 0, None), (None, 1, None, 0, None), (None, 1, 2, 0, None), (1, 1, 1, None, 5), (1, None, None, 7, 9), (1, None, None, 7, 9)]
    answers = [(None, "1970-01-01 00:30:00", None), (None, "1970-01-01 00:30:00", None), (None, "1970-01-01 00:30:00", "A"), (1, "", "A"), (2, None, None)]
    got = A.study_sessions(spark.createDataFrame(plays, PLAYS), spark.createDataFrame(answers, "userid long, lasttime string, useranswer string"))
    rows = {r.uid: (r.session_start.timestamp(), r.session_end.timestamp(), r.plays, r.answers, r.videos) for r in got.collect()}
    assert rows == {None: (0, 1800, 2, 2, 2), 1: (0.007, 0.009, 1, 0, 1)} and got.count() == 2


def test_sessions_shuffle_each_log_once_and_the_half_hours_once(spark):
    logs = spark.createDataFrame([], PLAYS), spark.createDataFrame([], "userid long, lasttime string")
    plan = A.study_sessions(*[log.union(log) for log in logs])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def answers(spark, *rows):
    df = spark.createDataFrame(rows, "userid long, paperviewid long, questionid long, score string, question_answer long, lasttime string, dn string")
    return df.withColumns({"score": F.col("score").cast("decimal(4,1)"), "spendtime": F.lit(5).cast("long")})


def test_equal_scores_share_a_place(spark):
    rows = [(1, 7, 1, "90", 1, "a", "x"), (1, 7, 1, "90", 1, "a", "x"), (1, 7, 2, "10", 1, "a", "x"), (2, 7, 1, "90", 1, "a", "x"), (3, 7, 1, "60", 1, "a", "x"), (4, 7, 1, "-5", 1, "a", "x"),
            (4, 7, 2, None, 1, "a", "x"), (4, 8, 1, None, 1, "a", "x"), (1, 0, 1, "90", 1, "a", "x"), (1, 7, 1, "20", 1, "a", "y")]
    got = {(r.userid, r.paperviewid, r.dn): (r.answers, r.spendtime, r.passed, r.place, r.learners) for r in Q.learner_report_cards(answers(spark, *rows)).collect()}
    assert got == {(1, 7, "x"): (2, 10, True, 1, 3), (2, 7, "x"): (1, 5, True, 1, 3), (3, 7, "x"): (1, 5, False, 3, 3), (4, 7, "x"): (2, 10, None, None, 3),
                   (4, 8, "x"): (1, 5, None, None, 0), (1, 7, "y"): (1, 5, False, 1, 1)}


def test_report_cards_keep_learners_without_number_or_site(spark):
    rows = [(None, 7, 1, "90", 1, "a", None), (None, 7, 1, "90", 1, "a", None), (None, 7, None, "95", 1, None, None), (2, 7, 1, "20", 1, "a", None), (3, 7, 1, None, 1, "a", ""), (3, None, 1, "9", 1, "a", "")]
    kept = []
    got = Q.learner_report_cards(answers(spark, *rows), keep=lambda table: kept.append(table) or table.localCheckpoint())
    assert {(r.userid, r.paperviewid, r.dn): (r.answers, r.best_score, r.passed, r.place, r.learners) for r in got.collect()} == {
        (None, 7, None): (2, Decimal("95.0"), True, 1, 2), (2, 7, None): (1, Decimal("20.0"), False, 2, 2), (3, 7, ""): (1, None, None, None, 0)}
    assert len(kept) == 2 and got.count() == 3


def test_report_cards_pass_over_the_answers_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = answers(spark, (1, 7, 1, "90", 1, "a", "x"), (2, 7, 1, "80", 1, "a", "x"), (2, 7, 1, "80", 1, "a", "x"))
    monkeypatch.setattr(Inputs, "answers", rows.mapInArrow(count, rows.schema))
    assert sorted((r.userid, r.place) for r in JQ.learner_report_cards(spark, "made-up").collect()) == [(1, 1), (2, 2)]
    assert read.value == 3


def test_a_later_right_answer_closes_a_mistake(spark):
    rows = [(1, 1, 1, None, 0, "t1", "x"), (1, 1, 1, None, 1, "t2", "x"), (1, 1, 2, None, 1, "t1", "x"), (1, 1, 2, None, 0, "t1", "x"), (1, 1, 3, None, 0, None, "x"), (1, 1, 3, None, 0, None, "x"),
            (2, 1, 3, None, 0, None, "x"), (2, 1, 3, None, 1, "", "x"), (1, 1, 0, None, 0, "t1", "x")]
    links = spark.createDataFrame([(9, 2, "x"), (3, 2, "x"), (3, 2, "x"), (None, 2, "x"), (1, 2, "y")], "pointid long, questionid long, dn string")
    got = sorted(tuple(r) for r in Q.wrong_question_book(answers(spark, *rows), links).collect())
    assert got == [(1, 2, "t1", 2, 1, [3, 9], "x"), (1, 3, None, 1, 1, [], "x")]


def test_accounts_are_shared_while_two_devices_run(spark):
    plays = [(1, "PC", 0, 10), (1, "app ", 5, 20), (1, "APP", 6, 9), (1, "H5", 18, 30), (1, "H5", 18, 30), (2, "PC", 0, 5), (2, "APP", 5, 9), (2, "PC", 3, 5), (3, "PC", 0, 9), (3, " ", 0, 9),
             (3, None, 0, 9), (3, "APP", 4, 4), (3, "APP", 5, None), (4, "A", 0, 30), (4, "B", 0, 10), (4, "C", 10, 20), (4, "D", 40, 50), (4, "A", 30, 35)]
    got = {r.uid: tuple(r)[1:] for r in A.shared_accounts(spark.createDataFrame(plays, "uid long, sourceType string, ts long, te long")).collect()}
    assert got == {1: (7, 2, 5, 20, ["APP", "H5", "PC"]), 4: (20, 1, 0, 20, ["A", "B", "C"])}
