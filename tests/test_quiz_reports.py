"""Reports from counted matches equal those from the repeated answers themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from edulake.jobs import quizzes as JQ
from edulake.jobs.common import Inputs
from edulake.plans import quizzes as Q
from tests.compare import diff, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("match_question", [False, True])
def test_counted_matches_equal_repeated_answers(spark, match_question):
    inputs = Inputs(spark, os.path.join(data_root(), "odd"))
    day = inputs.quiz_day
    detail = Q.answer_detail(inputs.answers, Q.Dimensions.build(JQ._snapshots(inputs, day)), day, match_question).cache()
    matched = JQ._matched(inputs, day, match_question).cache()
    assert 0 < matched.count() < detail.count() or match_question
    for report in (Q.paper_averages, Q.paper_score_range, Q.paper_score_segments, Q.paper_pass_rate, Q.question_error_rate):
        (_, got), (_, want) = spark_rows(report(matched)), spark_rows(report(detail))
        assert got == want, diff(got, want)


def test_one_sided_papers_and_questions_can_be_kept(spark):
    rows = [(1, "a", 10, 90.0, 1, 3), (2, "b", 11, 30.0, 0, 2), (3, "c", 12, 90.0, 1, 1), (3, "c", 12, 10.0, 0, 4), (4, "d", 13, None, 7, 1)]
    matched = spark.createDataFrame([(*r, "d", "s") for r in rows], "paperviewid long, paperviewname string, questionid long, score double, user_question_answer long, times long, dt string, dn string")
    papers = lambda **o: {r.paperviewid: (r.unpasscount, r.passcount, float(r.rate)) for r in Q.paper_pass_rate(matched, **o).collect()}
    questions = lambda **o: {r.questionid: (r.errcount, r.rightcount, float(r.rate)) for r in Q.question_error_rate(matched, **o).collect()}
    assert papers() == {3: (4, 1, 0.2)}
    assert papers(keep_one_sided=True) == {1: (0, 3, 1.0), 2: (2, 0, 0.0), 3: (4, 1, 0.2)}
    assert questions() == {12: (4, 1, 0.8)}
    assert questions(keep_one_sided=True) == {10: (0, 3, 0.0), 11: (2, 0, 1.0), 12: (4, 1, 0.8)}


def test_dropped_answers_lack_a_dimension_of_their_day(spark):
    inputs = Inputs(spark, os.path.join(data_root(), "odd"))
    catalog = {}
    for day in [r.dt for r in inputs.answers.select("dt").distinct().collect()]:
        dims = Q.Dimensions.build(JQ._snapshots(inputs, day))
        for name, key in Q.DIMENSION_KEYS.items():
            catalog[day, name] = {tuple(r) for r in getattr(dims, name).select(key, "dn").collect()}
    want = []
    for r in inputs.answers.collect():
        missing = [name for name, key in Q.DIMENSION_KEYS.items() if (r[key], r.dn) not in catalog[r.dt, name]]
        want += [(r.userid, r.questionid, r.lasttime, r.score, missing, r.dt, r.dn)] * bool(missing)
    assert 0 < len(want) < inputs.answers.count()
    for _ in range(2):  # a rerun doubles nothing
        rows = JQ.dropped_answers(spark, inputs.data_dir).select("userid", "questionid", "lasttime", "score", "missing", "dt", "dn").collect()
        assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))


def test_answers_without_keys_are_dropped_as_often_as_they_come(spark):
    keys = [(name, i, "d", "x") for name in Q.DIMENSION_KEYS for i in (1, None)] + [("major", 2, "d", "x"), ("major", 1, None, "x")]
    answers = [(1, 1, 1, 1, 1, "d", "x"), (1, 2, 1, 1, 1, "d", "x"), (1, 1, None, 1, 2, "d", "x"), (1, 1, None, 1, 2, "d", "x"), (1, 1, 1, 1, 1, None, "x"), (1, 1, 1, 1, 1, "d", "")]
    columns = ", ".join(f"{key} long" for key in ("chapterid", "majorid", "paperviewid", "questionid", "sitecourseid"))
    got = Q.dropped_answers(spark.createDataFrame(answers, f"{columns}, dt string, dn string"), spark.createDataFrame(keys, "dimension string, id long, dt string, dn string"))
    every = list(Q.DIMENSION_KEYS)
    assert sorted((r.missing, r.dt or "", r.dn) for r in got.collect()) == sorted([(["course", "paper"], "d", "x")] * 2 + [(every, "", "x"), (every, "d", "")])


def test_dropped_answers_pass_over_answers_and_catalog_once(spark, monkeypatch):
    passed = {name: spark.sparkContext.accumulator(0) for name in ("answers", "majors")}

    def counted(df, name):
        def count(batches):
            for batch in batches:
                passed[name].add(batch.num_rows)
                yield batch
        return df.mapInArrow(count, df.schema)

    inputs = Inputs(spark, os.path.join(data_root(), "odd"))
    want = {"answers": inputs.answers.count(), "majors": JQ._dimensions_of_all_days(inputs).major.count()}
    answers, majors = Inputs.answers.fget, Q.dim_major
    monkeypatch.setattr(Inputs, "answers", property(lambda self: counted(answers(self), "answers")))
    monkeypatch.setattr(Q, "dim_major", lambda snap: counted(majors(snap), "majors"))
    JQ.dropped_answers(spark, inputs.data_dir)
    assert {name: n.value for name, n in passed.items()} == want


def test_large_dimensions_meet_the_answers_before_chapters_repeat_them(spark, monkeypatch):
    monkeypatch.setattr(Q, "checked_broadcast_many", lambda sides: [(side, False) for side in sides])
    side = lambda columns, n=1: spark.range(n).select(*[F.lit("1").alias(c) for c in columns])
    dims = Q.Dimensions(side(Q.CHAPTER_COLUMNS, 3), *map(side, (Q.COURSE_COLUMNS, Q.MAJOR_COLUMNS, Q.PAPER_COLUMNS, Q.QUESTION_COLUMNS)))
    answers = side(["userid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "spendtime", "chapterid", "sitecourseid", "majorid",
                    "paperviewid", "score", "question_answer", "dt", "dn"], 2)
    detail = Q.answer_detail(answers, dims, "1")
    assert detail.count() == 6 and detail.columns == Q.DETAIL_COLUMNS
    last = next(line for line in detail._jdf.queryExecution().analyzed().toString().splitlines() if "Join Inner" in line)
    assert "chapterid" in last
