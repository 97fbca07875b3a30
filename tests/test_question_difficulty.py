"""Fitted difficulties against a dense solver, on small made-up answers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from edulake.jobs import quizzes
from edulake.jobs.common import context
from edulake.plans import difficulty as D
from tests.conftest import data_root


def dense_solution(rows):
    """Newton's method on all abilities and difficulties at once."""
    learners = {k: i for i, k in enumerate(sorted({(u, dn) for u, _, dn, _, _ in rows}))}
    questions = {k: i + len(learners) for i, k in enumerate(sorted({(q, dn) for _, q, dn, _, _ in rows}))}
    u = np.array([learners[r[0], r[2]] for r in rows])
    q = np.array([questions[r[1], r[2]] for r in rows])
    n, right = np.array([r[3] for r in rows], float), np.array([r[4] for r in rows], float)
    x = np.zeros(len(learners) + len(questions))
    for _ in range(60):
        p = 1 / (1 + np.exp(x[q] - x[u]))
        gradient, hessian = -x, np.eye(len(x))
        for index, part in ((u, right - n * p), (q, n * p - right)):
            np.add.at(gradient, index, part)
            np.add.at(hessian, (index, index), n * p * (1 - p))
        np.add.at(hessian, (u, q), -n * p * (1 - p))
        np.add.at(hessian, (q, u), -n * p * (1 - p))
        step = np.linalg.solve(hessian, gradient)
        x += np.clip(step, -2, 2)
    assert np.abs(step).max() < 1e-9
    return {k: x[i] for k, i in learners.items()}, {k: x[i] for k, i in questions.items()}


def answers(spark):
    rng = np.random.default_rng(6)
    rows = []
    for _ in range(3000):
        user, question, site = int(rng.exponential(12)), int(rng.integers(0, 25)), "ab"[int(rng.random() < 0.2)]
        rows.append((user, question, int(rng.random() < 1 / (1 + np.exp((question - 12) / 5 - (user - 10) / 8))), site))
    rows += [(1, 90, 1, "a")] * 40 + [(2, 91, 0, "a")] + [(3, 92, 0, "c"), (4, 93, 5, "a"), (5, 0, 1, "a")] + [(60, q, 1, "b") for q in range(1, 25)] * 4
    return spark.createDataFrame(rows, "userid long, questionid long, question_answer long, dn string")


def assert_close(fitted, exact):
    chance = lambda d: 1 / (1 + np.exp(-d))
    assert fitted.keys() == exact.keys()
    assert max(abs(chance(fitted[k]) / chance(exact[k]) - 1) for k in exact) < 1e-3


def test_difficulties_equal_those_of_a_dense_solver(spark):
    pairs = D.counted_answers(answers(spark))
    rows = [(r.userid, r.questionid, r.dn, r.n, r.r) for r in pairs.collect()]
    assert not {(93, "a"), (0, "a")} & {(r[1], r[2]) for r in rows}
    exact_abilities, exact = dense_solution(rows)
    learners, questions = D.fit(pairs, context(spark, "made-up")[1].scratch())
    assert_close({(r.questionid, r.dn): r.difficulty for r in questions.collect()}, exact)
    assert_close({(r.userid, r.dn): r.ability for r in learners.collect()}, exact_abilities)


@pytest.mark.parametrize("folder", ["odd"])
def test_job_reports_every_question_and_writes_abilities(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    inputs, wh = context(spark, data_dir)
    got = {(r.questionid, r.dn): r for r in quizzes.question_difficulty_model(spark, data_dir).collect()}
    rows = [(r.userid, r.questionid, r.dn, r.n, r.r) for r in D.counted_answers(inputs.answers).collect()]
    exact = dense_solution(rows)
    assert_close({k: -np.log(1 / r.error_chance - 1) for k, r in got.items()}, exact[1])
    assert all(r.answers == sum(x[3] for x in rows if (x[1], x[2]) == k) for k, r in got.items())
    assert_close({(r.userid, r.dn): r.ability for r in wh.read(quizzes.ABILITIES).collect()}, exact[0])


def test_no_answers_have_no_difficulties(spark):
    pairs = D.counted_answers(answers(spark).limit(0))
    learners, questions = D.fit(pairs, context(spark, "made-up")[1].scratch())
    assert D.question_report(pairs, questions).count() == learners.count() == 0
