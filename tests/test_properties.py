"""Watch time against a brute-force model, and approximate aggregates against
exact ones."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from edulake.jobs.common import Inputs
from edulake.plans import activity as A
from edulake.plans import quizzes as Q
from edulake.streaming import video_state


def brute(plays):
    """Sequential model: plays in (ps, pe, ts, te) order, seconds as a set."""
    seen, total, effect = set(), 0, 0
    for ps, pe, ts, te in sorted(plays):
        wall = int((te - ts) / 1000)
        total += wall
        if pe <= ps:
            continue
        new = {s for s in range(ps, pe) if s not in seen}
        run_max = max([p for p in seen] + [ps - 1]) + 1 if seen else ps
        credited = max(0, pe - max(ps, run_max))
        seen |= set(range(ps, pe))
        effect += int(wall * credited / (pe - ps))
        assert credited == len(new)
    return total, effect, len(seen)


def test_watch_time_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for key in range(60):
        plays = []
        for _ in range(rng.randint(1, 12)):
            ps = rng.randint(0, 60)
            pe = ps + rng.randint(-5, 30)
            ts = rng.randint(0, 10**6)
            te = ts + rng.randint(0, 40000)
            plays.append((ps, pe, ts, te))
            rows.append((key, 1, 1, 0, 0, 0, "app", ts, te, ps, pe))
        expected[key] = brute(plays)
        df = pd.DataFrame([{"ps": p[0], "pe": p[1], "ts": p[2], "te": p[3]} for p in plays])
        _, t, e, c = video_state.fold("", df)
        assert (t, e, c) == expected[key]
    log = spark.createDataFrame(rows, "uid long, cwareid long, videoid long, chapterid long, edutypeid long, "
                                      "subjectid long, sourceType string, ts long, te long, ps long, pe long")
    got = {r.userid: (r.totaltime, r.effecttime, r.completetime) for r in A.video_watch_time(A.plays(log)).collect()}
    assert got == expected


def test_distinct_learners_within_five_percent(spark, sf001):
    answers = Inputs(spark, sf001).answers
    est = {(r.paperviewid, r.dn): (r.learners_est, r.answers) for r in Q.paper_distinct_learners_approx(answers).collect()}
    exact = {(r.paperviewid, r.dn): (r.n, r.c) for r in answers.groupBy("paperviewid", "dn").agg(
        F.countDistinct("userid").alias("n"), F.count(F.lit(1)).alias("c")).collect()}
    assert est.keys() == exact.keys()
    for k, (e, c) in est.items():
        assert abs(e - exact[k][0]) <= 0.05 * exact[k][0] and c == exact[k][1]


def test_score_quantiles_within_one_percent_of_rank(spark, sf001):
    answers = Inputs(spark, sf001).answers
    got = {(r.paperviewid, r.dn): r for r in Q.paper_score_quantiles_approx(answers).collect()}
    scores = answers.where(F.col("score").isNotNull()).select("paperviewid", "dn", "score").toPandas()
    for (pv, dn), grp in scores.groupby(["paperviewid", "dn"]):
        values = sorted(grp["score"])
        n = len(values)
        r = got[(pv, dn)]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack
