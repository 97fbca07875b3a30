"""Question difficulty, with the ability of the learners who answered taken out.

A learner of ability a answers a question of difficulty d right with probability
1 / (1 + exp(d - a)). The abilities and difficulties that make the answers most
likely are fitted together; half the sum of their squares is held against them,
which keeps a learner or question with one-sided answers finite and makes the
solution unique.

`fit` takes turns: one Newton step for all abilities, then one for all
difficulties. Within a turn the learners (or questions) do not depend on each
other, so each turn is one join and one aggregate. What turns would be slow to
find is a shift of both sides by the same amount, which no answer contradicts;
the best shift has a closed form and is applied after every round. Rounds then
shrink the error about fourfold each, whatever the number of answers.

Answers are first counted per learner and question. The counts stay partitioned
by learner, so a round shuffles only sums. Both sides are written every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.sinks.warehouse import Scratch

LEARNER, QUESTION = ["userid", "dn"], ["questionid", "dn"]
#: No value moves further in one step, so that one-sided answers cannot overshoot.
LONGEST_STEP = 2.0


def counted_answers(answers: DataFrame) -> DataFrame:
    """Answers `n` and right answers `r` per learner and question.

    Question 0 stands for a missing id and is left out, as are answers that are
    neither right (1) nor wrong (0). Repeated answers count.
    """
    known = answers.where((F.col("questionid") != 0) & F.col("question_answer").isin(0, 1))
    return known.groupBy("userid", "questionid", "dn").agg(F.count("*").alias("n"), F.sum("question_answer").alias("r"))


def _stepped(pairs: DataFrame, learners: DataFrame, questions: DataFrame, key: list[str], value: str) -> DataFrame:
    """One Newton step for one side, the other held fixed."""
    sign = 1 if value == "ability" else -1
    rows = pairs.join(questions, QUESTION).join(learners, LEARNER)
    chance = 1 / (1 + F.exp(F.col("difficulty") - F.col("ability")))
    sums = rows.select(*key, value, "n", "r", chance.alias("p")).groupBy(*key, value).agg(
        F.sum(F.col("r") - F.col("n") * F.col("p")).alias("surplus"), F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("curvature"))
    step = (sign * F.col("surplus") - F.col(value)) / (F.col("curvature") + 1)
    bounded = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), step))
    return sums.select(*key, (F.col(value) + bounded).alias(value))


def fit(pairs: DataFrame, scratch: Scratch, tolerance: float = 1e-4, most_rounds: int = 500) -> tuple[DataFrame, DataFrame]:
    """`ability` per learner and `difficulty` per question, from `counted_answers`.

    Ends when a round moves no difficulty by more than `tolerance`, and fails if
    that takes more than `most_rounds`.
    """
    pairs = pairs.repartition(*LEARNER).persist()
    try:
        learners = scratch.write(pairs.select(*LEARNER).distinct().withColumn("ability", F.lit(0.0)))
        questions = scratch.write(pairs.select(*QUESTION).distinct().withColumn("difficulty", F.lit(0.0)))
        for _ in range(most_rounds):
            able = scratch.write(_stepped(pairs, learners, questions, LEARNER, "ability"))
            hard = scratch.write(_stepped(pairs, able, questions, QUESTION, "difficulty"))
            every = able.select("dn", F.col("ability").alias("value")).unionAll(hard.select("dn", "difficulty"))
            shift = F.broadcast(every.groupBy("dn").agg(F.avg("value").alias("shift")))  # a row per site
            moved = questions.withColumnRenamed("difficulty", "before").join(hard, QUESTION).join(shift, "dn")
            largest = moved.agg(F.max(F.abs(F.col("difficulty") - F.col("shift") - F.col("before")))).first()[0] or 0.0
            learners = scratch.write(able.join(shift, "dn").select(*LEARNER, (F.col("ability") - F.col("shift")).alias("ability")))
            questions = scratch.write(hard.join(shift, "dn").select(*QUESTION, (F.col("difficulty") - F.col("shift")).alias("difficulty")))
            scratch.keep_last(2)
            if largest <= tolerance:
                return learners, questions
        raise RuntimeError(f"difficulties still move by {largest:.2g} after {most_rounds} rounds")
    finally:
        pairs.unpersist()


def question_report(pairs: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers, share of right ones, and the chance that a learner of ability 0 answers wrong."""
    totals = pairs.groupBy(*QUESTION).agg(F.sum("n").alias("answers"), F.sum("r").alias("r"))
    return totals.join(questions, QUESTION).select(
        "questionid", "answers", (F.col("r") / F.col("answers")).alias("right_share"),
        (1 / (1 + F.exp(-F.col("difficulty")))).alias("error_chance"), "dn")
