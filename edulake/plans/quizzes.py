"""Quiz subject: day dimensions, the answer detail table and paper reports.

The five dimensions are joins of one day's catalog snapshots, which are small
and do not grow with the answers; Spark's size statistics turn their joins
with the answer fact into broadcast hash joins, so the fact (and its hot paper
view) is never shuffled for them. Answers join chapters on chapterid alone, so
each answer repeats once per (point, question) pair of its chapter: that is the
grain of the detail table, and the reports count detail rows, by the number of matches
of each answer instead of by repeating it (`matched_answers`).

Reports shuffle only aggregates: every report is a partial + final aggregate,
and the top/bottom-score reports rank distinct scores rather than rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.operators.joins import checked_broadcast, checked_broadcast_many
from edulake.operators.ranking import rows_with_top_values, top_values
from edulake.sources import specs


def _pick(df: DataFrame, cols: list[str | tuple[str, str]]) -> DataFrame:
    """Select columns, renaming (source, alias) pairs (one planner call)."""
    return df.selectExpr(*[f"`{c[0]}` AS `{c[1]}`" if isinstance(c, tuple) else f"`{c}`" for c in cols])


class Snapshots:
    """The day's parsed catalog snapshots, by log spec."""

    def __init__(self, parse, day: str):
        self._parse = parse
        self.day = day

    def __getitem__(self, spec: specs.LogSpec) -> DataFrame:
        return self._parse(spec, self.day)

    @property
    def extra(self) -> list[str]:
        """Without a day, snapshots of all days are joined day by day on `dt`."""
        return ["dt"] if self.day is None else []

    def keys(self, *ids: str) -> list[str]:
        return [*ids, "dn", *self.extra]

    def dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("dt", F.lit(self.day)) if self.day is not None else df


CHAPTER_COLUMNS = [
    "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status", "chapter_creator",
    "chapter_createtime", "chapter_courseid", "chapternum", "chapterallnum", "outchapterid",
    "chapterlistname", "pointid", "questionid", "questype", "pointname", "pointyear", "chapter",
    "excisenum", "pointlistid", "pointdescribe", "pointlevel", "typelist", "point_score", "thought",
    "remid", "pointnamelist", "typelistids", "pointlist", "dt", "dn",
]


def dim_chapter(snap: Snapshots) -> DataFrame:
    """Chapter x chapter list x point x point-question, all required."""
    chapter = _pick(snap[specs.QZ_CHAPTER], [
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status",
        ("creator", "chapter_creator"), ("createtime", "chapter_createtime"), ("courseid", "chapter_courseid"),
        "chapternum", "outchapterid", "dn"] + snap.extra)
    chapter_list = _pick(snap[specs.QZ_CHAPTER_LIST], ["chapterlistid", "chapterlistname", "chapterallnum", "dn"] + snap.extra)
    point = _pick(snap[specs.QZ_POINT], [
        "pointid", "pointname", "pointyear", "chapter", "excisenum", "pointlistid", "pointdescribe",
        "pointlevel", "typelist", ("score", "point_score"), "thought", "remid", "pointnamelist",
        "typelistids", "pointlist", "chapterid", "dn"] + snap.extra)
    link = _pick(snap[specs.QZ_POINT_QUESTION], ["pointid", "questionid", "questype", "dn"] + snap.extra)
    out = snap.dated(chapter.join(chapter_list, snap.keys("chapterlistid"))
           .join(point, snap.keys("chapterid"))
           .join(link, snap.keys("pointid"))
           )
    return out.select(*CHAPTER_COLUMNS)


COURSE_COLUMNS = [
    "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
    "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid",
    "showstatus", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "courseeduid",
    "edusubjectid", "dt", "dn",
]


def dim_course(snap: Snapshots) -> DataFrame:
    """Site course x course x course-subject link, all required."""
    site_course = _pick(snap[specs.QZ_SITE_COURSE], [
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        ("creator", "sitecourse_creator"), ("createtime", "sitecourse_createtime"), "helppaperstatus",
        "servertype", "boardid", "showstatus", "dn"] + snap.extra)
    course = _pick(snap[specs.QZ_COURSE], ["courseid", "majorid", "coursename", "isadvc", "chapterlistid",
                                           "pointlistid", "dn"] + snap.extra)
    link = _pick(snap[specs.QZ_COURSE_EDUSUBJECT], ["courseid", "courseeduid", "edusubjectid", "dn"] + snap.extra)
    out = snap.dated(site_course.join(course, snap.keys("courseid")).join(link, snap.keys("courseid"))
           )
    return out.select(*COURSE_COLUMNS)


MAJOR_COLUMNS = [
    "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence", "major_creator",
    "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
    "multicastgateway", "multicastport", "dt", "dn",
]


def dim_major(snap: Snapshots) -> DataFrame:
    """Major x quiz website x business line, all required."""
    major = _pick(snap[specs.QZ_MAJOR], [
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence",
        ("creator", "major_creator"), ("createtime", "major_createtime"), "dn"] + snap.extra)
    website = _pick(snap[specs.QZ_WEBSITE], ["siteid", "sitename", "domain", "multicastserver", "templateserver",
                                             "multicastgateway", "multicastport", "dn"] + snap.extra)
    business = _pick(snap[specs.QZ_BUSINESS], ["businessid", "businessname", "dn"] + snap.extra)
    out = snap.dated(major.join(website, snap.keys("siteid")).join(business, snap.keys("businessid"))
           )
    return out.select(*MAJOR_COLUMNS)


PAPER_COLUMNS = [
    "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
    "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
    "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description",
    "paperuse", "paperdifficult", "testreport", "paperuseshow", "centerid", "sequence", "centername",
    "centeryear", "centertype", "provideuser", "centerviewtype", "stage", "papercatid", "courseid",
    "paperyear", "suitnum", "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn",
]


def dim_paper(snap: Snapshots) -> DataFrame:
    """Paper view, its center when it has one, and its paper (required)."""
    view = _pick(snap[specs.QZ_PAPER_VIEW], [
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        ("creator", "paper_view_creator"), ("createtime", "paper_view_createtime"), "paperviewcatid",
        "modifystatus", "description", "paperuse", "paperdifficult", "testreport", "paperuseshow", "dn"] + snap.extra)
    link = _pick(snap[specs.QZ_CENTER_PAPER], ["paperviewid", "centerid", "sequence", "dn"] + snap.extra)
    center = _pick(snap[specs.QZ_CENTER], ["centerid", "centername", "centeryear", "centertype", "provideuser",
                                           "centerviewtype", "stage", "dn"] + snap.extra)
    paper = _pick(snap[specs.QZ_PAPER], ["paperid", "papercatid", "courseid", "paperyear", "suitnum", "papername",
                                         "totalscore", "chapterid", "chapterlistid", "dn"] + snap.extra)
    out = snap.dated(view.join(link, snap.keys("paperviewid"), "left")
           .join(center, snap.keys("centerid"), "left")
           .join(paper, snap.keys("paperid"))
           )
    return out.select(*PAPER_COLUMNS)


QUESTION_COLUMNS = [
    "questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "analysis", "limitminute",
    "score", "splitscore", "status", "optnum", "lecture", "creator", "createtime", "modifystatus",
    "attanswer", "questag", "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr", "viewtypename",
    "papertypename", "remark", "splitscoretype", "description", "dt", "dn",
]


def dim_question(snap: Snapshots) -> DataFrame:
    """Question x question type (required), with the type's description."""
    question = snap[specs.QZ_QUESTION] if snap.day is None else snap[specs.QZ_QUESTION].drop("dt")
    qtype = _pick(snap[specs.QZ_QUESTION_TYPE], ["questypeid", "viewtypename", "papertypename", "remark",
                                                 "splitscoretype", "description", "dn"] + snap.extra)
    out = snap.dated(question.join(qtype, snap.keys("questypeid")))
    return out.select(*QUESTION_COLUMNS)


DETAIL_COLUMNS = [
    "userid", "courseid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "paperid",
    "spendtime", "chapterid", "chaptername", "chapternum", "chapterallnum", "outchapterid",
    "chapterlistname", "pointid", "questype", "pointyear", "chapter", "pointname", "excisenum",
    "pointdescribe", "pointlevel", "typelist", "point_score", "thought", "remid", "pointnamelist",
    "typelistids", "pointlist", "sitecourseid", "siteid", "sitecoursename", "coursechapter",
    "course_sequence", "course_status", "course_creator", "course_createtime", "servertype",
    "helppaperstatus", "boardid", "showstatus", "majorid", "coursename", "isadvc", "chapterlistid",
    "pointlistid", "courseeduid", "edusubjectid", "businessid", "majorname", "shortname",
    "major_status", "major_sequence", "major_creator", "major_createtime", "businessname", "sitename",
    "domain", "multicastserver", "templateserver", "multicastgateway", "multicastport", "paperviewid",
    "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest", "contesttime",
    "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "paper_status",
    "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description",
    "paperuse", "testreport", "centerid", "paper_sequence", "centername", "centeryear", "centertype",
    "provideuser", "centerviewtype", "paper_stage", "papercatid", "paperyear", "suitnum", "papername",
    "totalscore", "question_parentid", "questypeid", "quesviewtype", "question_content",
    "question_answer", "question_analysis", "question_limitminute", "score", "splitscore", "lecture",
    "question_creator", "question_createtime", "question_modifystatus", "question_attanswer",
    "question_questag", "question_vanalysisaddr", "question_difficulty", "quesskill", "vdeoaddr",
    "question_description", "question_splitscoretype", "user_question_answer", "dt", "dn",
]


class Dimensions:
    """The five dimensions of one day, built once and shared by the detail join.

    Each is joined to the answers by broadcast after a row-count check, so the
    answer fact is read once and never shuffled for them.
    """

    def __init__(self, chapter: DataFrame, course: DataFrame, major: DataFrame, paper: DataFrame,
                 question: DataFrame):
        self.chapter, self.course, self.major, self.paper, self.question = chapter, course, major, paper, question

    @classmethod
    def build(cls, snap: Snapshots) -> "Dimensions":
        return cls(dim_chapter(snap), dim_course(snap), dim_major(snap), dim_paper(snap), dim_question(snap))


def answer_detail(answers: DataFrame, dims: Dimensions, day: str | None, match_question: bool = False) -> DataFrame:
    """Each answer of the day times every match in the five dimensions (119 columns).

    With `match_question`, only the points that the question belongs to match,
    instead of all points of the answer's chapter.

    `score` and `spendtime` are the answer's, `paperid` the paper's; the answer's
    `question_answer` becomes `user_question_answer`. With `day` None, every
    day's answers meet the dimensions of their own day (joins also on `dt`).
    """
    snap = Snapshots(None, day)
    rows = answers if day is None else answers.where(F.col("dt") == day)
    a = rows.select(
        "userid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "spendtime", "chapterid",
        "sitecourseid", "majorid", "paperviewid", "score",
        F.col("question_answer").alias("user_question_answer"), "dn", *snap.extra,
    )
    chapter = _pick(dims.chapter, [
        "chapterid", "chaptername", "chapternum", "chapterallnum", "outchapterid", "chapterlistname",
        "pointid", "questype", "pointyear", "chapter", "pointname", "excisenum", "pointdescribe",
        "pointlevel", "typelist", "point_score", "thought", "remid", "pointnamelist", "typelistids",
        "pointlist", "dn"] + ["questionid"] * match_question + snap.extra)
    course = _pick(dims.course, [
        "sitecourseid", "courseid", "siteid", "sitecoursename", "coursechapter", ("sequence", "course_sequence"),
        ("status", "course_status"), ("sitecourse_creator", "course_creator"),
        ("sitecourse_createtime", "course_createtime"), "servertype", "helppaperstatus", "boardid",
        "showstatus", ("majorid", "course_majorid"), "coursename", "isadvc", "chapterlistid", "pointlistid",
        "courseeduid", "edusubjectid", "dn"] + snap.extra).drop("course_majorid")
    major = _pick(dims.major, [
        "majorid", "businessid", "majorname", "shortname", ("status", "major_status"),
        ("sequence", "major_sequence"), "major_creator", "major_createtime", "businessname", "sitename",
        "domain", "multicastserver", "templateserver", "multicastgateway", "multicastport", "dn"] + snap.extra)
    paper = _pick(dims.paper, [
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid",
        ("status", "paper_status"), "paper_view_creator", "paper_view_createtime", "paperviewcatid",
        "modifystatus", "description", "paperuse", "testreport", "centerid", ("sequence", "paper_sequence"),
        "centername", "centeryear", "centertype", "provideuser", "centerviewtype", ("stage", "paper_stage"),
        "papercatid", "paperyear", "suitnum", "papername", "totalscore", "dn"] + snap.extra)
    question = _pick(dims.question, [
        "questionid", ("parentid", "question_parentid"), "questypeid", "quesviewtype",
        ("content", "question_content"), ("answer", "question_answer"), ("analysis", "question_analysis"),
        ("limitminute", "question_limitminute"), "splitscore", "lecture", ("creator", "question_creator"),
        ("createtime", "question_createtime"), ("modifystatus", "question_modifystatus"),
        ("attanswer", "question_attanswer"), ("questag", "question_questag"),
        ("vanalysisaddr", "question_vanalysisaddr"), ("difficulty", "question_difficulty"), "quesskill",
        "vdeoaddr", ("description", "question_description"), ("splitscoretype", "question_splitscoretype"),
        "dn"] + snap.extra)
    sides = [(question, ["questionid"]), (paper, ["paperviewid"]), (course, ["sitecourseid"]), (major, ["majorid"]),
             (chapter, ["chapterid", *["questionid"] * match_question])]
    checked = checked_broadcast_many([side for side, _ in sides])
    # sides too large to broadcast come first, the chapters last of them: no shuffle then carries repeated answers
    joins = sorted(zip(checked, sides, strict=True), key=lambda x: x[0][1])
    for (side, _), (_, keys) in joins:
        a = a.join(side, snap.keys(*keys))
    out = snap.dated(a)
    return out.select(*DETAIL_COLUMNS)


def matched_answers(answers: DataFrame, dims: Dimensions, day: str | None, match_question: bool = False) -> DataFrame:
    """The day's answers with the number of rows, `times`, each has in the detail table.

    Every dimension is first reduced to its keys and how often each occurs, so no
    join repeats an answer: `times` is the product of these numbers. Only a paper
    view with several names gives a row per name.
    """
    snap = Snapshots(None, day)
    keys = {"chapter": ["chapterid", *["questionid"] * match_question], "course": ["sitecourseid"], "major": ["majorid"],
            "paper": ["paperviewid", "paperviewname"], "question": ["questionid"]}
    counts = [getattr(dims, name).groupBy(*snap.keys(*k)).agg(F.count("*").alias(f"n_{name}")) for name, k in keys.items()]
    rows = answers if day is None else answers.where(F.col("dt") == day)
    rows = rows.select("userid", "paperviewid", "questionid", "chapterid", "sitecourseid", "majorid", "score", "spendtime",
                       F.col("question_answer").alias("user_question_answer"), "dn", *snap.extra)
    for (side, _), k in zip(checked_broadcast_many(counts), keys.values(), strict=True):
        rows = rows.join(side, snap.keys(*[c for c in k if c != "paperviewname"]))
    times = F.expr(" * ".join(f"n_{name}" for name in keys))
    return snap.dated(rows).select("userid", "paperviewid", "paperviewname", "questionid", "score", "spendtime", "user_question_answer", times.alias("times"), "dt", "dn")


def answers_with_extreme_scores(answers: DataFrame, matched: DataFrame, k: int, descending: bool) -> DataFrame:
    """The answers that hold one of the k highest (or lowest) distinct scores of their paper view.

    `matched` are the answers that count. Only these few need to be joined with
    the dimensions to report them.
    """
    best, _ = checked_broadcast(top_values(matched, ["paperviewid"], "score", k, descending).toDF("view", "value", "rk"))
    return answers.join(best, (F.col("paperviewid") == F.col("view")) & F.col("score").eqNullSafe(F.col("value")), "left_semi")


# -- reports --------------------------------------------------------------------------
#
# Reports take the detail table or `matched_answers`, whose rows count `times`.


def _times(rows: DataFrame):
    return F.col("times") if "times" in rows.columns else F.lit(1)


PAPER_KEYS = ["paperviewid", "paperviewname", "dn"]


def paper_averages(detail: DataFrame, day_col: str = "dt") -> DataFrame:
    """Mean score (non-NULL scores) and mean time per paper view, half-up to 0.1.

    Means come from exact integer sums, so no intermediate rounding can tip a
    half. Keys include `day_col`, so one call covers any number of days.
    """
    keys, times = ["paperviewid", "paperviewname", day_col, "dn"], _times(detail)
    agg = detail.groupBy(*keys).agg(
        F.sum((F.col("score") * 10).cast("bigint") * times).alias("s10"),
        F.sum(F.when(F.col("score").isNotNull(), times)).alias("n_score"),
        F.sum(F.col("spendtime") * times).alias("spend"),
        F.sum(times).alias("n"),
    )
    return agg.select(
        "paperviewid", "paperviewname",
        F.when(F.col("n_score") > 0, C.half_up_ratio("s10", "n_score", 0, "decimal(20,0)") / 10)
        .cast(C.SCORE_TYPE).alias("avgscore"),
        C.half_up_ratio("spend", "n", 1, "decimal(10,1)").alias("avgspendtime"),
        F.col(day_col).alias("dt"), "dn",
    )


def paper_score_range(detail: DataFrame) -> DataFrame:
    return detail.groupBy(*PAPER_KEYS, "dt").agg(
        F.max("score").alias("maxscore"), F.min("score").alias("minscore")
    ).select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn")


RANKED_COLUMNS = ["userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename",
                  "coursename", "majorname", "shortname", "papername", "score", "rk", "dt", "dn"]


def paper_top_scores(detail: DataFrame, k: int = 3) -> DataFrame:
    """Detail rows holding one of their paper view's k highest distinct scores,
    ranked across sites (NULL after every number)."""
    rows = detail.select(*[c for c in RANKED_COLUMNS if c != "rk"])
    return rows_with_top_values(rows, ["paperviewid"], "score", k, descending=True).select(*RANKED_COLUMNS)


def paper_bottom_scores(detail: DataFrame, k: int = 3) -> DataFrame:
    """Detail rows holding one of the k lowest distinct scores (NULL ranks first)."""
    rows = detail.select(*[c for c in RANKED_COLUMNS if c != "rk"])
    return rows_with_top_values(rows, ["paperviewid"], "score", k, descending=False).select(*RANKED_COLUMNS)


def score_band(score: str = "score"):
    """[0,20] '0-20', then (20,40] ... (80,100]; anything else NULL."""
    s = F.col(score)
    return (F.when((s >= 0) & (s <= 20), "0-20").when((s > 20) & (s <= 40), "20-40")
            .when((s > 40) & (s <= 60), "40-60").when((s > 60) & (s <= 80), "60-80")
            .when((s > 80) & (s <= 100), "80-100"))


def paper_score_segments(detail: DataFrame) -> DataFrame:
    """Per paper view and score band, every detail row's userid ascending, joined by ','.

    Rows are first counted per (group, userid), so a hot paper view ships one
    (userid, count) pair per learner, not one row per answer; the list itself is
    the report's value and is built once per group.
    """
    keys = PAPER_KEYS + ["dt", "score_segment"]
    per_user = detail.select(*PAPER_KEYS, "dt", "userid", score_band().alias("score_segment"), _times(detail).alias("times")) \
        .groupBy(*keys, "userid").agg(F.sum("times").alias("cnt"))
    grouped = per_user.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("userid", "cnt"))).alias("u"))
    ids = F.flatten(F.transform("u", lambda x: F.array_repeat(x["userid"].cast("string"), x["cnt"].cast("int"))))
    return grouped.select("paperviewid", "paperviewname", "score_segment",
                          F.array_join(ids, ",").alias("userids"), "dt", "dn")


def _rate(part: str, other: str):
    return C.half_up_ratio(part, F.col(part) + F.col(other), 2, "decimal(4,2)")


def _counted(rows: DataFrame, keys: list[str], conditions: dict, keep_one_sided: bool) -> DataFrame:
    """Rows per key that meet each of two conditions, for keys with both (or any)."""
    counts = rows.groupBy(*keys).agg(*[F.sum(F.when(c, _times(rows)).otherwise(0)).alias(name) for name, c in conditions.items()])
    one, other = (F.col(name) > 0 for name in conditions)
    return counts.where(one | other if keep_one_sided else one & other)


def paper_pass_rate(detail: DataFrame, pass_mark: int = 60, keep_one_sided: bool = False) -> DataFrame:
    """Fail is 0..pass_mark inclusive, pass above it; only papers with both.

    `keep_one_sided` also keeps papers that everyone passed or everyone failed.
    """
    s = F.col("score")
    sides = {"unpasscount": (s >= 0) & (s <= pass_mark), "passcount": s > pass_mark}
    agg = _counted(detail, [*PAPER_KEYS, "dt"], sides, keep_one_sided)
    return agg.select("paperviewid", "paperviewname", "unpasscount", "passcount",
                      _rate("passcount", "unpasscount").alias("rate"), "dt", "dn")


def question_error_rate(detail: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Per question: answers wrong (0) and right (1); only questions with both.

    `keep_one_sided` also keeps questions that everyone got right or wrong.
    """
    q = F.col("user_question_answer")
    agg = _counted(detail, ["questionid", "dn", "dt"], {"errcount": q == 0, "rightcount": q == 1}, keep_one_sided)
    return agg.select("questionid", "errcount", "rightcount", _rate("errcount", "rightcount").alias("rate"),
                      "dt", "dn")


def paper_distinct_learners_approx(answers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct learners per paper view and site, all days.

    Sketches merge map-side, so paper view 7 costs one sketch per task.
    """
    return answers.groupBy("paperviewid", "dn").agg(
        F.approx_count_distinct("userid", rsd).cast("double").alias("learners_est"),
        F.count(F.lit(1)).alias("answers"),
    )


def paper_score_quantiles_approx(answers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scores per paper view and site.

    Greenwald-Khanna sketches merge map-side; the rank error is at most
    n / accuracy.
    """
    scored = answers.where(F.col("score").isNotNull())
    agg = scored.groupBy("paperviewid", "dn").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("paperviewid", "dn", "n", F.col("q")[0].cast(C.SCORE_TYPE).alias("p50"),
                      F.col("q")[1].cast(C.SCORE_TYPE).alias("p90"))


# -- answers against the catalog ------------------------------------------------------

DIMENSION_KEYS = {"chapter": "chapterid", "course": "sitecourseid", "major": "majorid", "paper": "paperviewid", "question": "questionid"}


def dimension_keys(dims: Dimensions) -> DataFrame:
    """The keys found in each dimension, once per day and site, in one table."""
    keys = [getattr(dims, name).select(F.lit(name).alias("dimension"), F.col(key).alias("id"), "dt", "dn") for name, key in DIMENSION_KEYS.items()]
    return reduce(DataFrame.unionByName, keys).distinct()


def dropped_answers(answers: DataFrame, keys: DataFrame) -> DataFrame:
    """Answers that the detail table leaves out, with the dimensions they do not match.

    `keys` are the `dimension_keys` of all days; an answer meets those of its own
    day. All five dimensions are looked up in one pass over the answers, which
    keeps repeated answers and never repeats one.
    """
    known = [keys.where(F.col("dimension") == name).select(F.col("id").alias(f"of_{name}"), F.col("dt").alias("of_day"), F.col("dn").alias("of_site"))
             for name in DIMENSION_KEYS]
    rows = answers
    for (name, key), (side, _) in zip(DIMENSION_KEYS.items(), checked_broadcast_many(known), strict=True):
        same = (F.col(key) == F.col(f"of_{name}")) & (F.col("dt") == F.col("of_day")) & (F.col("dn") == F.col("of_site"))
        rows = rows.join(side, same, "left").drop("of_day", "of_site")
    missing = F.array_compact(F.array(*[F.when(F.col(f"of_{name}").isNull(), name) for name in DIMENSION_KEYS]))
    rows = rows.withColumn("missing", missing).where(F.size("missing") > 0)
    return rows.select(*[c for c in answers.columns if c not in ("dt", "dn")], "missing", "dt", "dn")


def knowledge_point_results(answers: DataFrame, points: DataFrame, links: DataFrame) -> DataFrame:
    """Answers, learners and error rate per knowledge point, site and day.

    An answer counts for a point of its chapter that its question belongs to, by
    the snapshots of its day. The snapshots are first joined to distinct
    (chapter, question, point) triples, and answers are counted per learner,
    chapter and question before they meet them.
    """
    day = ["dt", "dn"]
    triples = points.select("pointid", "chapterid", *day).distinct().join(links.select("pointid", "questionid", *day).distinct(), ["pointid", *day])
    q = F.col("question_answer")
    counts = answers.groupBy("userid", "chapterid", "questionid", *day).agg(
        F.count("*").alias("answers"), F.count_if(q == 0).alias("errcount"), F.count_if(q == 1).alias("rightcount"))
    totals = [F.sum(c).alias(c) for c in ("answers", "errcount", "rightcount")]
    per_learner = counts.join(checked_broadcast(triples)[0], ["chapterid", "questionid", *day]).groupBy("pointid", "userid", *day).agg(*totals)
    result = per_learner.groupBy("pointid", *day).agg(*totals, F.count("*").alias("learners"))
    rate = F.when(F.col("errcount") + F.col("rightcount") > 0, _rate("errcount", "rightcount"))
    return result.select("pointid", "answers", "learners", "errcount", "rightcount", rate.alias("rate"), "dt", "dn")


# -- learners ---------------------------------------------------------------------------

def learner_report_cards(answers: DataFrame, pass_mark: int = 60, keep: Callable[[DataFrame], DataFrame] = lambda table: table) -> DataFrame:
    """Best score, result, time spent and place of every learner per paper view and site.

    Equal answers count once, and those without a paper view not at all.
    Negative scores are no scores, and `pass_mark` itself fails. Places come from the number of learners per
    distinct score, so learners are never sorted, however many took a paper.
    The cards and these numbers are used more than once: `keep` can store such a
    table and return it as stored.
    """
    paper = ["paperviewid", "dn"]
    cards = keep(answers.dropDuplicates().where("paperviewid != 0").groupBy("userid", *paper).agg(
        F.count("*").alias("answers"), F.sum("spendtime").alias("spendtime"), F.max(F.when(F.col("score") >= 0, F.col("score"))).alias("best_score")))
    scored = F.when(F.col("best_score").isNotNull(), F.col("n")).otherwise(0)
    higher = Window.partitionBy(*paper).orderBy(F.desc_nulls_last("best_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = keep(cards.groupBy(*paper, "best_score").agg(F.count("*").alias("n"))).select(
        *[F.col(c).alias(f"of_{c}") for c in (*paper, "best_score")], F.sum(scored).over(Window.partitionBy(*paper)).alias("learners"),
        F.when(F.col("best_score").isNotNull(), 1 + F.coalesce(F.sum("n").over(higher), F.lit(0))).alias("place"))
    places, _ = checked_broadcast(places)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*paper, "best_score")]
    return cards.join(places, same).select(
        "userid", "paperviewid", "answers", "spendtime", "best_score", (F.col("best_score") > pass_mark).alias("passed"), "place", "learners", "dn")


def wrong_question_book(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Questions whose latest answer by a learner was wrong, with the points to review.

    Equal answers count once, and those without a question not at all. Times
    compare as text, a missing one first; one wrong answer among several at the
    latest time is enough. `links` name the knowledge points of questions.
    """
    wrong = (F.col("question_answer") == 0).cast("int")
    latest = answers.dropDuplicates().where("questionid != 0").groupBy("userid", "questionid", "dn").agg(
        F.max(F.struct("lasttime", wrong.alias("wrong"))).alias("latest"), F.count("*").alias("attempts"), F.sum(wrong).alias("errcount"))
    points = links.groupBy("questionid", "dn").agg(F.sort_array(F.collect_set("pointid")).alias("pointids"))
    return latest.where("latest.wrong = 1").join(checked_broadcast(points)[0], ["questionid", "dn"], "left").select(
        "userid", "questionid", "latest.lasttime", "attempts", "errcount", F.coalesce("pointids", F.array().cast("array<bigint>")).alias("pointids"), "dn")
