"""Quiz jobs: the day's dimensions and answer detail, and the paper reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.jobs.common import Inputs, context
from edulake.plans import catalog
from edulake.plans import difficulty as D
from edulake.plans import quizzes as Q
from edulake.sinks.warehouse import Warehouse
from edulake.sources import specs
from edulake.sources.tables import latest_day


def _snapshots(inputs: Inputs, day: str) -> Q.Snapshots:
    """The day's quiz snapshots, all parsed from one in-memory read of the day's lines."""
    lines = inputs.catalog_lines([s.logname for s in specs.QUIZ_DIMENSIONS], day)
    return Q.Snapshots(lambda spec, d: inputs.log(spec, d, lines), day)


def _dimension_job(build, table: str):
    def run(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
        inputs, wh = context(spark, data_dir)
        day = day or inputs.quiz_day
        df = build(_snapshots(inputs, day))
        return wh.published(df, table, compact=True)
    return run


dim_chapter = _dimension_job(Q.dim_chapter, "dws_qz_chapter")
dim_chapter.__doc__ = "The day's chapter dimension, replacing its partitions."
dim_course = _dimension_job(Q.dim_course, "dws_qz_course")
dim_course.__doc__ = "The day's course dimension, replacing its partitions."
dim_major = _dimension_job(Q.dim_major, "dws_qz_major")
dim_major.__doc__ = "The day's major dimension, replacing its partitions."
dim_paper = _dimension_job(Q.dim_paper, "dws_qz_paper")
dim_paper.__doc__ = "The day's paper dimension, replacing its partitions."
dim_question = _dimension_job(Q.dim_question, "dws_qz_question")
dim_question.__doc__ = "The day's question dimension, replacing its partitions."

DIMENSION_TABLES = {
    "chapter": "dws_qz_chapter", "course": "dws_qz_course", "major": "dws_qz_major",
    "paper": "dws_qz_paper", "question": "dws_qz_question",
}
DETAIL = "dws_user_paper_detail"


def build_wide(inputs: Inputs, wh: Warehouse, day: str) -> Q.Dimensions:
    """Write the day's five dimensions, then the answer detail joined to the
    dimensions as written (their file sizes are known, so the planner
    broadcasts them); returns these dimensions."""
    built = Q.Dimensions.build(_snapshots(inputs, day))
    dims = Q.Dimensions(*[wh.published(getattr(built, attr), table, compact=True) for attr, table in DIMENSION_TABLES.items()])
    wh.replace_partitions(Q.answer_detail(inputs.answers, dims, day), DETAIL, open_files=4)
    return dims


def quiz_wide_daily(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The day's five quiz dimensions and the 119-column answer detail table."""
    inputs, wh = context(spark, data_dir)
    day = day or inputs.quiz_day
    build_wide(inputs, wh, day)
    return wh.read_partition(DETAIL, dt=day).select(*Q.DETAIL_COLUMNS)


def _matched(inputs: Inputs, day: str, match_question: bool = False) -> DataFrame:
    """The day's answers with the number of detail rows of each."""
    return Q.matched_answers(inputs.answers, Q.Dimensions.build(_snapshots(inputs, day)), day, match_question)


def _extreme_scores(inputs: Inputs, dims: Q.Dimensions, matched: DataFrame, day: str, descending: bool) -> DataFrame:
    few = Q.answers_with_extreme_scores(inputs.answers.where(F.col("dt") == day), matched, 3, descending)
    report = Q.paper_top_scores if descending else Q.paper_bottom_scores
    return report(Q.answer_detail(few, dims, day))


def _report_job(report, table: str):
    def run(spark: SparkSession, data_dir: str, day: str | None = None, match_question: bool = False, **options) -> DataFrame:
        inputs, wh = context(spark, data_dir)
        day = day or inputs.quiz_day
        df = report(_matched(inputs, day, match_question), **options)
        return wh.published(df, table)
    return run


def _extremes_job(descending: bool, table: str):
    def run(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
        inputs, wh = context(spark, data_dir)
        day = day or inputs.quiz_day
        dims = Q.Dimensions.build(_snapshots(inputs, day))
        df = _extreme_scores(inputs, dims, Q.matched_answers(inputs.answers, dims, day), day, descending)
        return wh.published(df, table)
    return run


paper_score_range = _report_job(Q.paper_score_range, "ads_paper_maxdetail")
paper_score_range.__doc__ = "Highest and lowest score per paper view for the day."
paper_top_scores = _extremes_job(True, "ads_top3_userdetail")
paper_top_scores.__doc__ = "Detail rows holding a paper view's three highest distinct scores."
paper_bottom_scores = _extremes_job(False, "ads_low3_userdetail")
paper_bottom_scores.__doc__ = "Detail rows holding a paper view's three lowest distinct scores."
paper_score_segments = _report_job(Q.paper_score_segments, "ads_paper_scoresegment_user")
paper_score_segments.__doc__ = "User ids per paper view and score band."
paper_pass_rate = _report_job(Q.paper_pass_rate, "ads_user_paper_detail")
paper_pass_rate.__doc__ = "Pass and fail counts and pass rate per paper view (60 fails)."
question_error_rate = _report_job(Q.question_error_rate, "ads_user_question_detail")
question_error_rate.__doc__ = "Wrong and right counts and error rate per question."

REPORTS = {
    "ads_paper_avgtimeandscore": Q.paper_averages,
    "ads_paper_maxdetail": Q.paper_score_range,
    "ads_paper_scoresegment_user": Q.paper_score_segments,
    "ads_user_paper_detail": Q.paper_pass_rate,
    "ads_user_question_detail": Q.question_error_rate,
}


def quiz_reports_daily(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Build the day's detail table and write all seven paper reports; returns
    the mean score and mean time per paper view."""
    inputs, wh = context(spark, data_dir)
    day = day or inputs.quiz_day
    dims = build_wide(inputs, wh, day)
    matched = Q.matched_answers(inputs.answers, dims, day).persist()
    reports = {table: wh.published(report(matched), table) for table, report in REPORTS.items()}
    for table, descending in (("ads_top3_userdetail", True), ("ads_low3_userdetail", False)):
        wh.replace_partitions(_extreme_scores(inputs, dims, matched, day, descending), table)
    matched.unpersist()
    return reports["ads_paper_avgtimeandscore"].select(
        "paperviewid", "paperviewname", "avgscore", "avgspendtime", "dt", "dn")


def _dimensions_of_all_days(inputs: Inputs) -> Q.Dimensions:
    lines = inputs.catalog_lines([s.logname for s in specs.QUIZ_DIMENSIONS])
    return Q.Dimensions.build(Q.Snapshots(lambda spec, _day: inputs.log(spec, None, lines, file_day=True), None))


def paper_averages_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the daily mean report for every answer day in one job.

    Each day's answers meet only that day's snapshots: snapshots of all days
    are parsed once and every join also matches on `dt`, so the whole backfill
    is one plan instead of one job per day.
    """
    inputs, wh = context(spark, data_dir)
    dims = _dimensions_of_all_days(inputs)
    report = wh.published(Q.paper_averages(Q.matched_answers(inputs.answers, dims, None)), "ads_paper_avgtimeandscore")
    answer_days = inputs.raw("qz_answer_log").select("dt").distinct()
    return report.join(answer_days, "dt", "left_semi").select(
        "paperviewid", "paperviewname", "avgscore", "avgspendtime", "dt", "dn")


def paper_distinct_learners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct learners per paper view and site over all days."""
    return Q.paper_distinct_learners_approx(Inputs(spark, data_dir).answers)


def paper_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per paper view and site."""
    return Q.paper_score_quantiles_approx(Inputs(spark, data_dir).answers)


ABILITIES = "learner_ability"


def question_difficulty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty of every question, from the answers of all days, with the
    learners' abilities taken out; writes every learner's ability."""
    inputs, wh = context(spark, data_dir)
    pairs = D.counted_answers(inputs.answers)
    learners, questions = D.fit(pairs, wh.scratch())
    wh.replace_table(learners, ABILITIES)
    return D.question_report(pairs, questions)


DROPPED = "dropped_answers"


def dropped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the answers of all days that the detail table leaves out, with
    the parts of the catalog they do not match. A rerun replaces its partitions.

    The catalog's keys are measured before they are joined, and the dropped answers
    give both the table and the list of its partitions. So both are computed once
    and kept, the answers only until the table is written."""
    inputs, wh = context(spark, data_dir)
    keys = wh.scratch().write(Q.dimension_keys(_dimensions_of_all_days(inputs)))
    dropped = Q.dropped_answers(inputs.answers, keys).persist(StorageLevel.DISK_ONLY)
    wh.replace_partitions(dropped, DROPPED, compact=True, compression="zstd", covers={})
    dropped.unpersist()
    return wh.read(DROPPED).select(*dropped.columns)


def knowledge_point_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers, learners and error rate per knowledge point, site and day."""
    inputs, _ = context(spark, data_dir)
    return Q.knowledge_point_results(
        inputs.answers, inputs.log(specs.QZ_POINT, file_day=True), inputs.log(specs.QZ_POINT_QUESTION, file_day=True))


def learner_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's result and place per paper view and site, over all days."""
    inputs, wh = context(spark, data_dir)
    return Q.learner_report_cards(inputs.answers, keep=wh.scratch().write)


def wrong_question_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's open mistakes, with the knowledge points of the newest snapshot."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.log_lines.where(F.col("logname") == specs.QZ_POINT_QUESTION.logname)
    return Q.wrong_question_book(inputs.answers, inputs.log(specs.QZ_POINT_QUESTION, latest_day(lines)))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records added, withdrawn or edited since the snapshot before, field by field."""
    return catalog.catalog_changes(Inputs(spark, data_dir).log_lines)
