"""Cleansing jobs: raw logs to typed detail tables, with quarantine and manifests.

Each `load_*` job parses one log over all of its days, writes its detail table
(dated tables partitioned by dt and dn, undated ones by dn) and returns the
table as written. The `*_detail_load` jobs run a whole subject for one day and
return a load manifest: rows read, written and rejected per target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.jobs.common import Inputs, context
from edulake.plans import detail
from edulake.sinks.warehouse import Warehouse
from edulake.sources import specs
from edulake.sources.json_lines import json_rejects, line_counts

QUARANTINE = "quarantine_json_lines"


def _write_dimension(wh: Warehouse, df: DataFrame, spec: specs.LogSpec) -> DataFrame:
    if spec.dated:
        return wh.published(df, spec.table, compact=True, covers={}).select(*spec.columns)
    rows = wh.scratch().write(df)
    wh.replace_table(rows, spec.table, ("dn",))
    return rows.select(*spec.columns)


def _json_load(spark: SparkSession, data_dir: str, spec: specs.LogSpec) -> DataFrame:
    inputs, wh = context(spark, data_dir)
    return _write_dimension(wh, inputs.log(spec), spec)


def load_vip_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP levels: the undated VIP level table, replaced as a whole."""
    return _json_load(spark, data_dir, specs.VIP_LEVEL)


def load_base_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration websites: undated, replaced as a whole."""
    return _json_load(spark, data_dir, specs.BASE_WEBSITE)


def load_base_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertising campaigns: undated, replaced as a whole."""
    return _json_load(spark, data_dir, specs.BASE_AD)


def load_sale_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily course-for-sale snapshots, typed."""
    return _json_load(spark, data_dir, specs.SALE_COURSE)


def _typed_load(spark: SparkSession, data_dir: str, table: str, build) -> DataFrame:
    inputs, wh = context(spark, data_dir)
    df = build(inputs)
    return wh.published(df, table, covers={})


def load_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with name, password and phone masked."""
    return _typed_load(spark, data_dir, "dwd_member", lambda i: i.members)


def load_member_regtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with the source code decoded."""
    return _typed_load(spark, data_dir, "dwd_member_regtype", lambda i: i.regtypes)


def load_member_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member payments, amounts kept as logged."""
    return _typed_load(spark, data_dir, "dwd_pcentermempaymoney", lambda i: i.member_payments)


def load_qz_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz answers with scores rounded half-up to one decimal."""
    return _typed_load(spark, data_dir, "dwd_qz_member_paper_question", lambda i: i.answers)


def load_course_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order payments, also kept as a copy bucketed on orderid."""
    inputs, wh = context(spark, data_dir)
    df = wh.published(inputs.course_payments, "dwd_course_pay", covers={})
    wh.write_bucketed(df, "dwd_course_pay_bucketed", "orderid", 10)
    return df


def load_course_shopping_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines, also kept as a copy bucketed on orderid."""
    inputs, wh = context(spark, data_dir)
    df = wh.published(inputs.cart_lines, "dwd_course_shopping_cart", covers={})
    wh.write_bucketed(df, "dwd_course_shopping_cart_bucketed", "orderid", 10)
    return df


def _snapshot_parse(spec: specs.LogSpec):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return Inputs(spark, data_dir).log(spec)
    run.__name__ = f"load_{spec.table.removeprefix('dwd_')}"
    run.__doc__ = f"Typed rows of every accepted line of {spec.logname}, all days."
    return run


load_qz_chapter = _snapshot_parse(specs.QZ_CHAPTER)
load_qz_point = _snapshot_parse(specs.QZ_POINT)
load_qz_point_question = _snapshot_parse(specs.QZ_POINT_QUESTION)
load_qz_course = _snapshot_parse(specs.QZ_COURSE)
load_qz_paper = _snapshot_parse(specs.QZ_PAPER)
load_qz_question = _snapshot_parse(specs.QZ_QUESTION)
load_qz_question_type = _snapshot_parse(specs.QZ_QUESTION_TYPE)
load_qz_chapter_list = _snapshot_parse(specs.QZ_CHAPTER_LIST)
load_qz_site_course = _snapshot_parse(specs.QZ_SITE_COURSE)
load_qz_course_edusubject = _snapshot_parse(specs.QZ_COURSE_EDUSUBJECT)
load_qz_website = _snapshot_parse(specs.QZ_WEBSITE)
load_qz_major = _snapshot_parse(specs.QZ_MAJOR)
load_qz_business = _snapshot_parse(specs.QZ_BUSINESS)
load_qz_paper_view = _snapshot_parse(specs.QZ_PAPER_VIEW)
load_qz_center_paper = _snapshot_parse(specs.QZ_CENTER_PAPER)
load_qz_center = _snapshot_parse(specs.QZ_CENTER)


def json_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw line that is not a JSON object, all logs and days."""
    inputs, wh = context(spark, data_dir)
    rejects = wh.published(json_rejects(inputs.log_lines), QUARANTINE, partition_cols=("logname", "dt"), compact=True, covers={})
    return rejects.select("logname", "dt", "line")


def _manifest(spark: SparkSession, rows: list[tuple[str, DataFrame | None, str | None]], counts: DataFrame | None,
              key: str) -> DataFrame:
    """Manifest rows: typed targets count their day's input; JSON targets take
    the per-logname line counts computed in one pass."""
    parts = []
    for target, typed_df, logname in rows:
        if typed_df is not None:
            parts.append(typed_df.agg(F.count(F.lit(1)).alias("rows_read"))
                         .select(F.lit(target).alias(key), "rows_read", F.lit(0).cast("bigint").alias("rows_rejected")))
        else:
            parts.append(counts.where(F.col("logname") == logname)
                         .select(F.lit(target).alias(key), "rows_read", "rows_rejected"))
    df = reduce(DataFrame.unionByName, parts)
    return df.select(
        key, F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("rows_rejected")).cast("bigint").alias("rows_written"),
        F.col("rows_rejected").cast("bigint"),
    )


def member_detail_load(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load one day of the member logs and the whole undated member dimensions."""
    inputs, wh = context(spark, data_dir)
    day = day or inputs.member_day
    typed = {
        "dwd_member": detail.load_member(inputs.raw("member_log").where(F.col("dt") == day)),
        "dwd_member_regtype": detail.load_member_regtype(inputs.raw("member_regtype_log").where(F.col("dt") == day)),
        "dwd_pcentermempaymoney": detail.load_member_payment(inputs.raw("member_pay_log").where(F.col("dt") == day)),
    }
    for table, df in typed.items():
        wh.replace_partitions(df, table, covers={"dt": [day]})
    dims = specs.MEMBER_DIMENSIONS
    for spec in dims:
        wh.replace_table(inputs.log(spec), spec.table, ("dn",))
    lognames = [s.logname for s in dims]
    rejects = json_rejects(inputs.log_lines, lognames=lognames)
    wh.replace_partitions(rejects, QUARANTINE, ("logname", "dt"), compact=True, covers={"logname": lognames})
    counts = line_counts(inputs.log_lines, lognames=lognames).cache()
    rows = [(t, df, None) for t, df in typed.items()] + [(s.table, None, s.logname) for s in dims]
    manifest = _manifest(spark, rows, counts, "target").collect()
    counts.unpersist()
    return spark.createDataFrame(manifest, "target string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def quiz_detail_load(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load one day of the sixteen quiz snapshot logs and the answer log."""
    inputs, wh = context(spark, data_dir)
    day = day or inputs.quiz_day
    for spec in specs.QUIZ_DIMENSIONS:
        wh.replace_partitions(inputs.log(spec, day, file_day=True), spec.table, compact=True, covers={"dt": [day]})
    answers = detail.load_qz_answer(inputs.raw("qz_answer_log").where(F.col("dt") == day))
    wh.replace_partitions(answers, "dwd_qz_member_paper_question", covers={"dt": [day]})
    lognames = [s.logname for s in specs.QUIZ_DIMENSIONS]
    wh.replace_partitions(json_rejects(inputs.log_lines, day, lognames), QUARANTINE, ("logname", "dt"), compact=True,
                          covers={"logname": lognames, "dt": [day]})
    counts = line_counts(inputs.log_lines, day, lognames).cache()
    rows = [(s.logname, None, s.logname) for s in specs.QUIZ_DIMENSIONS] + [("qz_answer_log", answers, None)]
    manifest = _manifest(spark, rows, counts, "logname").collect()
    counts.unpersist()
    return spark.createDataFrame(manifest, "logname string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def sales_detail_load(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load one day of course-for-sale, payment and cart logs, with bucketed copies."""
    inputs, wh = context(spark, data_dir)
    day = day or inputs.sales_day
    sale = inputs.log(specs.SALE_COURSE, day)
    pay = detail.load_course_pay(inputs.raw("course_pay_log").where(F.col("dt") == day))
    cart = detail.load_course_shopping_cart(inputs.raw("course_cart_log").where(F.col("dt") == day))
    wh.replace_partitions(sale, "dwd_sale_course", compact=True, covers={"dt": [day]})
    wh.replace_partitions(pay, "dwd_course_pay", covers={"dt": [day]})
    wh.replace_partitions(cart, "dwd_course_shopping_cart", covers={"dt": [day]})
    wh.write_bucketed(pay, "dwd_course_pay_bucketed", "orderid", 10)
    wh.write_bucketed(cart, "dwd_course_shopping_cart_bucketed", "orderid", 10)
    lognames = [specs.SALE_COURSE.logname]
    wh.replace_partitions(json_rejects(inputs.log_lines, day, lognames), QUARANTINE, ("logname", "dt"), compact=True,
                          covers={"logname": lognames, "dt": [day]})
    counts = line_counts(inputs.log_lines, day, lognames).cache()
    rows = [("dwd_sale_course", None, specs.SALE_COURSE.logname), ("dwd_course_pay", pay, None),
            ("dwd_course_shopping_cart", cart, None)]
    manifest = _manifest(spark, rows, counts, "target").collect()
    counts.unpersist()
    return spark.createDataFrame(manifest, "target string, rows_read bigint, rows_written bigint, rows_rejected bigint")
