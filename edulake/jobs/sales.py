"""Sales job: the day's wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.jobs.common import context
from edulake.plans import sales as S
from edulake.sources import specs

SALES_TABLE = "dws_salecourse_detail"


def sales_wide_daily(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Join the day's cart lines to their course and payment; replace the
    day's partitions of the wide sales table."""
    inputs, wh = context(spark, data_dir)
    day = day or inputs.sales_day
    courses = inputs.log(specs.SALE_COURSE, day)
    wide = S.sales_wide(courses, inputs.cart_lines, inputs.course_payments, day)
    wh.replace_partitions(wide, SALES_TABLE)
    return wh.read_partition(SALES_TABLE, dt=day).select(*S.SALES_COLUMNS)


def _variant(spark: SparkSession, data_dir: str, day: str | None, build) -> DataFrame:
    inputs, wh = context(spark, data_dir)
    day = day or inputs.sales_day
    return build(inputs, wh, day).select(*S.SALES_COLUMNS)


def sales_wide_salted(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The wide sales table with the course join salted 100 ways."""
    return _variant(spark, data_dir, day, lambda i, wh, d: S.sales_detail_salted(
        i.log(specs.SALE_COURSE, d), i.cart_lines, i.course_payments, d))


def sales_wide_broadcast(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The wide sales table with the courses broadcast (size checked first)."""
    return _variant(spark, data_dir, day, lambda i, wh, d: S.sales_detail_broadcast(
        i.log(specs.SALE_COURSE, d), i.cart_lines, i.course_payments, d))


def sales_wide_bucketed(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The wide sales table from the payment and cart copies bucketed on orderid:
    carts meet payments bucket to bucket, without a shuffle."""
    def build(i, wh, d):
        pay = i.course_payments.where(F.col("dt") == d)
        cart = i.cart_lines.where(F.col("dt") == d)
        pay_name = wh.write_bucketed(pay, "dwd_course_pay_bucketed", "orderid", 10)
        cart_name = wh.write_bucketed(cart, "dwd_course_shopping_cart_bucketed", "orderid", 10)
        spark = i.spark
        prev = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        try:
            out = S.sales_detail_bucketed(i.log(specs.SALE_COURSE, d), spark.table(cart_name),
                                          spark.table(pay_name), d)
            wh.replace_partitions(out, "dws_salecourse_detail_bucketed")
        finally:
            spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", prev)
        return wh.read_partition("dws_salecourse_detail_bucketed", dt=d)
    return _variant(spark, data_dir, day, build)


def courses_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of courses in the same paid order, all days, with its lift."""
    inputs, _ = context(spark, data_dir)
    return S.courses_bought_together(inputs.cart_lines, inputs.course_payments)


def course_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, share paid, value sold and rank per course, teacher and subject."""
    inputs, _ = context(spark, data_dir)
    return S.course_sales_report(inputs.raw("course_cart_log"), inputs.course_payments, inputs.log(specs.SALE_COURSE, file_day=True))
