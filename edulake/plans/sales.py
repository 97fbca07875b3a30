"""Sales subject: each cart line with its course for sale and its order payment.

The course side is a daily catalog snapshot and small; one course (101) sits
in about a third of all cart lines. Broadcasting the courses makes that skew
irrelevant; when the snapshot is too large to broadcast, the course join is
salted instead. Carts meet payments on (orderid, dn), which is spread evenly.
All strategies return the same rows; only the physical plan differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.operators.joins import checked_broadcast, salted_left_join

SALES_COLUMNS = [
    "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername",
    "edusubjectid", "edusubjectname", "teacherid", "teachername", "coursemanager", "money", "orderid",
    "cart_discount", "sellmoney", "cart_createtime", "pay_discount", "paymoney", "pay_createtime", "dt", "dn",
]

COURSE_COLUMNS = ["coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
                  "edusubjectname", "teacherid", "teachername", "coursemanager", "money"]


def _carts(cart: DataFrame, day: str) -> DataFrame:
    return cart.where(F.col("dt") == day).select(
        "courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
        F.col("createtime").alias("cart_createtime"), "dt", "dn",
    )


def _courses(course: DataFrame) -> DataFrame:
    return course.select("courseid", "dn", *COURSE_COLUMNS)


def _payments(pay: DataFrame, day: str) -> DataFrame:
    return pay.where(F.col("dt") == day).select(
        "orderid", "dn", F.col("discount").alias("pay_discount"), "paymoney",
        F.col("createtime").alias("pay_createtime"),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(*SALES_COLUMNS)


def sales_detail(course: DataFrame, cart: DataFrame, pay: DataFrame, day: str) -> DataFrame:
    """Plain form: shuffle joins; AQE's skew-join handling splits the hot course."""
    joined = _carts(cart, day).join(_courses(course), ["courseid", "dn"], "left") \
        .join(_payments(pay, day), ["orderid", "dn"], "left")
    return _finish(joined)


def sales_detail_broadcast(course: DataFrame, cart: DataFrame, pay: DataFrame, day: str,
                           max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Courses broadcast to every cart task if they are few enough, else shuffled."""
    courses, _ = checked_broadcast(_courses(course), max_broadcast_rows)
    joined = _carts(cart, day).join(courses, ["courseid", "dn"], "left") \
        .join(_payments(pay, day), ["orderid", "dn"], "left")
    return _finish(joined)


def sales_detail_salted(course: DataFrame, cart: DataFrame, pay: DataFrame, day: str, salts: int = 100) -> DataFrame:
    """Course join salted `salts` ways, so the hot course is spread over tasks."""
    carts = _carts(cart, day)
    joined = salted_left_join(carts, _courses(course), ["courseid", "dn"], salts, salt_from=carts.columns) \
        .join(_payments(pay, day), ["orderid", "dn"], "left")
    return _finish(joined)


def sales_detail_bucketed(course: DataFrame, bucketed_cart: DataFrame, bucketed_pay: DataFrame, day: str,
                          max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Carts and payments read from tables bucketed on orderid join first, bucket
    to bucket, without a shuffle; the courses are then broadcast if few enough."""
    courses, _ = checked_broadcast(_courses(course), max_broadcast_rows)
    pairs = _carts(bucketed_cart, day).join(_payments(bucketed_pay, day), ["orderid", "dn"], "left")
    joined = pairs.join(courses, ["courseid", "dn"], "left")
    return _finish(joined)


def sales_wide(course: DataFrame, cart: DataFrame, pay: DataFrame, day: str,
               max_broadcast_rows: int = 2_000_000, salts: int = 100) -> DataFrame:
    """The wide sales table: broadcast the courses when their count is within
    the bound, else salt the course join."""
    courses, small = checked_broadcast(_courses(course), max_broadcast_rows)
    if small:
        joined = _carts(cart, day).join(courses, ["courseid", "dn"], "left") \
            .join(_payments(pay, day), ["orderid", "dn"], "left")
        return _finish(joined)
    return sales_detail_salted(course, cart, pay, day, salts)


ORDER = ["orderid", "dt", "dn"]


def courses_bought_together(cart_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs of courses in the same paid order, with their lift.

    A basket holds the distinct courses of an order that has a payment of the
    same day and site, so repeated lines and payments change nothing. `lift`
    compares the baskets that hold both courses with what their separate numbers
    of baskets would give by chance. Pairs are counted from each basket's own
    list; only counts per pair and course are shuffled.
    """
    baskets = cart_lines.groupBy(*ORDER).agg(F.sort_array(F.collect_set("courseid")).alias("courses"))
    baskets = baskets.join(payments.select(*ORDER).distinct(), ORDER, "left_semi").select("dn", "courses")
    single = baskets.select("dn", F.explode("courses").alias("course")).groupBy("dn", "course").agg(F.count("*").alias("n"))
    total = baskets.groupBy("dn").agg(F.count("*").alias("n"))
    first = baskets.select("dn", "courses", F.posexplode("courses").alias("i", "course_a"))
    pairs = first.select("dn", "course_a", F.explode(F.slice("courses", F.col("i") + 2, F.size("courses"))).alias("course_b"))
    counted = pairs.groupBy("dn", "course_a", "course_b").agg(F.count("*").alias("baskets"))
    found = counted.join(single.toDF("dn", "course_a", "baskets_a"), ["dn", "course_a"]).join(single.toDF("dn", "course_b", "baskets_b"), ["dn", "course_b"]).join(total, "dn")
    lift = F.col("baskets") * F.col("n") / (F.col("baskets_a") * F.col("baskets_b"))
    return found.select("course_a", "course_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"), "dn")


def course_sales_report(cart_log: DataFrame, payments: DataFrame, courses: DataFrame) -> DataFrame:
    """Orders, share of orders paid, value sold and sales rank per course, teacher and subject.

    Cart lines equal in every column count once. A line counts under every
    teacher and subject that its course has that day, or under NULL. An order is
    first reduced to one row per dimension value, so distinct orders are counted
    by plain sums, and a popular course is spread over its orders.
    """
    lines = cart_log.dropDuplicates().select("courseid", *ORDER, F.coalesce(C.text_to_decimal("sellmoney"), F.lit(0)).alias("sold"))
    paid = payments.select(*ORDER).distinct().withColumn("paid", F.lit(1))
    lines = lines.join(paid, ORDER, "left").withColumn("paid", F.coalesce("paid", F.lit(0)))
    of_course = courses.groupBy("courseid", "dt", "dn").agg(F.collect_set("teacherid").alias("teachers"), F.collect_set("edusubjectid").alias("subjects"))
    rows = lines.join(checked_broadcast(of_course)[0], ["courseid", "dt", "dn"], "left")
    known = lambda column: F.when(F.size(column) > 0, F.col(column)).otherwise(F.array(F.lit(None).cast("bigint")))
    under = lambda name, values: F.transform(values, lambda x: F.struct(F.lit(name).alias("dimension"), x.alias("value")))
    every = F.concat(under("course", F.array("courseid")), under("teacher", known("teachers")), under("subject", known("subjects")))
    keys = ["dimension", "value", "dt", "dn"]
    orders = rows.select(*ORDER, "paid", "sold", F.inline(every)).groupBy(*keys, "orderid").agg(F.max("paid").alias("paid"), F.sum(F.col("sold") * F.col("paid")).alias("sold"))
    report = orders.groupBy(*keys).agg(F.count("*").alias("orders"), F.sum("paid").alias("paid_orders"), F.sum("sold").cast("decimal(28,4)").alias("sold"))
    rank = F.row_number().over(Window.partitionBy("dimension", "dt", "dn").orderBy(F.desc("sold"), F.asc_nulls_last("value")))
    return report.select("dimension", "value", "orders", "paid_orders", C.half_up_ratio("paid_orders", "orders", 4, "decimal(5,4)").alias("paid_rate"),
                         "sold", rank.cast("bigint").alias("sales_rank"), "dt", "dn")
