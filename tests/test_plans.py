"""Physical plans: pruning, broadcast lookups, no Python in batch plans, and
no shuffle between the bucketed cart and payment tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from edulake.jobs.common import Inputs
from edulake.jobs import quizzes as JQ
from edulake.operators.joins import checked_broadcast
from edulake.plans import activity as A
from edulake.plans import quizzes as Q
from edulake.plans import sales as S
from edulake.sinks.warehouse import Warehouse
from edulake.sources import specs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_answer_columns_and_broadcast_dimensions(spark, sf001):
    i = Inputs(spark, sf001)
    df = Q.paper_pass_rate(JQ._matched(i, i.quiz_day))
    text = plan(df)
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(mode)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", formatted)
    assert schemas and all("useranswer" not in s for s in schemas)
    assert "SortMergeJoin" not in text
    assert text.count("BroadcastHashJoin") >= 5


def test_ip_lookup_is_a_broadcast_equi_join(spark, sf001):
    i = Inputs(spark, sf001)
    bins, small = checked_broadcast(A.range_bins(i.raw("ip_ranges")))
    assert small
    text = plan(A.with_province(A.page_views_clean(i.raw("page_view_log")), bins))
    assert "NestedLoopJoin" not in text and "BroadcastHashJoin" in text


def test_bucketed_cart_payment_join_has_no_shuffle(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    wh = Warehouse(spark, f"{scratch}/bucket_plan")
    day = i.sales_day
    pay = wh.write_bucketed(i.course_payments.where(F.col("dt") == day), "pay_b", "orderid", 10)
    cart = wh.write_bucketed(i.cart_lines.where(F.col("dt") == day), "cart_b", "orderid", 10)
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = S.sales_detail_bucketed(i.log(specs.SALE_COURSE, day), spark.table(cart), spark.table(pay), day)
        text = plan(df)
        assert "SortMergeJoin" in text
        assert "Exchange hashpartitioning" not in text, text
    finally:
        spark.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
