"""Written reports in the order in which people read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edulake.jobs.common import context
from edulake.operators.ranking import ordered

#: Reports that have an order; a minus stands for descending.
ORDERS = {
    "ads_register_top3memberpay": ["memberlevel", "rownum"],
    "ads_paper_scoresegment_user": ["paperviewid", "score_segment"],
    "ads_user_question_detail": ["-errcount"],
    "ads_paper_avgtimeandscore": ["-avgscore", "-avgspendtime"],
}


def report(spark: SparkSession, data_dir: str, table: str, day: str) -> DataFrame:
    """One day of a report that its job has written, sorted for display."""
    _, wh = context(spark, data_dir)
    return ordered(wh.read_partition(table, dt=day), ORDERS.get(table, []))
