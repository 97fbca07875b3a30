"""Raw logs to typed detail tables (the cleansing layer).

The typed logs arrive as Parquet with text money, scores and codes; the JSON
logs go through `parse_log` with their spec. Every function maps one input row
to at most one output row, so all of them are narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.sources import specs
from edulake.sources.json_lines import parse_log


def load_member(member_log: DataFrame) -> DataFrame:
    """Members with name, password and phone masked; NULL ids become 0."""
    return member_log.select(
        C.id_or_zero("uid").alias("uid"),
        C.id_or_zero("ad_id").alias("ad_id"),
        "birthday", "email",
        C.mask_name("fullname").alias("fullname"),
        "iconurl", "lastlogin", "mailaddr", "memberlevel",
        C.mask_password("password").alias("password"),
        "paymoney",
        C.mask_phone("phone").alias("phone"),
        "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "dt", "dn",
    )


def load_member_regtype(regtype_log: DataFrame) -> DataFrame:
    """Registrations: domain from `webA` else `domain`, source code decoded."""
    return regtype_log.select(
        C.id_or_zero("uid").alias("uid"),
        "appkey", "appregurl", "bdp_uuid", "createtime",
        F.coalesce(F.col("webA"), F.col("domain")).alias("domain"),
        "isranreg", "regsource",
        C.regsource_name("regsource").alias("regsourcename"),
        C.id_or_zero("websiteid").alias("websiteid"),
        "dt", "dn",
    )


def load_member_payment(pay_log: DataFrame) -> DataFrame:
    """Member payments; the amount stays text as logged (readers cast it)."""
    return pay_log.select(
        C.id_or_zero("uid").alias("uid"),
        "paymoney",
        C.id_or_zero("siteid").alias("siteid"),
        C.id_or_zero("vip_id").alias("vip_id"),
        "dt", "dn",
    )


def load_qz_answer(answer_log: DataFrame) -> DataFrame:
    """Quiz answers, the quiz fact; score rounded half-up to one decimal."""
    ids = ["userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid"]
    return answer_log.select(
        *[C.id_or_zero(c).alias(c) for c in ids],
        "useranswer", "istrue", "lasttime", "opertype",
        C.id_or_zero("paperid").alias("paperid"),
        C.id_or_zero("spendtime").alias("spendtime"),
        C.text_to_decimal("score", C.SCORE_TYPE).alias("score"),
        C.id_or_zero("question_answer").alias("question_answer"),
        "dt", "dn",
    )


def load_course_pay(pay_log: DataFrame) -> DataFrame:
    """Order payments: decimal money, payment time from `createitme` first."""
    return pay_log.select(
        F.col("orderid").cast("bigint").alias("orderid"),
        C.text_to_decimal("discount").alias("discount"),
        C.text_to_decimal("paymoney").alias("paymoney"),
        C.text_timestamp(F.coalesce(F.col("createitme"), F.col("createtime"))).alias("createtime"),
        "dt", "dn",
    )


def load_course_shopping_cart(cart_log: DataFrame) -> DataFrame:
    """Cart lines: decimal prices and a timestamp creation time."""
    return cart_log.select(
        F.col("courseid").cast("bigint").alias("courseid"),
        F.col("orderid").cast("bigint").alias("orderid"),
        "coursename",
        C.text_to_decimal("discount").alias("discount"),
        C.text_to_decimal("sellmoney").alias("sellmoney"),
        C.text_timestamp("createtime").alias("createtime"),
        "dt", "dn",
    )


def load_json_log(log_lines: DataFrame, spec: specs.LogSpec, day: str | None = None, file_day: bool = False) -> DataFrame:
    """Any JSON dimension log by its spec (vip levels, websites, quiz snapshots...)."""
    return parse_log(log_lines, spec, day, file_day)
