"""What every job shares: its input folder, its warehouse and its day."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.plans import detail
from edulake.sinks.warehouse import Warehouse
from edulake.sources import specs
from edulake.sources.tables import latest_day, read_table


class Inputs:
    """The raw tables of one data folder, read lazily, plus their detail forms."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The raw table, read once per job (one footer read, one file listing)."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    @property
    def log_lines(self) -> DataFrame:
        return self.raw("log_lines")

    def log(self, spec: specs.LogSpec, day: str | None = None, lines: DataFrame | None = None, file_day: bool = False) -> DataFrame:
        return detail.load_json_log(self.log_lines if lines is None else lines, spec, day, file_day)

    def catalog_lines(self, lognames: list[str], day: str | None = None) -> DataFrame:
        """The raw lines of some catalog logs (of one day), kept in memory.

        The catalog logs describe courses, papers and questions; they do not
        grow with the learner data, so holding one day of them is cheap, and
        every snapshot of the day is then parsed from memory instead of
        rescanning the log table once per snapshot.
        """
        df = self.log_lines.where(F.col("logname").isin(lognames))
        if day is not None:
            df = df.where(F.col("dt") == day)
        return df.persist()

    # typed detail forms of the fact logs
    @property
    def members(self) -> DataFrame:
        return detail.load_member(self.raw("member_log"))

    @property
    def regtypes(self) -> DataFrame:
        return detail.load_member_regtype(self.raw("member_regtype_log"))

    @property
    def member_payments(self) -> DataFrame:
        return detail.load_member_payment(self.raw("member_pay_log"))

    @property
    def answers(self) -> DataFrame:
        return detail.load_qz_answer(self.raw("qz_answer_log"))

    @property
    def course_payments(self) -> DataFrame:
        return detail.load_course_pay(self.raw("course_pay_log"))

    @property
    def cart_lines(self) -> DataFrame:
        return detail.load_course_shopping_cart(self.raw("course_cart_log"))

    @cached_property
    def member_day(self) -> str:
        """Default day of the member jobs: the newest day of the member log."""
        return latest_day(self.raw("member_log"))

    @cached_property
    def quiz_day(self) -> str:
        """Default day of the quiz jobs: the newest day of the answer log."""
        return latest_day(self.raw("qz_answer_log"))

    @cached_property
    def sales_day(self) -> str:
        """Default day of the sales jobs: the newest day of the cart log."""
        return latest_day(self.raw("course_cart_log"))


def context(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    return Inputs(spark, data_dir), Warehouse.for_inputs(spark, data_dir)
