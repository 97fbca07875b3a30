"""Reading the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def latest_day(df: DataFrame, col: str = "dt") -> str | None:
    """The newest `yyyyMMdd` day of a table: the day a daily job runs for.

    One aggregate returning a single value; partial aggregation keeps it cheap.
    """
    row = df.agg(F.max(col).alias("d")).first()
    return None if row is None else row["d"]


def days(df: DataFrame, col: str = "dt") -> list[str]:
    """All days present, ascending (a calendar: at most one value per day)."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly one table's files, for `readStream`.

    A file stream source needs a folder or a glob; the bracket matches the
    table's own name only, whether the table is one file or a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
