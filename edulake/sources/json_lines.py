"""JSON-lines scan: accept lines that are JSON objects, type them by spec.

Each line is parsed once, as the first value of an object `{"v":<line>,"e":1}`.
A line is accepted when that object is strict JSON with exactly these two keys
and `v` is an object itself. So arrays, `null`, truncated text, single quotes,
`NaN`, a second object and any other text behind the first are rejected, and
white space around the object is allowed. The same test drives the loads and
the quarantine, so accepted and rejected lines of a log always add up to all of
its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.functions import columns as C
from edulake.sources.specs import LogSpec

CORRUPT = "_corrupt_record"
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false"}


def _wrapped(line: Column) -> Column:
    return F.concat(F.lit('{"v":'), line, F.lit(',"e":1}'))


def parsed_object(line: Column, keys: list[str]) -> Column:
    """A struct whose field `v` is the line with string fields (JSON numbers keep their text)."""
    fields = T.StructType([T.StructField(k, T.StringType()) for k in keys or ["_"]])
    schema = T.StructType([T.StructField("v", fields), T.StructField("e", T.IntegerType()), T.StructField(CORRUPT, T.StringType())])
    return F.from_json(_wrapped(line), schema, _OPTIONS)


def is_object(parsed: Column, line: Column) -> Column:
    """True when the line is one well-formed JSON object."""
    own_keys = F.json_object_keys(_wrapped(line)) == F.array(F.lit("v"), F.lit("e"))
    return parsed["v"].isNotNull() & parsed[CORRUPT].isNull() & own_keys


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _typed_sql(kind: str, raw: str) -> str:
    """SQL text of one typed field (see `specs` for the kinds)."""
    blank = f"({raw} IS NULL OR trim({raw}) = '')"
    if kind == "int":
        return f"CASE WHEN {blank} THEN 0L ELSE try_cast({raw} AS BIGINT) END"
    if kind == "text":
        return raw
    if kind == "dec1":
        return f"try_cast({raw} AS {C.SCORE_TYPE})"
    if kind == "dec1z":
        return f"CASE WHEN {blank} THEN CAST(0 AS {C.SCORE_TYPE}) ELSE try_cast({raw} AS {C.SCORE_TYPE}) END"
    if kind == "bigint":
        return f"try_cast({raw} AS BIGINT)"
    if kind == "money":
        return f"try_cast({raw} AS {C.MONEY_TYPE})"
    raise ValueError(f"unknown field kind {kind!r}")


def _field_sql(keys: tuple[str, ...], kind: str) -> str:
    raw = f"j.v.{_q(keys[-1])}"
    for key in reversed(keys[:-1]):
        raw = f"CASE WHEN array_contains(present_keys, '{key}') THEN j.v.{_q(key)} ELSE {raw} END"
    return _typed_sql(kind, raw)


def parse_log(lines: DataFrame, spec: LogSpec, day: str | None = None, file_day: bool = False) -> DataFrame:
    """Typed rows of one raw log: one row per accepted line, repeats kept.

    With `file_day`, `dt` is the day of the file instead of what the line says.

    `lines` has columns (logname, dt, line). `day` keeps only that file day; the
    filter is on plain columns, so it reaches the Parquet scan. The projection
    is built as SQL text, so a spec of any width is one call to the planner.
    """
    cond = F.col("logname") == spec.logname
    if day is not None:
        cond = cond & (F.col("dt") == day)
    keys = sorted({k for f in spec.fields for k in f.source_keys})
    multi = any(len(f.source_keys) > 1 for f in spec.fields)
    cols = [parsed_object(F.col("line"), keys).alias("j")]
    if multi:
        cols.append(F.json_object_keys("line").alias("present_keys"))
    parsed = lines.where(cond).select(*cols, "line", F.col("dt").alias("file_day")).where(is_object(F.col("j"), F.col("line")))
    sql = {f.name: _field_sql(f.source_keys, f.kind) for f in spec.fields} | ({"dt": "file_day"} if file_day else {})
    return parsed.selectExpr(*[f"{expression} AS {_q(name)}" for name, expression in sql.items()])


def json_rejects(lines: DataFrame, day: str | None = None, lognames: list[str] | None = None) -> DataFrame:
    """Every line that is not a JSON object, with its logname and day, repeats kept."""
    df = lines
    if day is not None:
        df = df.where(F.col("dt") == day)
    if lognames is not None:
        df = df.where(F.col("logname").isin(lognames))
    return df.where(~F.coalesce(is_object(parsed_object(F.col("line"), []), F.col("line")), F.lit(False))).select(
        "logname", "dt", "line"
    )


def line_counts(lines: DataFrame, day: str | None = None, lognames: list[str] | None = None) -> DataFrame:
    """Per logname: lines read and lines rejected, in one pass."""
    df = lines
    if day is not None:
        df = df.where(F.col("dt") == day)
    if lognames is not None:
        df = df.where(F.col("logname").isin(lognames))
    ok = F.coalesce(is_object(parsed_object(F.col("line"), []), F.col("line")), F.lit(False))
    return df.groupBy("logname").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~ok).alias("rows_rejected"),
    )
