"""Column expressions shared by the loads, wide tables, reports and streams.

Everything here builds a `pyspark.sql.Column` from built-in functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date written into the `end_time` of an open history version.
OPEN_END = "9999-12-31"

# Registration source codes of the batch registration log, in code order.
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REGSOURCE_OTHER = "other"

# Platform codes of the registration topic (a different map from the batch one).
PLATFORM_NAMES = {"1": "PC", "2": "APP"}
PLATFORM_OTHER = "Other"

# Decimal types of the detail layer.
SCORE_TYPE = "decimal(4,1)"
MONEY_TYPE = "decimal(18,4)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_int(raw: str | Column) -> Column:
    """Integer field of a JSON log: a number or digit text.

    Absent, null or blank gives 0 (a missing key joins as id 0); any other text
    that is not an integer gives NULL instead of failing the load.
    """
    raw = _c(raw)
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), F.lit(0).cast("bigint"))
        .otherwise(raw.try_cast("bigint"))
    )


def id_or_zero(col: str | Column) -> Column:
    """Typed id column: NULL becomes 0, the missing key of the detail layer."""
    return F.coalesce(_c(col).cast("bigint"), F.lit(0).cast("bigint"))


def text_to_bigint(raw: str | Column) -> Column:
    """Integer text to bigint; anything unparsable (or absent) gives NULL."""
    return _c(raw).try_cast("bigint")


def text_to_decimal(raw: str | Column, dtype: str = MONEY_TYPE) -> Column:
    """Decimal text to a decimal; unparsable text gives NULL.

    The cast rounds half-up to the scale of `dtype` (2.25 to 2.3 at scale 1).
    """
    return _c(raw).try_cast(dtype)


def score_or_zero(raw: str | Column) -> Column:
    """Score of a question: absent or blank is 0.0, non-numeric NULL."""
    raw = _c(raw)
    return F.when(raw.isNull() | (F.trim(raw) == ""), F.lit(0).cast(SCORE_TYPE)).otherwise(
        raw.try_cast(SCORE_TYPE)
    )


def text_timestamp(raw: str | Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text read in the session time zone (UTC); bad text NULL."""
    return F.try_to_timestamp(_c(raw), F.lit("yyyy-MM-dd HH:mm:ss"))


def mask_name(col: str | Column) -> Column:
    """First character as stored (a leading space counts) followed by `xx`."""
    col = _c(col)
    return F.when(col.isNull() | (F.length(col) == 0), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(col, 1, 1), F.lit("xx"))
    )


def mask_password(col: str | Column) -> Column:
    """Passwords are never kept: always six asterisks."""
    return F.lit("******")


def mask_phone(col: str | Column) -> Column:
    """Characters 1-3, five asterisks, characters 8-11; short or NULL gives NULL."""
    col = _c(col)
    return F.when(col.isNull() | (F.length(col) < 11), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(col, 1, 3), F.lit("*****"), F.substring(col, 8, 4))
    )


def decode(col: str | Column, mapping: dict[str, str], default: str) -> Column:
    """Exact-match code lookup with a default for anything else, NULL included."""
    col = _c(col)
    expr = None
    for code, name in mapping.items():
        expr = (F.when(col == code, name) if expr is None else expr.when(col == code, name))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def regsource_name(col: str | Column) -> Column:
    return decode(col, REGSOURCE_NAMES, REGSOURCE_OTHER)


def platform_name(col: str | Column) -> Column:
    return decode(col, PLATFORM_NAMES, PLATFORM_OTHER)


def history_date(dt: str | Column) -> Column:
    """Partition day `yyyyMMdd` as the history date `yyyy-MM-dd`."""
    return F.date_format(F.to_date(_c(dt), "yyyyMMdd"), "yyyy-MM-dd")


def utc_day(time: str | Column) -> Column:
    """The UTC day of a timestamp as `yyyyMMdd`, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_c(time)) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def half_up_ratio(num: str | Column, den: str | Column, scale: int, dtype: str) -> Column:
    """num / den rounded half-up (away from zero) to `scale` places, exactly.

    Integer arithmetic avoids the double rounding of a decimal mean followed by
    a second round. `num` and `den` must be integral; den > 0.
    """
    num, den = _c(num), _c(den)
    factor = 10 ** scale
    mag = F.abs(num).cast("decimal(38,0)") * factor
    doubled, whole = (mag * 2 + den).cast("decimal(38,0)"), (den * 2).cast("decimal(38,0)")
    units = ((doubled - doubled % whole) / whole).cast("decimal(38,0)")
    signed = F.when(num < 0, -units).otherwise(units)
    return (signed.cast("decimal(38,0)") / F.lit(factor)).cast(dtype)


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer division truncated toward zero, as SQL `div` (exact for longs)."""
    num, den = _c(num), _c(den)
    return ((num - num % den) / den).cast("bigint")


def wall_seconds(ts: str | Column, te: str | Column) -> Column:
    """Wall-clock seconds of a play: (te - ts) / 1000, truncated toward zero."""
    return int_div(_c(te) - _c(ts), F.lit(1000))


def percent_text(num: str | Column, den: str | Column) -> Column:
    """Whole percent, half-even, with thousands separators; `0%` when den is 0."""
    num, den = _c(num), _c(den)
    pct = F.bround(num.cast("double") / den.cast("double") * 100, 0)
    return F.when(den.isNull() | (den == 0), F.lit("0%")).otherwise(
        F.concat(F.format_number(pct, 0), F.lit("%"))
    )


def ipv4_to_long(ip: str | Column) -> Column:
    """Dotted IPv4 text a.b.c.d (each part 0-255) as a*2^24 + b*2^16 + c*2^8 + d.

    Anything else (NULL, empty, `unknown`, five parts, 256) gives NULL.
    """
    ip = _c(ip)
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    ok = ip.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * F.lit(16777216) + octets[1] * F.lit(65536) + octets[2] * F.lit(256) + octets[3]
    return F.when(ok, value)
