"""Parsing event times that arrive as text in more than one format.

Parsing is strict and independent of the session time zone: the text is
split into its fields by pattern and the fields are assembled with
``try_make_timestamp_ntz`` (a wall-clock value, exactly as written) or
``try_make_timestamp(..., 'UTC')`` (an instant for event-time watermarks).
Going through a zone-aware parse instead would move times that fall into a
daylight-saving gap of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wire formats, tried in order: 'yyyy-MM-dd HH:mm:ss', then ISO-8601
# with milliseconds and a literal 'Z' (the wall-clock time is kept, no zone shift).
WIRE_TIME_FORMATS = {
    "plain": r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)()\z",
    "iso_millis": r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)\.(\d{3})Z\z",
}
DEFAULT_FORMATS = ["plain", "iso_millis"]


def _fields(c: Column, pattern: str) -> tuple[Column, ...]:
    """Year, month, day, hour, minute and seconds (with fraction) of ``c``; null when it does not match."""
    ok = c.rlike(pattern)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(c, pattern, i).cast("int"))

    frac = F.regexp_extract(c, pattern, 7)
    secs = F.when(ok, F.concat(F.regexp_extract(c, pattern, 6), F.lit("."),
                               F.when(frac == "", F.lit("0")).otherwise(frac)).cast("decimal(8,6)"))
    return part(1), part(2), part(3), part(4), part(5), secs


def parse_wall_clock(col: Column | str, formats: list[str] | None = None) -> Column:
    """First format in ``formats`` that fits, as a zone-less timestamp; null if none does."""
    c = F.col(col) if isinstance(col, str) else col
    tries = [F.try_make_timestamp_ntz(*_fields(c, WIRE_TIME_FORMATS[f])) for f in (formats or DEFAULT_FORMATS)]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def parse_time(col: Column | str, formats: list[str] | None = None) -> Column:
    """Same parse as an instant (wall clock read as UTC) for event-time watermarks."""
    c = F.col(col) if isinstance(col, str) else col
    utc = F.lit("UTC")
    tries = [F.try_make_timestamp(*_fields(c, WIRE_TIME_FORMATS[f]), timezone=utc)
             for f in (formats or DEFAULT_FORMATS)]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def ntz_lit(value) -> Column:
    """A zone-less timestamp literal holding exactly the wall-clock ``value``."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, on wall-clock values (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def lit_like(df, col: str, value) -> Column:
    """Literal ``value`` typed like ``df[col]``.

    Comparing a zone-less timestamp column with a zone-aware literal makes
    Spark cast the column, which blocks scan pushdown; a literal of the
    column's own type keeps the comparison a pushed filter.
    """
    from pyspark.sql import types as T

    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType) and hasattr(value, "isoformat") and hasattr(value, "hour"):
        return ntz_lit(value)
    return F.lit(value).cast(dtype)
