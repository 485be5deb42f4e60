"""Column expressions for the separated wire format.

All of these are built from Spark's own functions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail import layout as L


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split a line into fields the way the wire format counts them.

    Every trailing separator is removed first, then the rest is split on the
    separator with empty fields kept in place.  An empty line gives [''].
    """
    trimmed = F.regexp_replace(col_(line), L.SEP + "+\\z", "")
    return F.split(trimmed, L.SEP, -1)


def kind_of(n_fields: Column | str) -> Column:
    """Record kind from the field count: search, click_a, click_b or malformed."""
    n = col_(n_fields)
    return (
        F.when(n == L.N_SEARCH, F.lit(L.KIND_SEARCH))
        .when(n == L.N_CLICK_A, F.lit(L.KIND_CLICK_A))
        .when(n == L.N_CLICK_B, F.lit(L.KIND_CLICK_B))
        .otherwise(F.lit(L.KIND_MALFORMED))
    )


def field(fields: Column | str, pos: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.get(col_(fields), F.lit(pos))


def payload(fields: Column | str, pos: int) -> Column:
    """A click payload field; the literal '-' means no value and becomes NULL."""
    v = field(fields, pos)
    return F.when(v == F.lit(L.MISSING), F.lit(None).cast("string")).otherwise(v)


#: Timestamps count microseconds in 64 bits.
LATEST_MS = 2.0**63 / 1000


def wire(c: Column | str) -> Column:
    """A value as written on the wire: NULL becomes '-'."""
    return F.coalesce(col_(c), F.lit(L.MISSING))


def join_fields(*cols: Column) -> Column:
    """Join columns with the separator.  Callers must pass non-null columns:
    concat_ws skips NULLs, which would shift every later field."""
    return F.concat_ws(L.SEP, *cols)


def time_value(c: Column | str) -> Column:
    """The integer of a time text (epoch ms), NULL unless it is base-10 digits within white space."""
    digits = F.regexp_extract(col_(c), r"^\s*([+-]?[0-9]+)\s*\z", 1)
    return digits.try_cast("bigint")


def plain_int(c: Column | str) -> Column:
    """The value of text that is a base-10 integer without sign or spaces, else NULL."""
    return F.regexp_extract(col_(c), r"^([0-9]+)\z", 1).try_cast("bigint")


def event_time(ms: Column | str) -> Column:
    """The timestamp of epoch milliseconds, NULL beyond what a timestamp can hold."""
    ms = col_(ms)
    return F.when(F.abs(ms.cast("double")) < LATEST_MS, F.timestamp_millis(ms))


def int_div(num: Column, divisor: int) -> Column:
    """64-bit integer division truncated toward zero, like Java's long division.

    n - n % d is an exact multiple of d (Spark's % keeps the dividend's sign), so the
    decimal division below is exact for every 64-bit value.
    """
    n = num.cast("bigint")
    return ((n - n % F.lit(divisor)).cast("decimal(20,0)") / F.lit(divisor)).cast("bigint")


def head_cutoff(lo: Column | str, hi: Column | str, divisor: int = 10) -> Column:
    """lo + (hi - lo) div divisor: the time closing the earliest 1/divisor of a span."""
    lo_, hi_ = col_(lo), col_(hi)
    return lo_ + int_div(hi_ - lo_, divisor)


def utc_text(ts: Column | str, fmt: str) -> Column:
    """Format a timestamp as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), fmt)


def batch_label(window_end: Column | str, *parts: Column) -> Column:
    """Folder label: the window end as yyyy_MM_dd_HH_mm_ss in UTC, then the parts, joined by '_'."""
    return F.concat_ws("_", utc_text(window_end, "yyyy_MM_dd_HH_mm_ss"), *[p.cast("string") for p in parts])


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(col_(ts).cast("timestamp"))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of the given length holding the timestamp."""
    us = F.unix_micros(col_(ts).cast("timestamp"))
    size = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))
