"""Time parsing, epoch bucketing and formatting as Spark column expressions.

Bars are epoch aligned: a bucket of width ``w`` seconds starts at a whole
multiple of ``w`` seconds since 1970-01-01 00:00 UTC, and times before 1970
floor downward.  All arithmetic runs on microseconds (``unix_micros``) so it
stays exact, integral and inside whole-stage code generation.

Formatting (``format_time``) follows the session time zone, so jobs pin the
session to UTC with ``use_utc``.  Parsing names its zone explicitly and does
not depend on the session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Tick time text: date, one space, time and 1 to 6 fraction digits
# ("20240304 0930152" is 09:30:15.2).
TICK_TIME_FORMAT = "yyyyMMdd HHmmssSSSSSS"
TICK_TIME_SHAPE = r"^[0-9]{8} [0-9]{7,12}$"
# ISO tick times in UTC with 1 to 6 fraction digits.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]'Z'"
ISO_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"
# Bar label text.
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MICROS = 1_000_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps print as UTC text."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def width_micros(width_seconds: float) -> int:
    """Bar width in microseconds; refuses zero, negative or sub-microsecond widths."""
    if isinstance(width_seconds, bool) or not isinstance(width_seconds, (int, float)):
        raise TypeError(f"bar width must be a number of seconds, got {width_seconds!r}")
    w_us = round(width_seconds * MICROS)
    if width_seconds <= 0 or w_us <= 0:
        raise ValueError(f"bar width must be positive, got {width_seconds!r}")
    if abs(w_us - width_seconds * MICROS) > 1e-6 * max(1.0, abs(width_seconds * MICROS)):
        raise ValueError(f"bar width must be a whole number of microseconds, got {width_seconds!r}")
    return int(w_us)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tick_time(
    text: str | Column,
    fmt: str = TICK_TIME_FORMAT,
    source_tz: str = "UTC",
    shape: str | None = TICK_TIME_SHAPE,
) -> Column:
    """Parse tick time text to a TIMESTAMP, or NULL when it is not a real instant.

    ``source_tz`` names the zone of the wall-clock text (default UTC).  Local
    times in a daylight-saving gap move forward by the gap, as java.time does.
    ``shape`` is an optional regular expression the raw text must match first;
    the default demands exactly one space and 1 to 6 fraction digits.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" " + source_tz)), F.lit(fmt + " VV"))
    if shape is not None:
        parsed = F.when(t.rlike(shape), parsed)
    return parsed


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(_col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch as DOUBLE (fractional below one second)."""
    return epoch_micros(ts) / F.lit(float(MICROS))


def event_time(seconds: str | Column) -> Column:
    """TIMESTAMP from epoch seconds, to the nearest microsecond; the column that makes a row's event time."""
    return F.timestamp_micros(F.round(_col(seconds) * F.lit(MICROS)).cast("bigint"))


def bucket_start_micros(ts: str | Column, width_seconds: float) -> Column:
    """Epoch microseconds of the start of the ``width_seconds`` bucket holding ``ts``."""
    w_us = width_micros(width_seconds)
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(w_us))


def bucket_index(ts: str | Column, width_seconds: float) -> Column:
    """floor(epoch time / width) as BIGINT, flooring downward before 1970."""
    w_us = width_micros(width_seconds)
    return (bucket_start_micros(ts, width_seconds) / F.lit(w_us)).cast("bigint")


def bucket_start(index: str | Column, width_seconds: float) -> Column:
    """TIMESTAMP of bucket ``index`` for the same width as ``bucket_index``."""
    w_us = width_micros(width_seconds)
    return F.timestamp_micros(_col(index) * F.lit(w_us))


def floor_time(ts: str | Column, width_seconds: float) -> Column:
    """``ts`` floored to its epoch-aligned bucket start, as TIMESTAMP."""
    return F.timestamp_micros(bucket_start_micros(ts, width_seconds))


def format_time(ts: str | Column, fmt: str = BAR_TIME_FORMAT) -> Column:
    """TIMESTAMP to text in the session zone (UTC in every job of this package)."""
    return F.date_format(_col(ts), fmt)
