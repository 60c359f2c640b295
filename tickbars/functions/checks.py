"""Strict tick-line checks as column expressions.

Each check yields a verdict per line without failing, so the same
expressions serve three uses: a per-line report, a quarantine split and a
guard that fails the job on the first bad line (``operators.guards``).

CSV lines are split at every comma with no quoting or trimming.  JSON lines
must be one object; numbers may come as JSON numbers or numeric strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.times import ISO_TIME_FORMAT, ISO_TIME_SHAPE, TICK_TIME_FORMAT, TICK_TIME_SHAPE, parse_tick_time

# Standard JSON only: no single-quoted strings, no NaN or Infinity literals.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Columns that the jobs read, add or write, which no instrument column may be named like.
RESERVED = frozenset(
    "timestamp ts ask bid volume open high low close bar_start file_name line_no line split_start split_row reason kind".split()
)

# Tick fields in file order; the optional instrument field comes last.
TICK_FIELDS = ("timestamp", "ask", "bid", "volume")
NUMBER_FIELDS = ("ask", "bid", "volume")

# Reason codes, in the order the checks run.
FIELD_COUNT = "field_count"
NOT_JSON = "not_json"
TIMESTAMP = "timestamp"
SYMBOL_MISSING = "symbol_missing"


def number(text: Column) -> Column:
    """Text to DOUBLE, NULL when it is not a number (empty, quoted, ``N/A``, ``1,08``, ``1.0.5``)."""
    return text.try_cast("double")


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failed check, or NULL when all pass.

    ``checks`` pairs a reason with a BOOLEAN column that is true when the
    check passes.
    """
    out = F.lit(None).cast("string")
    for reason, ok in reversed(list(checks)):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def csv_fields(line: Column, n_fields: int) -> tuple[Column, list[Column]]:
    """(field count, first ``n_fields`` fields) of a comma-split line."""
    parts = F.split(line, ",", -1)
    return F.size(parts), [F.get(parts, i) for i in range(n_fields)]


def check_instrument(name: str | None) -> None:
    """Refuse an instrument column named like another input or output column of the tick and bar jobs."""
    if name in RESERVED:
        raise ValueError(f"instrument column {name!r} clashes with another column of the job")


def tick_time(text: Column, source_tz: str = "UTC", time_format: str | None = None) -> Column:
    """Parsed tick time or NULL; see ``times.parse_tick_time``.

    ``time_format`` is ``None`` for tick form, ``iso`` for text like
    ``2024-03-04T17:00:00.123Z``, or any pattern of Spark's ``to_timestamp``.
    """
    if time_format is None:
        return parse_tick_time(text, TICK_TIME_FORMAT, source_tz, TICK_TIME_SHAPE)
    if time_format == "iso":
        return parse_tick_time(text, ISO_TIME_FORMAT, source_tz, ISO_TIME_SHAPE)
    return parse_tick_time(text, time_format, source_tz, None)


def json_object(line: Column, fields: str) -> Column:
    """The line's ``fields`` as a STRUCT, NULL unless it is exactly one object in standard JSON.

    The line is parsed once, as the only element of a list inside a wrapping
    object.  Anything beside the object adds an element or breaks the wrapper,
    whose last key then stays unread.
    """
    wrapped = F.concat(F.lit('{"line":['), line, F.lit('],"end":1}'))
    parsed = F.from_json(wrapped, f"line array<struct<{fields}>>, `end` int", STRICT_JSON)
    return F.transform(F.array(parsed), lambda p: F.when((p["end"] == 1) & (F.size(p["line"]) == 1), p["line"][0]))[0]
