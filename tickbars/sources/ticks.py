"""Tick lines to typed ticks, with a verdict per line.

Both parsers keep every input column (file, position, line) and add
``ts TIMESTAMP, ask, bid, volume DOUBLE[, instrument STRING]`` and
``reason`` (NULL when the line is valid, else the first failed check).
Invalid lines keep NULL or partial values; use ``operators.guards`` to fail
the job, split a quarantine, or report verdicts.

CSV: headerless, ``time,ask,bid,volume[,instrument]``, split at every comma
with no quoting or trimming; the field count must match exactly.

JSON lines: one object per line, keys in any order, extra keys ignored.
``ask``, ``bid``, ``volume`` are JSON numbers or numeric strings; ``timestamp``
is a string.  A missing instrument key is invalid while a JSON null
instrument is a series of its own; the instrument is read as a VARIANT
so the two can be told apart in one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.checks import (
    FIELD_COUNT,
    NOT_JSON,
    NUMBER_FIELDS,
    SYMBOL_MISSING,
    TIMESTAMP,
    check_instrument,
    first_failure,
    json_object,
    number,
    tick_time,
)

REASON = "reason"
_SPLIT = "_fields"


def csv_ticks(
    lines: DataFrame, instrument: str | None = None, source_tz: str = "UTC", time_format: str | None = None
) -> DataFrame:
    """Parse headerless CSV tick lines; ``instrument`` names a fifth field.

    The parse is staged (split once, parse each field once, then the checks
    over the parsed values) so no expression is evaluated twice per line.
    """
    check_instrument(instrument)
    n = 5 if instrument else 4
    parts = F.col(_SPLIT)
    staged = lines.withColumn(_SPLIT, F.split(F.col("line"), ",", -1))
    fields = {"_n": F.size(parts), "ts": tick_time(F.get(parts, 0), source_tz, time_format)}
    fields.update({name: number(F.get(parts, i + 1)) for i, name in enumerate(NUMBER_FIELDS)})
    if instrument:
        fields[instrument] = F.get(parts, 4)
    staged = staged.withColumns(fields)
    checks = [(FIELD_COUNT, F.col("_n") == F.lit(n)), (TIMESTAMP, F.col("ts").isNotNull())]
    checks += [(name, F.col(name).isNotNull()) for name in NUMBER_FIELDS]
    return staged.withColumn(REASON, first_failure(checks)).drop(_SPLIT, "_n")


def json_ticks(
    lines: DataFrame, instrument: str | None = None, source_tz: str = "UTC", time_format: str | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Parse JSON-lines ticks; ``instrument`` names the key of the series.

    Keys in ``extra`` come along as text, NULL where absent.
    """
    check_instrument(instrument)
    fields = ["`timestamp`:string", "ask:string", "bid:string", "volume:string", *(f"`{k}`:string" for k in extra)]
    if instrument:
        fields.append(f"`{instrument}`:variant")
    tmp = "_tick_json"
    staged = lines.withColumn(tmp, json_object(F.col("line"), ", ".join(fields)))

    def j(key: str):
        return F.col(f"{tmp}.`{key}`")

    typed = {
        "_obj": F.col(tmp).isNotNull(),
        "ts": tick_time(j("timestamp"), source_tz, time_format),
        **{name: number(j(name)) for name in NUMBER_FIELDS},
        **{k: j(k) for k in extra},
    }
    if instrument:
        typed["_has_symbol"] = j(instrument).isNotNull()
        typed[instrument] = F.variant_get(j(instrument), "$", "string")
    staged = staged.withColumns(typed).drop(tmp)
    checks = [(NOT_JSON, F.col("_obj")), (TIMESTAMP, F.col("ts").isNotNull())]
    checks += [(name, F.col(name).isNotNull()) for name in NUMBER_FIELDS]
    if instrument:
        checks.append((SYMBOL_MISSING, F.col("_has_symbol")))
    return staged.withColumn(REASON, first_failure(checks)).drop("_obj", "_has_symbol")


def parse_ticks(
    lines: DataFrame, file_type: str, instrument: str | None = None, source_tz: str = "UTC", time_format: str | None = None
) -> DataFrame:
    """Dispatch on ``file_type`` (``csv`` or ``json``)."""
    if file_type == "csv":
        return csv_ticks(lines, instrument, source_tz, time_format)
    if file_type == "json":
        return json_ticks(lines, instrument, source_tz, time_format)
    raise ValueError(f"input file type must be csv or json, got {file_type!r}")
