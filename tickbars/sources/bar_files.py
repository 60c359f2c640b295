"""Bar lines (one-minute bar exports) to typed bars, with a verdict per line.

CSV: ``timestamp,open,high,low,close,volume,instrument`` with the bar start
as ``yyyy-MM-dd HH:mm:ss`` UTC.  JSON lines: one object with the same keys,
the instrument under ``symbol`` by default.  Output columns:
``bar_start TIMESTAMP, open, high, low, close, volume DOUBLE,
<instrument> STRING`` plus ``reason`` (NULL when well formed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.checks import (
    FIELD_COUNT,
    NOT_JSON,
    SYMBOL_MISSING,
    check_instrument,
    csv_fields,
    first_failure,
    json_object,
    number,
)

BAR_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PRICE_FIELDS = ("open", "high", "low", "close")
REASON = "reason"


def _bar_time(text: Column) -> Column:
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit(BAR_TIME_FORMAT + " VV"))
    return F.when(text.rlike(BAR_TIME_SHAPE), parsed)


def _typed(texts: dict[str, Column]) -> tuple[dict[str, Column], list[tuple[str, Column]]]:
    start = _bar_time(texts["timestamp"])
    values = {k: number(texts[k]) for k in (*PRICE_FIELDS, "volume")}
    # a volume is summed up and then made whole, so it has to be finite
    values["volume"] = F.when(F.abs(values["volume"]) < float("inf"), values["volume"])
    checks = [("timestamp", start.isNotNull()), *((k, v.isNotNull()) for k, v in values.items())]
    return {"bar_start": start, **values}, checks


def csv_bars(lines: DataFrame, instrument: str | None = "symbol") -> DataFrame:
    """Parse headerless bar CSV lines; without ``instrument`` they have no seventh field."""
    names = ["timestamp", *PRICE_FIELDS, "volume", *([instrument] if instrument else [])]
    count, fields = csv_fields(F.col("line"), len(names))
    texts = dict(zip(names, fields))
    typed, checks = _typed(texts)
    typed |= {instrument: texts[instrument]} if instrument else {}
    typed[REASON] = first_failure([(FIELD_COUNT, count == F.lit(len(names))), *checks])
    return lines.withColumns(typed)


def json_bars(lines: DataFrame, instrument: str | None = "symbol") -> DataFrame:
    """Parse JSON-lines bars; numbers may be JSON numbers or numeric strings.

    A null instrument is a series of its own, a missing one is a fault.
    """
    keys = ["timestamp", *PRICE_FIELDS, "volume"]
    fields = [f"`{k}`:string" for k in keys] + ([f"`{instrument}`:variant"] if instrument else [])
    tmp = "_bar_json"
    df = lines.withColumn(tmp, json_object(F.col("line"), ", ".join(fields)))
    typed, checks = _typed({k: F.col(f"{tmp}.`{k}`") for k in keys})
    if instrument:
        value = F.col(f"{tmp}.`{instrument}`")
        typed[instrument] = F.variant_get(value, "$", "string")
        checks.append((SYMBOL_MISSING, value.isNotNull()))
    typed[REASON] = first_failure([(NOT_JSON, F.col(tmp).isNotNull()), *checks])
    return df.withColumns(typed).drop(tmp)


def parse_bars(lines: DataFrame, file_type: str, instrument: str | None = "symbol") -> DataFrame:
    check_instrument(instrument)
    if file_type == "csv":
        return csv_bars(lines, instrument)
    if file_type == "json":
        return json_bars(lines, instrument)
    raise ValueError(f"input file type must be csv or json, got {file_type!r}")
