"""Roll-ups of stored one-minute bar lines (``file_name, line_no, line``).

Input bars are 60 s wide.  A new width must be a positive whole multiple of
60 s; the check runs before anything is read.  A malformed line fails the
job.  Ties between bars with equal start go to the first line in
(file_name, line_no) order.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.times import format_time, width_micros
from tickbars.operators.bars import BAR_VALUES, rebar, wider_bars
from tickbars.operators.guards import require_valid
from tickbars.plans.common import output_folder, read_table
from tickbars.plans.sql_parts import bar_csv_lines, bar_json_lines, rebar_sql
from tickbars.sinks.bars import write_json_lines
from tickbars.sources.bar_files import parse_bars
from tickbars.sources.lines import line_order

INPUT_WIDTH = 60
INSTRUMENT = "symbol"
BAR_SCHEMA = "timestamp string, open double, high double, low double, close double, volume bigint, symbol string"


def check_width(width: float, from_width: float = INPUT_WIDTH) -> None:
    if width_micros(width) % width_micros(from_width) != 0:
        raise ValueError(f"bar width {width} s is not a whole multiple of the input width {from_width} s")


def strict_bar_lines(lines: DataFrame, file_type: str, instrument: str | None = INSTRUMENT) -> DataFrame:
    parsed = parse_bars(lines, file_type, instrument)
    return require_valid(parsed, ["bar_start", "open", "high", "low", "close", "volume"])


def rolled(lines: DataFrame, file_type: str, width: float) -> DataFrame:
    """Typed wider bars (``symbol, bar_start, open, high, low, close, volume``)."""
    check_width(width)
    bars = strict_bar_lines(lines, file_type)
    return rebar(bars, width, from_width=INPUT_WIDTH, instrument=INSTRUMENT, seq=line_order(lines))


def as_text(bars: DataFrame, instrument: str | None = INSTRUMENT) -> DataFrame:
    return bars.select(format_time("bar_start").alias("timestamp"), *BAR_VALUES, *([instrument] if instrument else []))


def rebar_to_files(spark: SparkSession, lines: DataFrame, file_type: str, width: float, name: str) -> DataFrame:
    out = output_folder(spark, name)
    write_json_lines(as_text(rolled(lines, file_type, width)), out)
    return spark.read.schema(BAR_SCHEMA).json(out)


def rebar_csv_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bar CSV lines rolled up to 5-minute bars per instrument, written as files."""
    check_width(300)
    return rebar_to_files(spark, read_table(spark, folder, "bar_csv_lines"), "csv", 300, "rebar_csv_bars")


def rebar_json_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bar JSON lines rolled up to hourly bars per instrument, written as files."""
    check_width(3600)
    return rebar_to_files(spark, read_table(spark, folder, "bar_json_lines"), "json", 3600, "rebar_json_bars")


def multi_level(lines: DataFrame, file_type: str, widths: Sequence[float]) -> DataFrame:
    """Wider bars at several widths: lines are parsed and rolled up once, to the greatest width dividing all."""
    for w in widths:
        check_width(w)
    narrow = rolled(lines, file_type, gcd(*map(width_micros, widths)) / 1e6)
    wide = wider_bars(narrow, widths, instrument=INSTRUMENT)
    return wide.select("width_seconds", format_time("bar_start").alias("timestamp"), *BAR_VALUES, INSTRUMENT)


def rebar_multi_level(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bar CSV lines rolled up to 5-minute, hourly and daily bars in one job."""
    return multi_level(read_table(spark, folder, "bar_csv_lines"), "csv", [300, 3600, 86400])


# Result SQL: the same result stated in DuckDB SQL (tables as views under their names) -----------------

_CSV_BARS = bar_csv_lines("bar_csv_lines")
FIVE_MINUTE_FROM_CSV_BARS_SQL = rebar_sql(_CSV_BARS, 300)
HOURLY_FROM_JSON_BARS_SQL = rebar_sql(bar_json_lines("bar_json_lines"), 3600)
MULTI_LEVEL_FROM_CSV_BARS_SQL = " UNION ALL ".join(
    f"SELECT CAST({w} AS BIGINT) AS width_seconds, * FROM ({rebar_sql(_CSV_BARS, w)})" for w in (300, 3600, 86400)
)
