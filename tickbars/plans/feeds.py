"""Bar jobs over feeds that differ in time format, spelling or shape, with bad lines quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.times import format_time
from tickbars.operators.bars import BAR_VALUES, ohlcv, rebar
from tickbars.plans.bar_lines import BAR_SCHEMA, as_text, check_width, strict_bar_lines
from tickbars.plans.common import output_folder, read_table
from tickbars.plans.sql_parts import csv_tick_lines, json_tick_lines, tick_bars
from tickbars.plans.tick_lines import BAR_TEXT_SCHEMA, WIDTH, read_landed, split_lines, strict_bars
from tickbars.sinks.bars import bar_text_frame, write_json_lines
from tickbars.sources.bar_files import json_bars
from tickbars.sources.lines import line_order, read_lines
from tickbars.sources.ticks import csv_ticks, json_ticks

_PLACE = ["file_name", "line_no"]


def _landed(spark: SparkSession, parsed: DataFrame, out: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the valid lines; ``<out>/landed`` holds them and, apart from them, the quarantined lines."""
    valid, _ = split_lines(parsed, f"{out}/landed", columns)
    return read_landed(spark, valid, parsed.select(*columns).schema)


def iso_ticks_to_mid_bars(spark: SparkSession, folder: str) -> DataFrame:
    """ISO-stamped JSON ticks to 300 s bars of the mid price per pair.

    Writes the typed ticks, the quarantined lines and the bars.
    """
    parsed = json_ticks(read_table(spark, folder, "iso_json_lines"), "pair", time_format="iso", extra=("desk",))
    out = output_folder(spark, "iso_ticks_to_mid_bars")
    ticks = _landed(spark, parsed, out, [*_PLACE, "ts", "ask", "bid", "volume", "pair", "desk"])
    ticks.drop(*_PLACE).write.parquet(f"{out}/ticks")
    bars = ohlcv(ticks, WIDTH, price="mid", instrument="pair", seq=_PLACE)
    write_json_lines(bar_text_frame(bars, instrument="pair"), f"{out}/bars")
    return spark.read.schema(BAR_TEXT_SCHEMA + ", pair string").json(f"{out}/bars")


def rebar_json_bars_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bar JSON lines to hourly bars per symbol; malformed lines go to a quarantine table."""
    check_width(3600)
    out = output_folder(spark, "rebar_json_bars_quarantine")
    parsed = json_bars(read_table(spark, folder, "bar_feed_json_lines"), "symbol")
    bars = _landed(spark, parsed, out, [*_PLACE, "bar_start", *BAR_VALUES, "symbol"])
    wide = rebar(bars, 3600, from_width=60, instrument="symbol", seq=_PLACE)
    write_json_lines(as_text(wide), f"{out}/bars")
    return spark.read.schema(BAR_SCHEMA).json(f"{out}/bars")


def rebar_one_series_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars without an instrument, written as CSV and as JSON lines, each rolled up to hours."""
    check_width(3600)
    out = output_folder(spark, "rebar_one_series_bars")
    write_json_lines(strict_bars(read_table(spark, folder, "pair_csv_lines"), "csv", width=60), f"{out}/json")
    spark.read.schema(BAR_TEXT_SCHEMA).json(f"{out}/json").write.csv(f"{out}/csv")
    parts = []
    for file_type in ("csv", "json"):
        lines = read_lines(spark, f"{out}/{file_type}", numbered=False)
        wide = rebar(strict_bar_lines(lines, file_type, None), 3600, from_width=60, seq=line_order(lines))
        parts.append(as_text(wide, None).select(F.lit(file_type).alias("file_type"), "*"))
    return parts[0].unionAll(parts[1])


def consolidated_feed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One table of 300 s bars from venue CSV feeds, the JSON capture and the GBPUSD export.

    Instruments meet however a source spells them: slashes and outer spaces
    are dropped and letters are upper case.
    """
    symbol = F.upper(F.trim(F.replace(F.col("symbol"), F.lit("/"), F.lit(""))))
    sources = [
        csv_ticks(read_table(spark, folder, "feed_csv_lines"), "symbol"),
        json_ticks(read_table(spark, folder, "feed_json_lines"), "symbol"),
        csv_ticks(read_table(spark, folder, "pair_csv_lines")).withColumn("symbol", F.lit("GBPUSD")),
    ]
    columns = [*_PLACE, "line", "ts", "ask", "reason", symbol.alias("instrument")]
    first, *more = (s.select(*columns) for s in sources)
    for other in more:
        first = first.unionAll(other)
    ticks = _landed(spark, first, output_folder(spark, "consolidated_feed_bars"), [*_PLACE, "ts", "ask", "instrument"])
    bars = ohlcv(ticks, WIDTH, instrument="instrument", seq=_PLACE)
    return bars.select(format_time("bar_start").alias("timestamp"), *BAR_VALUES, "instrument")


# Result SQL: the same result stated in DuckDB SQL (tables as views under their names) -----------------

_ALL_TICKS = " UNION ALL ".join(
    f"SELECT {symbol} AS symbol, file_name, line_no, us, ask AS price FROM ({lines}) WHERE reason IS NULL"
    for symbol, lines in (
        ("symbol", csv_tick_lines("feed_csv_lines", 5)),
        ("symbol", json_tick_lines("feed_json_lines", "symbol")),
        ("'GBPUSD'", csv_tick_lines("pair_csv_lines", 4)),
    )
)
CONSOLIDATED_BARS_SQL = (
    "SELECT strftime(bar_start, '%Y-%m-%d %H:%M:%S') AS timestamp, open, high, low, close, volume, instrument FROM ("
    + tick_bars(f"SELECT *, upper(trim(replace(symbol, '/', ''))) AS instrument FROM ({_ALL_TICKS})", WIDTH, "price", "instrument", "file_name, line_no")
    + ")"
)
