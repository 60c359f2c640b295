"""Jobs over stored tick-line tables (``file_name, line_no, line``).

A line table is a set of text files held as rows: a file is all rows with
one ``file_name``, in ``line_no`` order.  The jobs here are the tick-file
jobs of ``files_job`` run on such tables: strict bar jobs, landing typed tick
tables, per-line verdicts, quarantine splits and quality reports.

Ties between equal tick times go to the first line in (file_name, line_no)
order at both ends of a bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.functions.times import format_time
from tickbars.operators.bars import BAR_VALUES, ohlcv
from tickbars.operators.guards import require_valid, valid_rows, verdicts
from tickbars.plans.common import output_folder, read_table
from tickbars.plans.sql_parts import csv_tick_lines, json_tick_lines, tick_bars
from tickbars.sinks.bars import bar_text_frame, read_dict_lines, write_dict_lines, write_json_lines
from tickbars.sources.lines import line_order
from tickbars.sources.ticks import csv_ticks, json_ticks, parse_ticks
from tickbars.storage import delete_own, exists

TICK_VALUES = ["ts", "ask", "bid", "volume"]
TICK_COLUMNS = ["file_name", "line_no", *TICK_VALUES]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"
BAR_TEXT_SCHEMA = "timestamp string, open double, high double, low double, close double, volume bigint"
WIDTH = 300


def strict_bars(
    lines: DataFrame,
    file_type: str,
    instrument: str | None = None,
    width: float = WIDTH,
    source_tz: str = "UTC",
    time_format: str | None = None,
    price: str = "ask",
) -> DataFrame:
    """Bars as text rows; any invalid line fails the job that consumes them."""
    parsed = require_valid(parse_ticks(lines, file_type, instrument, source_tz, time_format), ["ts", "ask", "bid"])
    bars = ohlcv(parsed, width, price=price, instrument=instrument, seq=line_order(lines), skip_unpriced=False)
    return bar_text_frame(bars, instrument=instrument)


def split_lines(parsed: DataFrame, out: str, columns: Sequence[str]) -> tuple[str, str]:
    """Land parsed lines in one pass: ``columns`` of the valid ones, and the quarantined lines.

    One write, partitioned by ``kind``, holds both tables; returns their folders.
    """
    valid = F.col("reason").isNull()
    landed = parsed.select(
        *columns,
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        F.when(valid, F.lit("tick")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    landed.write.mode("errorifexists").partitionBy("kind").parquet(out)
    return f"{out}/kind=tick", f"{out}/kind=quarantine"


def quarantine_split(parsed: DataFrame, out: str, instrument: str | None = None, extra: tuple[str, ...] = ()) -> tuple[str, str]:
    """Folders of the tick table and of the quarantine table after landing parsed tick lines in one pass."""
    return split_lines(parsed, out, [*line_order(parsed), *TICK_VALUES, *([instrument] if instrument else []), *extra])


def read_landed(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """A landed table; empty when its partition holds no rows (and so was never written)."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _read_ticks(spark: SparkSession, folder: str, instrument: str | None) -> DataFrame:
    schema = "file_name string, line_no bigint, ts timestamp, ask double, bid double, volume double"
    if instrument:
        schema += f", {instrument} string"
    return read_landed(spark, folder, schema)


def _read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, QUARANTINE_SCHEMA)


def land_with_quarantine(
    spark: SparkSession, lines: DataFrame, file_type: str, instrument: str | None, out: str
) -> tuple[DataFrame, DataFrame]:
    """(typed ticks, quarantine) after landing ``lines`` in the new folder ``out``."""
    ticks_dir, quarantine_dir = quarantine_split(parse_ticks(lines, file_type, instrument), out, instrument)
    return _read_ticks(spark, ticks_dir, instrument), _read_quarantine(spark, quarantine_dir)


def bars_with_quarantine(spark: SparkSession, lines: DataFrame, file_type: str, instrument: str, name: str) -> DataFrame:
    """Production bar job: bad lines quarantined, bars from the valid ticks written as JSON lines.

    Under a new shared folder: ``landed/kind=tick`` (typed ticks),
    ``landed/kind=quarantine`` (bad lines with reason) and ``bars``.
    """
    out = output_folder(spark, name)
    ticks, _ = land_with_quarantine(spark, lines, file_type, instrument, f"{out}/landed")
    bars = bar_text_frame(ohlcv(ticks, WIDTH, instrument=instrument, seq=["file_name", "line_no"]), instrument=instrument)
    write_json_lines(bars, f"{out}/bars")
    return spark.read.schema(BAR_TEXT_SCHEMA + f", {instrument} string").json(f"{out}/bars")


# Jobs over the stored tables -------------------------------------------------


def csv_ticks_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-series tick CSV lines, strictly validated, to 300 s bars written as JSON-line files."""
    bars = strict_bars(read_table(spark, folder, "pair_csv_lines"), "csv")
    out = output_folder(spark, "csv_ticks_to_bars")
    write_json_lines(bars, out)
    return spark.read.schema(BAR_TEXT_SCHEMA).json(out)


def csv_ticks_to_bars_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Venue tick CSV lines with a symbol field, strictly validated, to 300 s bars per symbol."""
    bars = strict_bars(read_table(spark, folder, "venue_csv_lines"), "csv", instrument="symbol")
    out = output_folder(spark, "csv_ticks_to_bars_by_instrument")
    write_json_lines(bars, out)
    return spark.read.schema(BAR_TEXT_SCHEMA + ", symbol string").json(out)


def json_ticks_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines ticks, strictly validated, pooled into one series of 300 s bars."""
    bars = strict_bars(read_table(spark, folder, "gateway_json_lines"), "json")
    out = output_folder(spark, "json_ticks_to_bars")
    write_json_lines(bars, out)
    return spark.read.schema(BAR_TEXT_SCHEMA).json(out)


def json_ticks_to_bars_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines ticks with a symbol key, strictly validated, to 300 s bars per symbol."""
    bars = strict_bars(read_table(spark, folder, "gateway_json_lines"), "json", instrument="symbol")
    out = output_folder(spark, "json_ticks_to_bars_by_instrument")
    write_json_lines(bars, out)
    return spark.read.schema(BAR_TEXT_SCHEMA + ", symbol string").json(out)


def local_time_ticks_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-series CSV ticks stamped in New York wall-clock time; bars labelled in UTC."""
    return strict_bars(read_table(spark, folder, "pair_csv_lines"), "csv", source_tz="America/New_York")


def bars_dict_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One-series 300 s bars written as dict-style text lines, then read back."""
    bars = strict_bars(read_table(spark, folder, "pair_csv_lines"), "csv")
    out = output_folder(spark, "bars_dict_text_files")
    write_dict_lines(bars, out)
    return read_dict_lines(spark, out, BAR_TEXT_SCHEMA)


def _tick_table(spark: SparkSession, ticks: DataFrame, name: str) -> DataFrame:
    """Ticks written as a new table, which is removed again if the write fails."""
    out = output_folder(spark, name)
    try:
        ticks.write.mode("errorifexists").parquet(out)
    except Exception:
        delete_own(spark, out)
        raise
    return spark.read.parquet(out)


def csv_lines_to_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land one-series tick CSV lines as a typed tick table; one bad line fails the job."""
    parsed = require_valid(csv_ticks(read_table(spark, folder, "pair_csv_lines")), ["ts", "ask", "bid", "volume"])
    return _tick_table(spark, parsed.select(*TICK_COLUMNS), "csv_lines_to_tick_table")


def json_lines_to_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land JSON-lines ticks with their symbol as a typed tick table; one bad line fails the job."""
    parsed = json_ticks(read_table(spark, folder, "gateway_json_lines"), "symbol")
    parsed = require_valid(parsed, ["ts", "ask", "bid", "volume", "symbol"])
    return _tick_table(spark, parsed.select(*TICK_COLUMNS, "symbol"), "json_lines_to_tick_table")


def validate_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line verdict of the strict check on five-field venue CSV lines."""
    return verdicts(csv_ticks(read_table(spark, folder, "feed_csv_lines"), "symbol"))


def validate_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line verdict of the strict check on JSON-lines ticks with a symbol key."""
    return verdicts(json_ticks(read_table(spark, folder, "feed_json_lines"), "symbol"))


def csv_bars_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Venue CSV lines: bad lines quarantined with their reason, 300 s bars per symbol from the rest."""
    return bars_with_quarantine(spark, read_table(spark, folder, "feed_csv_lines"), "csv", "symbol", "csv_bars_with_quarantine")


def json_bars_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines ticks: bad lines quarantined with their reason, 300 s bars per symbol from the rest."""
    return bars_with_quarantine(spark, read_table(spark, folder, "feed_json_lines"), "json", "symbol", "json_bars_with_quarantine")


def csv_feed_to_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land venue CSV lines as a typed tick table; bad lines go to a quarantine table."""
    out = output_folder(spark, "csv_feed_to_tick_table")
    ticks, _ = land_with_quarantine(spark, read_table(spark, folder, "feed_csv_lines"), "csv", "symbol", out)
    return ticks


def json_feed_to_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land JSON-lines ticks as a typed tick table; bad lines go to a quarantine table."""
    out = output_folder(spark, "json_feed_to_tick_table")
    ticks, _ = land_with_quarantine(spark, read_table(spark, folder, "feed_json_lines"), "json", "symbol", out)
    return ticks


def invalid_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines of both tick feeds counted per source table, file and reason."""
    csv_bad = csv_ticks(read_table(spark, folder, "feed_csv_lines"), "symbol").select("file_name", "reason")
    json_bad = json_ticks(read_table(spark, folder, "feed_json_lines"), "symbol").select("file_name", "reason")
    both = csv_bad.withColumn("source", F.lit("feed_csv_lines")).unionByName(
        json_bad.withColumn("source", F.lit("feed_json_lines"))
    )
    # counting the reason, instead of filtering on it, keeps the parse from being repeated in a pushed-down filter
    counts = both.groupBy("source", "file_name", "reason").agg(F.count("reason").alias("lines"))
    return counts.where("lines > 0")


def file_by_file_csv_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The strict venue CSV bar job run once per file: failed files listed, passing files give bars.

    All runs share one scan.  Files with an invalid line are found by a small
    aggregate and written to a list; their bars, not their lines, are then
    removed by an anti join.  Bars are grouped by file as well, so each file's bars are its own run's bars.
    """
    parsed = csv_ticks(read_table(spark, folder, "feed_csv_lines"), "symbol")
    failed = parsed.where(F.col("reason").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("invalid_lines"), F.min("line_no").alias("first_invalid_line")
    )
    out = output_folder(spark, "file_by_file_csv_runs")
    failed.write.mode("errorifexists").parquet(f"{out}/failed_files")
    failed_files = spark.read.parquet(f"{out}/failed_files").select("file_name")
    bars = ohlcv(valid_rows(parsed), WIDTH, instrument=["file_name", "symbol"], seq="line_no")
    bars = bars.join(failed_files, "file_name", "left_anti")
    return bars.select(
        format_time("bar_start").alias("timestamp"), *BAR_VALUES, "symbol", "file_name"
    )


# Result SQL: the same result stated in DuckDB SQL (tables as views under their names) -----------------


def _text_bars(sql: str, instrument: str | None) -> str:
    sym = f", {instrument}" if instrument else ""
    return f"SELECT strftime(bar_start, '%Y-%m-%d %H:%M:%S') AS timestamp, open, high, low, close, volume{sym} FROM ({sql})"


def _valid_bars(parsed: str, instrument: str | None, group_extra: str = "", order: str = "file_name, line_no") -> str:
    sym = f"{instrument}, " if instrument else ""
    src = f"SELECT {sym}{group_extra}file_name, line_no, us, ask AS price FROM ({parsed}) WHERE reason IS NULL"
    group = ", ".join(c for c in [instrument or "", group_extra.rstrip(", ")] if c)
    return tick_bars(src, WIDTH, "price", group, order)


VENUE_CSV_BARS_SQL = _text_bars(_valid_bars(csv_tick_lines("venue_csv_lines", 5), "symbol"), "symbol")
_GATEWAY = json_tick_lines("gateway_json_lines", "symbol")
GATEWAY_BARS_SQL = _text_bars(_valid_bars(_GATEWAY, None), None)
GATEWAY_BARS_BY_SYMBOL_SQL = _text_bars(_valid_bars(_GATEWAY, "symbol"), "symbol")
GATEWAY_TICK_TABLE_SQL = f"SELECT file_name, line_no, make_timestamp(us) AS ts, ask, bid, volume, symbol FROM ({_GATEWAY})"
_PAIR = csv_tick_lines("pair_csv_lines", 4)
_FEED_CSV = csv_tick_lines("feed_csv_lines", 5)
_FEED_JSON = json_tick_lines("feed_json_lines", "symbol")

ONE_SERIES_CSV_BARS_SQL = _text_bars(_valid_bars(_PAIR, None), None)
NEW_YORK_TIME_CSV_BARS_SQL = _text_bars(_valid_bars(csv_tick_lines("pair_csv_lines", 4, "America/New_York"), None), None)
PAIR_TICK_TABLE_SQL = f"SELECT file_name, line_no, make_timestamp(us) AS ts, ask, bid, volume FROM ({_PAIR})"
CSV_LINE_VERDICTS_SQL = f"SELECT file_name, line_no, reason IS NULL AS valid, reason FROM ({_FEED_CSV})"
JSON_LINE_VERDICTS_SQL = f"SELECT file_name, line_no, reason IS NULL AS valid, reason FROM ({_FEED_JSON})"
CSV_VALID_LINE_BARS_SQL = _text_bars(_valid_bars(_FEED_CSV, "symbol"), "symbol")
JSON_VALID_LINE_BARS_SQL = _text_bars(_valid_bars(_FEED_JSON, "symbol"), "symbol")
CSV_FEED_TICK_TABLE_SQL = (
    f"SELECT file_name, line_no, make_timestamp(us) AS ts, ask, bid, volume, symbol FROM ({_FEED_CSV}) WHERE reason IS NULL"
)
JSON_FEED_TICK_TABLE_SQL = (
    f"SELECT file_name, line_no, make_timestamp(us) AS ts, ask, bid, volume, symbol FROM ({_FEED_JSON}) WHERE reason IS NULL"
)
INVALID_LINES_PER_FILE_SQL = f"""
    SELECT 'feed_csv_lines' AS source, file_name, reason, count(*) AS lines FROM ({_FEED_CSV}) WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'feed_json_lines' AS source, file_name, reason, count(*) AS lines FROM ({_FEED_JSON}) WHERE reason IS NOT NULL GROUP BY ALL"""
PASSING_FILE_BARS_SQL = f"""
    SELECT strftime(bar_start, '%Y-%m-%d %H:%M:%S') AS timestamp, open, high, low, close, volume, symbol, file_name
    FROM ({tick_bars(
        f"SELECT symbol, file_name, line_no, us, ask AS price FROM ({_FEED_CSV}) "
        f"WHERE file_name NOT IN (SELECT file_name FROM ({_FEED_CSV}) WHERE reason IS NOT NULL)",
        WIDTH, "price", "symbol, file_name", "line_no")})"""
