"""Tick files to bar files: the batch job, usable from ``spark-submit``.

    python -m tickbars --input 'ticks/2024/03/*/*.csv' --output bars/ \\
        --file-type csv --instrument-column symbol --width 300

(or ``spark-submit tickbars/__main__.py`` with the same arguments).

Steps: refuse a file type other than csv or json and a non-positive width
(before reading); read every file matching the input pattern (codec by
extension, or the one named); check every line; aggregate OHLCV bars; write
them as line files into a new output folder (JSON lines by default,
dict-style text on request).  In strict mode one bad line fails the job and
no bars are written.  With a quarantine folder, bad lines are written there
with their reason and bars come from the valid lines.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.checks import check_instrument
from tickbars.functions.times import use_utc, width_micros
from tickbars.operators.bars import ohlcv, rebar
from tickbars.plans.bar_lines import as_text, check_width, strict_bar_lines
from tickbars.plans.tick_lines import (
    QUARANTINE_COLUMNS,
    quarantine_split,
    read_landed,
    strict_bars,
)
from tickbars.sinks.bars import bar_text_frame, write_dict_lines, write_json_lines
from tickbars.sources.lines import codec_name, line_order, number_lines, read_lines
from tickbars.sources.ticks import parse_ticks
from tickbars.storage import delete_own, exists, new_folder
from tickbars.streaming.bars import line_stream, upsert_tick_lines

FILE_TYPES = ("csv", "json")
OUTPUT_FORMATS = ("json", "dict")
PRICES = ("ask", "bid", "mid")


def _check_output(spark: SparkSession, output: str, overwrite: bool) -> None:
    if not overwrite and exists(spark, output):
        raise FileExistsError(f"output folder {output} exists; pass overwrite to replace it")


def _write(bars: DataFrame, output: str, output_format: str, overwrite: bool) -> None:
    """Write the bars; if the job fails, remove the output folder when this run created it."""
    spark = bars.sparkSession
    existed = exists(spark, output)
    try:
        if output_format == "dict":
            write_dict_lines(bars, output, overwrite)
        else:
            write_json_lines(bars, output, overwrite)
    except Exception:
        if not existed:
            delete_own(spark, output)
        raise


def ticks_to_bar_files(
    spark: SparkSession,
    input_pattern: str | Sequence[str],
    output: str,
    width: float = 300,
    instrument: str | None = None,
    compression: str | None = None,
    file_type: str = "json",
    overwrite: bool = False,
    source_tz: str = "UTC",
    output_format: str = "json",
    quarantine: str | None = None,
    time_format: str | None = None,
    price: str = "ask",
) -> None:
    """Run the tick-file to bar-file job (see the module docstring)."""
    check_instrument(instrument)
    if price not in PRICES:
        raise ValueError(f"price must be ask, bid or mid, got {price!r}")
    if file_type not in FILE_TYPES:
        raise ValueError(f"input file type must be csv or json, got {file_type!r}")
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(f"output format must be json or dict, got {output_format!r}")
    width_micros(width)
    codec_name(compression)
    _check_output(spark, output, overwrite)
    use_utc(spark)
    if quarantine is None:
        lines = read_lines(spark, input_pattern, compression, numbered=False)
        bars = strict_bars(lines, file_type, instrument, width, source_tz, time_format, price)
        _write(bars, output, output_format, overwrite)
    else:
        _check_output(spark, quarantine, overwrite)
        lines = read_lines(spark, input_pattern, compression, numbered=False)
        parsed = parse_ticks(lines, file_type, instrument, source_tz, time_format)
        # One pass over the text lands both the ticks and the quarantined lines, in a folder of this run's own.
        staged = new_folder(spark, "landed")
        try:
            ticks_dir, bad_dir = quarantine_split(parsed, staged, instrument)
            place = "line_no bigint" if "line_no" in lines.columns else "split_start bigint, split_row bigint"
            symbol = f", `{instrument}` string" if instrument else ""
            ticks = read_landed(spark, ticks_dir, f"file_name string, {place}, ts timestamp, ask double, bid double, volume double{symbol}")
            bad = read_landed(spark, bad_dir, f"file_name string, {place}, line string, reason string")
            if "line_no" not in lines.columns:
                position = ["file_name", "split_start", "split_row"]
                bad = number_lines(bad, of=ticks.select(*position).unionAll(bad.select(*position)))
            bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite" if overwrite else "errorifexists").parquet(
                f"{quarantine.rstrip('/')}/lines"
            )
            bars = ohlcv(ticks, width, price=price, instrument=instrument, seq=line_order(ticks))
            _write(bar_text_frame(bars, instrument=instrument), output, output_format, overwrite)
        finally:
            delete_own(spark, staged)


def bar_files_to_bar_files(
    spark: SparkSession,
    input_pattern: str | Sequence[str],
    output: str,
    width: float,
    from_width: float = 60,
    file_type: str = "csv",
    compression: str | None = None,
    overwrite: bool = False,
    instrument: str | None = "symbol",
) -> None:
    """Roll bar files up to ``width`` seconds and write them as JSON-line files.

    With ``instrument=None`` the files hold one series and no instrument field.
    """
    check_instrument(instrument)
    if file_type not in FILE_TYPES:
        raise ValueError(f"input file type must be csv or json, got {file_type!r}")
    check_width(width, from_width)
    _check_output(spark, output, overwrite)
    use_utc(spark)
    lines = read_lines(spark, input_pattern, compression, numbered=False)
    bars = strict_bar_lines(lines, file_type, instrument)
    wide = rebar(bars, width, from_width=from_width, instrument=instrument, seq=line_order(lines))
    _write(as_text(wide, instrument), output, "json", overwrite)


def watch_ticks_to_bar_table(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    width: float = 300,
    instrument: str | None = None,
    file_type: str = "json",
    quarantine: str | None = None,
    source_tz: str = "UTC",
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> None:
    """Keep a keyed bar table from tick files landing in ``folder`` (Structured Streaming).

    Processes every file present, then stops, unless ``continuous``; a
    restart with the same checkpoint resumes after the last committed batch.
    """
    if file_type not in FILE_TYPES:
        raise ValueError(f"input file type must be csv or json, got {file_type!r}")
    check_instrument(instrument)
    width_micros(width)
    use_utc(spark)
    lines = line_stream(spark, folder, files_per_batch)
    upsert_tick_lines(
        spark, lines, table, checkpoint, width,
        file_type=file_type, instrument=instrument, quarantine=quarantine, source_tz=source_tz, continuous=continuous,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickbars", description="Tick files to OHLCV bar files on Spark.")
    parser.add_argument("--input", "-i", required=True, help="file pattern (local, HDFS or object-store URI); a folder with --watch")
    parser.add_argument("--output", "-o", required=True, help="new output folder (the bar table with --watch)")
    parser.add_argument("--width", "-w", type=float, default=300, help="bar width in seconds (default 300)")
    parser.add_argument("--compression", "-c", default=None, help="auto (by extension), gzip, bzip2, deflate, xz or none")
    parser.add_argument("--file-type", "-ft", default="json", help="csv or json (default json)")
    parser.add_argument("--instrument-column", "-ic", default=None, help="instrument field or key, if any; with --from-bars the default is symbol, and none means one series")
    parser.add_argument("--source-tz", default="UTC", help="zone of the tick times (default UTC)")
    parser.add_argument("--output-format", default="json", help="json (default) or dict")
    parser.add_argument("--quarantine", default=None, help="folder for invalid lines instead of failing")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--from-bars", type=float, default=None, metavar="SECONDS",
                        help="input holds bars of this width; roll them up to --width")
    parser.add_argument("--time-format", default=None, help="time pattern of the ticks, or iso (default yyyyMMdd HHmmss and fraction)")
    parser.add_argument("--price", default="ask", choices=PRICES, help="price of the bars (default ask)")
    parser.add_argument("--watch", action="store_true", help="stream files landing in the input folder into a keyed bar table")
    parser.add_argument("--checkpoint", default=None, help="checkpoint folder for --watch")
    parser.add_argument("--continuous", action="store_true", help="with --watch, keep running as files land")
    args = parser.parse_args(argv)
    if args.file_type not in FILE_TYPES:
        parser.error("--file-type must be csv or json")
    if args.watch and not args.checkpoint:
        parser.error("--watch needs --checkpoint")
    unused = {"--watch": ["compression", "overwrite", "output_format", "time_format", "price", "from_bars"],
              "--from-bars": ["quarantine", "source_tz", "output_format", "time_format", "price", "checkpoint", "continuous"],
              "tick files without --watch": ["checkpoint", "continuous"]}
    mode = "--watch" if args.watch else "--from-bars" if args.from_bars is not None else "tick files without --watch"
    for name in unused[mode]:
        if getattr(args, name) != parser.get_default(name):
            parser.error(f"--{name.replace('_', '-')} has no meaning with {mode}")
    width = int(args.width) if float(args.width).is_integer() else args.width
    spark = SparkSession.builder.appName("tickbars").getOrCreate()
    if args.watch:
        watch_ticks_to_bar_table(
            spark, args.input, args.output, args.checkpoint, width, args.instrument_column, args.file_type,
            args.quarantine, args.source_tz, continuous=args.continuous,
        )
    elif args.from_bars is not None:
        bar_files_to_bar_files(
            spark, args.input, args.output, width, from_width=args.from_bars, file_type=args.file_type,
            compression=args.compression, overwrite=args.overwrite,
            instrument={None: "symbol", "none": None}.get(args.instrument_column, args.instrument_column),
        )
    else:
        ticks_to_bar_files(
            spark,
            args.input,
            args.output,
            width=width,
            instrument=args.instrument_column,
            compression=args.compression,
            file_type=args.file_type,
            overwrite=args.overwrite,
            source_tz=args.source_tz,
            output_format=args.output_format,
            quarantine=args.quarantine,
            time_format=args.time_format,
            price=args.price,
        )


if __name__ == "__main__":
    main()
