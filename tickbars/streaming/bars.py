"""Streaming bars.

Two ways to keep bars from a stream:

* ``append_bars``: a windowed aggregation with a watermark.  Each bar is
  emitted once, when the watermark passes its end; ticks behind the
  watermark whose window is already final are dropped.  State is one
  partial bar per open window and series.
* ``upsert_bars``, ``upsert_tick_lines``, ``upsert_bar_lines``: every micro-batch aggregates its own
  ticks into partial bars (with tie keys) and merges them into a keyed bar
  table (``operators.tables``).  No tick is ever dropped for lateness, and
  the merge is idempotent per batch id, so a restarted query that replays its
  last batch counts nothing twice.

Progress lives in the query's checkpoint folder; restarting with the same
folder resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.aggregates import close_price, high_price, low_price, open_price, price_column, tick_volume, tie_keys
from tickbars.functions.times import width_micros
from tickbars.operators.bars import BAR_VALUES, as_instants, ohlcv, rebar
from tickbars.operators.guards import invalid_rows, require_valid, valid_rows
from tickbars.operators.tables import upsert
from tickbars.sources.bar_files import parse_bars
from tickbars.sources.lines import line_order, number_lines
from tickbars.sources.ticks import parse_ticks


def append_bars(
    ticks: DataFrame,
    width: float,
    delay: str = "60 seconds",
    *,
    time: str = "ts",
    price: str | Column = "ask",
    instrument: str | Sequence[str] | None = None,
    seq: str | Column | Sequence[str | Column] | None = None,
) -> DataFrame:
    """Finalized bars of a tick stream: ``[instrument...,] bar_start, open, high, low, close, volume``."""
    w_us = width_micros(width)
    inst = [instrument] if isinstance(instrument, str) else list(instrument or [])
    p = price_column(price)
    timed = as_instants(ticks, time).withWatermark(time, delay).where(F.col(time).isNotNull() & p.isNotNull())
    okey, ckey = tie_keys(timed, time, seq)
    bars = timed.groupBy(*inst, F.window(F.col(time), f"{w_us} microseconds").alias("window")).agg(
        open_price(p, okey).alias("open"),
        high_price(p).alias("high"),
        low_price(p).alias("low"),
        close_price(p, ckey).alias("close"),
        tick_volume().alias("volume"),
    )
    return bars.select(*inst, F.col("window.start").alias("bar_start"), *BAR_VALUES)


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Run ``stream`` over all available input into a Parquet sink, then stop."""
    q = (
        stream.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    _raise_if_failed(q)


def _raise_if_failed(q: StreamingQuery) -> None:
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_batches(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, continuous: bool = False
) -> None:
    """Run ``handler(batch, batch_id)`` on every micro-batch: all available input then stop,
    or, when ``continuous``, until the query is stopped."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = (writer if continuous else writer.trigger(availableNow=True)).start()
    q.awaitTermination()
    _raise_if_failed(q)


def upsert_bars(
    spark: SparkSession,
    ticks: DataFrame,
    table: str,
    checkpoint: str,
    width: float,
    *,
    keys: Sequence[str],
    time: str = "ts",
    price: str | Column = "ask",
    instrument: str | Sequence[str] | None = None,
    seq: str | Column | Sequence[str | Column] | None = None,
) -> None:
    """Keep a keyed bar table up to date from a tick stream (all available input, then stop)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = ohlcv(batch, width, time=time, price=price, instrument=instrument, seq=seq, keys=True)
        upsert(spark, table, partial, keys, batch_id)

    run_batches(ticks, handle, checkpoint)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New text files landing in ``folder`` as a stream of ``file_name, split_start, line``."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def _placed(batch: DataFrame) -> DataFrame:
    return batch.withColumn("split_row", F.monotonically_increasing_id())


def upsert_tick_lines(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    width: float,
    *,
    file_type: str,
    instrument: str | None = None,
    quarantine: str | None = None,
    source_tz: str = "UTC",
    continuous: bool = False,
) -> None:
    """Tick files landing in a folder kept as a keyed bar table.

    Without ``quarantine`` an invalid line stops the stream with an error;
    with it, invalid lines are written there (one folder per batch, replaced
    on replay) and bars come from the valid lines.  Ties go to the first
    (file, line number).
    """
    keys = [*([instrument] if instrument else []), "bar_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _placed(batch)
        parsed = parse_ticks(lines, file_type, instrument, source_tz)
        if quarantine is None:
            good = require_valid(parsed, ["ts", "ask"])
        else:
            bad = number_lines(invalid_rows(parsed, columns=[*line_order(lines), "line"]), of=lines)
            bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
            good = valid_rows(parsed)
        partial = ohlcv(good, width, instrument=instrument, seq=line_order(lines), keys=True)
        upsert(spark, table, partial, keys, batch_id)

    run_batches(lines, handle, checkpoint, continuous)


def upsert_bar_lines(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    width: float,
    *,
    file_type: str,
    from_width: float = 60,
    instrument: str = "symbol",
) -> None:
    """Bar files landing in a folder rolled up to ``width`` in a keyed bar table; bad lines stop it."""
    if width_micros(width) % width_micros(from_width) != 0:
        raise ValueError(f"bar width {width} s is not a whole multiple of the input width {from_width} s")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _placed(batch)
        parsed = require_valid(
            parse_bars(lines, file_type, instrument), ["bar_start", "open", "high", "low", "close", "volume"]
        )
        partial = rebar(parsed, width, from_width=from_width, instrument=instrument, seq=line_order(lines), keys=True)
        upsert(spark, table, partial, [instrument, "bar_start"], batch_id)

    run_batches(lines, handle, checkpoint)
