"""Market ticks to open/high/low/close/volume bars on Spark.

The package is a set of plain functions over DataFrames and Columns:

* ``tickbars.functions``  column expressions: time parsing and bucketing,
  tick-line checks, the OHLCV aggregates.
* ``tickbars.operators``  DataFrame -> DataFrame steps: bars, roll-ups,
  validation guards and quarantine splits, keyed-table merges.
* ``tickbars.sources``    readers for tick and bar text files (plain or
  compressed) and for line tables.
* ``tickbars.sinks``      bar and tick writers.
* ``tickbars.plans``      end-to-end batch jobs, including the command-line job.
* ``tickbars.streaming``  Structured Streaming jobs.
"""

from tickbars.functions.times import (
    bucket_index,
    bucket_start,
    epoch_seconds,
    format_time,
    parse_tick_time,
)
from tickbars.operators.bars import (
    multi_width_bars,
    ohlcv,
    rebar,
    tumbling_window,
    window_start,
)

__all__ = [
    "bucket_index",
    "bucket_start",
    "epoch_seconds",
    "format_time",
    "parse_tick_time",
    "multi_width_bars",
    "ohlcv",
    "rebar",
    "tumbling_window",
    "window_start",
]
