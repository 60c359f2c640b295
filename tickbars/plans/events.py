"""Bars over a generic event stream table, read as ticks.

``events``: ``event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT,
event_type STRING, value DOUBLE, props STRING``.  Each event is a tick of
the series named by its ``event_type``, priced by ``value``, in arrival
order ``event_id``; wall times are UTC.  This shows the resampler on any
table with a time, a value and a series key, not only on quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.bars import ohlcv
from tickbars.plans.common import read_table
from tickbars.plans.sql_parts import tick_bars


def event_value_bars(spark: SparkSession, folder: str) -> DataFrame:
    """300 s OHLCV bars of ``value`` per ``event_type``, ties to the lowest ``event_id``."""
    events = read_table(spark, folder, "events")
    return ohlcv(events, 300, time="ts", price="value", instrument="event_type", seq="event_id")


# Result SQL: the same result stated in DuckDB SQL (tables as views under their names).
EVENT_VALUE_BARS_SQL = tick_bars(
    "SELECT event_type, event_id, epoch_us(ts) AS us, value AS price FROM events WHERE value IS NOT NULL AND ts IS NOT NULL",
    300,
    "price",
    "event_type",
    "event_id",
)
