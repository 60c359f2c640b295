"""Ordered work on long series: numbering ticks, and the latest value before each event.

A window over a whole series would put a busy instrument into one task.  Both
operators cut series into short slices of time instead.  Each slice is sorted
on its own, and only one row per slice crosses over to the next: a count, or
the last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.times import bucket_start_micros

_SLICE = "_slice"


def numbered(ticks: DataFrame, series: str, time: str, seq: str, column: str = "at", slice_seconds: float = 60) -> DataFrame:
    """Adds the number of each tick in its series, from 0, by time and then ``seq``.

    A null series is a series of its own.  Equal rows may stand in any order.
    """
    sliced = ticks.withColumn(_SLICE, bucket_start_micros(time, slice_seconds))
    held = sliced.groupBy(series, _SLICE).agg(F.count("*").alias("_held"))
    before = held.select(
        F.col(series).alias("_series"), F.col(_SLICE).alias("_start"), (F.sum("_held").over(Window.partitionBy(series).orderBy(_SLICE)) - F.col("_held")).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy(series, _SLICE).orderBy(time, seq)) - 1
    placed = sliced.withColumn("_inside", inside)
    found = placed.join(before, F.col(series).eqNullSafe(F.col("_series")) & (F.col(_SLICE) == F.col("_start")))
    return found.select(*ticks.columns, (F.col("_before") + F.col("_inside")).alias(column))


def with_latest(
    events: DataFrame, values: DataFrame, key: str, time: str, value: str, seq: str, slice_seconds: float = 60
) -> DataFrame:
    """Adds to each event the latest ``value`` of its key at or before its time (an as-of join).

    ``values`` holds key, time, ``seq`` and value; on equal times the lowest
    ``seq`` counts.  Null values never count.  An event without an earlier
    value, or without a key, gets null.
    """
    slice_of = bucket_start_micros(time, slice_seconds).alias(_SLICE)
    known = values.where(F.col(value).isNotNull() & F.col(key).isNotNull()).groupBy(key, time).agg(F.min_by(value, seq).alias(value))
    last = known.groupBy(key, slice_of).agg(F.max_by(value, time).alias("_last"))
    # events and values meet in one sorted stretch per slice, values first where times are equal
    columns = [c for c in events.columns if c not in (key, time)]
    both = events.select(key, time, slice_of, F.struct(*columns).alias("_event"), F.lit(None).cast(known.schema[value].dataType).alias(value))
    both = both.unionByName(known.select(key, time, slice_of, value), allowMissingColumns=True)
    running = Window.partitionBy(key, _SLICE).orderBy(time, F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.last(value, ignorenulls=True).over(running)).where(F.col("_event").isNotNull()).drop(value)
    # slices without values take part, so that a quiet stretch hands on what came before it
    slices = events.select(key, slice_of).distinct().join(last, [key, _SLICE], "full")
    earlier = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, _SLICE, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = inside.join(carried, [key, _SLICE], "left")
    own = {c: F.col(f"_event.`{c}`") for c in columns} | {key: F.col(key), time: F.col(time)}
    return found.select(*(own[c].alias(c) for c in events.columns), F.coalesce("_inside", "_carried").alias(value))
