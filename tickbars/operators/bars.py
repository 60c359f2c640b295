"""OHLCV bars from ticks, and wider bars from bars.

``ohlcv`` is the one resampler: one series, or one series per instrument,
grouped by an epoch-aligned bucket computed with integer arithmetic on
microseconds.  The plan is a partial ``HashAggregate`` per input split, a
hash exchange and a final aggregate (plus a small merge level when ties are
ordered by a sequence); nothing but partial bars crosses the network, so a
hot instrument costs no more than its number of buckets.

Bars can carry their tie keys (``keys=True``).  Such partial bars merge
exactly: ``rebar`` rolls them up to any multiple of their width, and
``operators.tables`` upserts them into a keyed bar table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.aggregates import (
    CLOSE_KEY,
    OPEN_KEY,
    close_price,
    high_price,
    low_price,
    open_price,
    price_column,
    tick_volume,
    tie_keys,
)
from tickbars.functions.times import bucket_start_micros, epoch_micros, width_micros

BAR_VALUES = ["open", "high", "low", "close", "volume"]
_BUCKET = "_bucket_us"


def _names(instrument: str | Sequence[str] | None) -> list[str]:
    if instrument is None:
        return []
    if isinstance(instrument, str):
        return [instrument]
    return list(instrument)


def _check_names(instruments: list[str], label: str) -> None:
    taken = set(BAR_VALUES) | {label, OPEN_KEY, CLOSE_KEY}
    for name in instruments:
        if name in taken:
            raise ValueError(f"instrument column {name!r} clashes with a bar output column")


def ohlcv(
    ticks: DataFrame,
    width: float,
    *,
    time: str = "ts",
    price: str | Column = "ask",
    instrument: str | Sequence[str] | None = None,
    seq: str | Column | Sequence[str | Column] | None = None,
    label: str = "bar_start",
    keys: bool = False,
    skip_unpriced: bool = True,
) -> DataFrame:
    """OHLCV bars of ``width`` seconds.

    Returns ``[instrument...,] label TIMESTAMP, open, high, low, close DOUBLE,
    volume BIGINT`` with one row per series and non-empty bucket.

    * ``price``: hook name (``ask``, ``bid``, ``mid``), column name or Column.
      Ticks without a price or time are left out entirely.
    * ``instrument``: column(s) naming the series; NULL is a series of its own.
      ``None`` pools all ticks into one series.
    * ``seq``: order of arrival; on equal times the lowest ``seq`` gives both
      open and close.
    * ``keys``: also return the open and close tie keys, which makes the bars
      mergeable (``rebar``, keyed-table upserts).
    * ``skip_unpriced``: drop ticks without time or price first.  Input that
      is known complete (a strictly validated frame) can skip the filter.
    """
    w_us = width_micros(width)
    inst = _names(instrument)
    _check_names(inst, label)
    ticks = as_instants(ticks, time)
    p = price_column(price)
    t = F.col(time)
    priced = ticks.where(t.isNotNull() & p.isNotNull()) if skip_unpriced else ticks
    split = _integral_sequence(priced, seq)
    if split is not None and _low_bits(w_us) >= MIN_LOW_BITS:
        outer, inner = split
        # A sequence column that also names the series is constant inside it.
        outer = [c for c in outer if c not in inst]
        return _two_level(priced, w_us, time, p, inst, outer, inner, label, keys)
    okey, ckey = tie_keys(priced, time, seq)
    aggs = [
        open_price(p, okey).alias("open"),
        high_price(p).alias("high"),
        low_price(p).alias("low"),
        close_price(p, ckey).alias("close"),
        tick_volume().alias("volume"),
    ]
    if keys:
        aggs += [F.min(okey).alias(OPEN_KEY), F.min(ckey).alias(CLOSE_KEY)]
    grouped = priced.groupBy(*[F.col(c) for c in inst], bucket_start_micros(t, width).alias(_BUCKET))
    out = [*inst, F.timestamp_micros(F.col(_BUCKET)).alias(label), *BAR_VALUES]
    if keys:
        out += [OPEN_KEY, CLOSE_KEY]
    return grouped.agg(*aggs).select(*out)


def as_instants(df: DataFrame, time: str) -> DataFrame:
    """Cast a TIMESTAMP_NTZ ``time`` column to TIMESTAMP (wall time read in the session zone, UTC in jobs)."""
    if dict(df.dtypes).get(time) == "timestamp_ntz":
        return df.withColumn(time, F.col(time).cast("timestamp"))
    return df


def _measures(p: Column | None, okey: Column, ckey: Column, from_bars: bool) -> list[Column]:
    """open, high, low, close, volume of ticks priced by ``p``, or of bars."""
    if from_bars:
        return [
            F.min_by("open", okey).alias("open"),
            high_price(F.col("high")).alias("high"),
            F.min("low").alias("low"),
            F.min_by("close", ckey).alias("close"),
            F.sum("volume").cast("bigint").alias("volume"),
        ]
    return [
        open_price(p, okey).alias("open"),
        high_price(p).alias("high"),
        low_price(p).alias("low"),
        close_price(p, ckey).alias("close"),
        tick_volume().alias("volume"),
    ]


def _integral_sequence(df: DataFrame, seq) -> tuple[list[str], str] | None:
    """(leading columns, integral last column) when ``seq`` ends in an integral column, else None."""
    if seq is None or isinstance(seq, Column):
        return None
    names = [seq] if isinstance(seq, str) else list(seq)
    if not names or not all(isinstance(c, str) for c in names):
        return None
    kind = df.schema[names[-1]].dataType.typeName()
    if kind not in ("long", "integer", "short", "byte"):
        return None
    return names[:-1], names[-1]


# The level-one key packs (offset inside the bucket, low bits of the sequence)
# into a non-negative BIGINT; the bucket width decides how many low bits fit.
MIN_LOW_BITS = 8


def _low_bits(w_us: int) -> int:
    return 62 - max(1, (w_us - 1).bit_length())


def _two_level(
    ticks: DataFrame,
    w_us: int,
    time: str,
    p: Column | None,
    inst: list[str],
    outer: list[str],
    inner: str,
    label: str,
    keys: bool,
    from_bars: bool = False,
) -> DataFrame:
    """Bars whose ties go to the lowest (outer..., inner) with an integral ``inner``.

    Level one groups by series, bucket, the ``outer`` columns and the high
    bits of ``inner``; inside such a group the tick order (time, inner) is
    exactly the order of one BIGINT, (offset in bucket << k) | low bits of
    inner, so open and close are ``min_by`` over longs: a hash aggregate with
    map-side partial aggregation and no wide arithmetic per tick.  Level two
    merges the level-one bars of a series and bucket (usually one or two) by
    the exact (time, outer..., inner) key rebuilt from the level-one minima.

    ``from_bars`` rolls up bars (open, high, low, close, volume columns)
    instead of ticks priced by ``p``.
    """
    k = _low_bits(w_us)
    mask = (1 << k) - 1
    width = F.lit(w_us)
    us = epoch_micros(F.col(time))
    seq = F.col(inner).cast("bigint")
    bucket = us - F.pmod(us, width)
    offset = us - bucket
    low = seq.bitwiseAND(F.lit(mask))
    okey = F.shiftleft(offset, k).bitwiseOR(low)
    ckey = F.shiftleft(width - F.lit(1) - offset, k).bitwiseOR(low)
    part = ticks.groupBy(
        *[F.col(c) for c in inst + outer], bucket.alias(_BUCKET), F.shiftright(seq, k).alias("_hi")
    ).agg(
        *_measures(p, okey, ckey, from_bars),
        F.min(okey).alias("_ok"),
        F.min(ckey).alias("_ck"),
    )
    b, hi = F.col(_BUCKET), F.col("_hi")
    first_us = b + F.shiftright(F.col("_ok"), k)
    last_us = b + width - F.lit(1) - F.shiftright(F.col("_ck"), k)
    open_seq = F.shiftleft(hi, k).bitwiseOR(F.col("_ok").bitwiseAND(F.lit(mask)))
    close_seq = F.shiftleft(hi, k).bitwiseOR(F.col("_ck").bitwiseAND(F.lit(mask)))
    part = part.select(
        *inst, _BUCKET, *BAR_VALUES, *outer,
        first_us.alias("_first_us"), last_us.alias("_last_us"), open_seq.alias("_open_seq"), close_seq.alias("_close_seq"),
    )
    first, _ = tie_keys(part, "_first_us", [*outer, "_open_seq"], time_is_micros=True)
    _, last = tie_keys(part, "_last_us", [*outer, "_close_seq"], time_is_micros=True)
    aggs = [
        F.min_by("open", first).alias("open"),
        high_price(F.col("high")).alias("high"),
        F.min("low").alias("low"),
        F.min_by("close", last).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    ]
    if keys:
        aggs += [F.min(first).alias(OPEN_KEY), F.min(last).alias(CLOSE_KEY)]
    merged = part.groupBy(*[F.col(c) for c in inst], _BUCKET).agg(*aggs)
    out = [*inst, F.timestamp_micros(F.col(_BUCKET)).alias(label), *BAR_VALUES]
    if keys:
        out += [OPEN_KEY, CLOSE_KEY]
    return merged.select(*out)


def rebar(
    bars: DataFrame,
    width: float,
    *,
    from_width: float | None = None,
    time: str = "bar_start",
    instrument: str | Sequence[str] | None = None,
    seq: str | Column | Sequence[str | Column] | None = None,
    label: str | None = None,
    keys: bool = False,
) -> DataFrame:
    """Roll bars up to ``width`` seconds.

    Open is the open of the earliest bar and close the close of the latest
    (ties to the lowest ``seq``), high the largest high, low the smallest low
    and volume the summed volume.  Bars that carry tie keys (``ohlcv(...,
    keys=True)``) are merged by those keys, which makes the result equal to
    bars computed from the ticks directly.  ``from_width``, when given, must
    divide ``width``; the check runs before anything is read.
    """
    w_us = width_micros(width)
    if from_width is not None:
        f_us = width_micros(from_width)
        if w_us % f_us != 0:
            raise ValueError(f"bar width {width} s is not a whole multiple of the input width {from_width} s")
    inst = _names(instrument)
    label = label or time
    _check_names(inst, label)
    t = F.col(time)
    carried = OPEN_KEY in bars.columns and CLOSE_KEY in bars.columns
    split = None if carried else _integral_sequence(bars, seq)
    if split is not None and _low_bits(w_us) >= MIN_LOW_BITS:
        outer, inner = split
        outer = [c for c in outer if c not in inst]
        dated = as_instants(bars, time).where(t.isNotNull())
        return _two_level(dated, w_us, time, None, inst, outer, inner, label, keys, from_bars=True)
    if carried:
        okey, ckey = F.col(OPEN_KEY), F.col(CLOSE_KEY)
    else:
        okey, ckey = tie_keys(bars, time, seq)
    aggs = [
        F.min_by("open", okey).alias("open"),
        high_price(F.col("high")).alias("high"),
        F.min("low").alias("low"),
        F.min_by("close", ckey).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    ]
    if keys:
        aggs += [F.min(okey).alias(OPEN_KEY), F.min(ckey).alias(CLOSE_KEY)]
    grouped = bars.where(t.isNotNull()).groupBy(
        *[F.col(c) for c in inst], bucket_start_micros(t, width).alias(_BUCKET)
    )
    out = [*inst, F.timestamp_micros(F.col(_BUCKET)).alias(label), *BAR_VALUES]
    if keys:
        out += [OPEN_KEY, CLOSE_KEY]
    return grouped.agg(*aggs).select(*out)


def multi_width_bars(
    ticks: DataFrame,
    widths: Iterable[float],
    *,
    time: str = "ts",
    price: str | Column = "ask",
    instrument: str | Sequence[str] | None = None,
    seq: str | Column | Sequence[str | Column] | None = None,
    label: str = "bar_start",
    width_column: str = "width_seconds",
) -> DataFrame:
    """Bars at several widths from one scan of the ticks.

    Ticks are aggregated once, to bars of the greatest width that divides all
    the others; ``wider_bars`` rolls those up.  Columns and rules are those of
    ``wider_bars``.
    """
    us = _distinct_widths(widths)
    narrow = ohlcv(
        ticks, gcd(*us) / 1e6, time=time, price=price, instrument=instrument, seq=seq, label=label
    )
    return wider_bars(narrow, widths, time=label, instrument=instrument, width_column=width_column)


def wider_bars(
    bars: DataFrame,
    widths: Iterable[float],
    *,
    time: str = "bar_start",
    instrument: str | Sequence[str] | None = None,
    width_column: str = "width_seconds",
) -> DataFrame:
    """Bars of one width rolled up to several widths in one aggregation.

    Every width must be a whole multiple of the width of ``bars``, which hold
    one row per series and start, as ``ohlcv`` and ``rebar`` give them; so the
    start alone tells which open and close count.  Each bar is paired with
    every width, so only bars are copied, never ticks.  Rows
    carry ``width_column`` (BIGINT seconds when all widths are whole, else
    DOUBLE), the instrument, ``time`` and the bar values.
    """
    us = _distinct_widths(widths)
    inst = _names(instrument)
    start, width = epoch_micros(F.col(time)), F.col("_w_us")
    paired = bars.where(F.col(time).isNotNull()).withColumn("_w_us", F.explode(F.array(*[F.lit(w) for w in us])))
    merged = paired.groupBy("_w_us", *inst, (start - F.pmod(start, width)).alias(_BUCKET)).agg(
        *_measures(None, start, -start, from_bars=True)
    )
    whole = all(w % 1_000_000 == 0 for w in us)
    seconds = (width / F.lit(1_000_000)).cast("bigint") if whole else width / F.lit(1e6)
    return merged.select(
        seconds.alias(width_column), *inst, F.timestamp_micros(F.col(_BUCKET)).alias(time), *BAR_VALUES
    )


def _distinct_widths(widths: Iterable[float]) -> list[int]:
    us = sorted({width_micros(w) for w in widths})
    if not us:
        raise ValueError("no bar widths given")
    return us


def tumbling_window(ticks: DataFrame, width: float, *, time: str = "ts", column: str = "window") -> DataFrame:
    """Assign each tick its fixed event-time window ``[start, start + width)``, epoch aligned."""
    w_us = width_micros(width)
    return ticks.withColumn(column, F.window(F.col(time), f"{w_us} microseconds"))


def window_start(df: DataFrame, *, window: str = "window", column: str = "timestamp", epoch: bool = True) -> DataFrame:
    """Write the window start into the row, as epoch seconds (DOUBLE) or as TIMESTAMP."""
    start = F.col(f"{window}.start")
    value = (epoch_micros(start) / F.lit(1e6)) if epoch else start
    return df.withColumn(column, value)


def window_bars(
    ticks: DataFrame,
    width: float,
    *,
    time: str = "ts",
    price: str | Column = "ask",
    instrument: str | Sequence[str] | None = None,
    seq: str | Column | Sequence[str | Column] | None = None,
    label: str = "timestamp",
) -> DataFrame:
    """Bars by event-time windows (``tumbling_window`` + ``window_start``).

    Same bars as ``ohlcv``; the label is the window start in epoch seconds.
    """
    inst = _names(instrument)
    _check_names(inst, label)
    p = price_column(price)
    priced = as_instants(ticks, time).where(F.col(time).isNotNull() & p.isNotNull())
    okey, ckey = tie_keys(priced, time, seq)
    windowed = tumbling_window(priced, width, time=time)
    bars = windowed.groupBy(*[F.col(c) for c in inst], "window").agg(
        open_price(p, okey).alias("open"),
        high_price(p).alias("high"),
        low_price(p).alias("low"),
        close_price(p, ckey).alias("close"),
        tick_volume().alias("volume"),
    )
    return window_start(bars, column=label).select(*inst, label, *BAR_VALUES)
