"""The OHLCV aggregates and the key that orders ticks inside a bar.

Open is the price of the earliest tick and close the price of the latest; on
equal times the tick that comes first in a caller-given sequence wins at
*both* ends.  Both are written as ``min_by(price, key)``:

* open key  = (time, seq)
* close key = (-time, seq)

``tie_keys`` builds the exact key.  When ``seq`` is one integral column the
pair is packed into one ``DECIMAL(38,0)`` (``time_us * 10^20 + seq + 2^63``),
a fixed-width value that keeps hash aggregation; other sequences (for
example ``file_name, line_no``) use a struct key.  Without a sequence, ties
are broken arbitrarily.  ``operators.bars.ohlcv`` avoids computing either key
per tick when the sequence ends in an integral column (see ``_two_level``).

High and low ignore NaN prices unless every price of the bar is NaN: Spark
orders NaN above all numbers, so ``min`` already ignores it and ``max`` runs
over ``nanvl(price, NULL)`` with a fallback.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions.times import epoch_micros

KEY_TYPE = "decimal(38,0)"
# A shifted BIGINT sequence number lies in [0, 2^64) < 10^20.
_SEQ_SPAN = Decimal(10**20)
_SEQ_SHIFT = Decimal(2**63)

OPEN_KEY = "open_key"
CLOSE_KEY = "close_key"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _seq_list(seq: str | Column | Sequence[str | Column] | None) -> list[Column]:
    if seq is None:
        return []
    if isinstance(seq, (str, Column)):
        return [_col(seq)]
    return [_col(s) for s in seq]


def _is_integral(df: DataFrame, c: Column) -> bool:
    return isinstance(df.select(c).schema.fields[0].dataType, _INTEGRAL)


def tie_keys(
    df: DataFrame,
    time: str | Column,
    seq: str | Column | Sequence[str | Column] | None = None,
    time_is_micros: bool = False,
) -> tuple[Column, Column]:
    """(open key, close key): the minimum of each picks the open or the close tick.

    ``time`` is a TIMESTAMP column, or epoch microseconds when ``time_is_micros``.
    ``seq`` columns must not be NULL.
    """
    us = _col(time) if time_is_micros else epoch_micros(time)
    seqs = _seq_list(seq)
    if not seqs:
        return us, -us
    if len(seqs) == 1 and _is_integral(df, seqs[0]):
        s = seqs[0].cast(KEY_TYPE) + F.lit(_SEQ_SHIFT).cast(KEY_TYPE)
        span = F.lit(_SEQ_SPAN).cast(KEY_TYPE)
        return us.cast(KEY_TYPE) * span + s, (-us).cast(KEY_TYPE) * span + s
    names = [f"s{i}" for i in range(len(seqs))]
    rest = [c.alias(n) for c, n in zip(seqs, names)]
    return F.struct(us.alias("t"), *rest), F.struct((-us).alias("t"), *rest)


def open_price(price: Column, open_key: Column) -> Column:
    return F.min_by(price, open_key)


def close_price(price: Column, close_key: Column) -> Column:
    return F.min_by(price, close_key)


def high_price(price: Column) -> Column:
    """Largest price ignoring NaN; NaN only when every price is NaN."""
    return F.coalesce(F.max(F.nanvl(price, F.lit(None).cast("double"))), F.max(price))


def low_price(price: Column) -> Column:
    """Smallest price; NaN sorts above numbers, so it only wins when all are NaN."""
    return F.min(price)


def tick_volume() -> Column:
    """Number of ticks, repeats included."""
    return F.count(F.lit(1))


# Price hooks: the price of a tick.  The default is the ask.
def ask_price(ask: str = "ask", bid: str = "bid") -> Column:
    return F.col(ask)


def bid_price(ask: str = "ask", bid: str = "bid") -> Column:
    return F.col(bid)


def mid_price(ask: str = "ask", bid: str = "bid") -> Column:
    """(ask + bid) / 2; NaN when ask is NaN, NULL when bid is NULL."""
    return (F.col(ask) + F.col(bid)) / F.lit(2.0)


PRICES = {"ask": ask_price, "bid": bid_price, "mid": mid_price}


def price_column(price: str | Column) -> Column:
    """A Column for ``price``: a hook name (ask, bid, mid), a column name or a Column."""
    if isinstance(price, Column):
        return price
    if price in PRICES:
        return PRICES[price]()
    return F.col(price)
