"""Bar series against the market's calendar: filled gaps, outages and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.aggregates import close_price, high_price, low_price, open_price, tie_keys
from tickbars.functions.times import bucket_start_micros, epoch_micros
from tickbars.functions.trading_hours import FIRST_OPENING, OPEN_SECONDS, WEEK, in_trading_hours
from tickbars.operators.bars import BAR_VALUES
from tickbars.plans.common import read_table
from tickbars.plans.quotes import quote_bars_by_instrument

def fill_gaps(bars: DataFrame, width: int, instrument: str) -> DataFrame:
    """Adds a flat bar without volume for every empty bucket in trading hours between a series' bars.

    Its prices are the close before it; ``filled`` tells the two apart.
    """
    at = F.unix_seconds("bar_start")
    after = F.lead(at).over(Window.partitionBy(instrument).orderBy("bar_start"))
    spans = bars.select(instrument, "close", (at + width).alias("low"), (after - width).alias("high")).where("low <= high")
    empty = spans.select(instrument, "close", F.explode(F.sequence("low", "high", F.lit(width).cast("long"))).alias("at"))
    price = [F.col("close").alias(c) for c in ("open", "high", "low", "close")]
    flat = empty.where(in_trading_hours(F.col("at"))).select(
        instrument, F.timestamp_seconds("at").alias("bar_start"), *price, F.lit(0).cast("long").alias("volume"), F.lit(True).alias("filled")
    )
    return bars.select(instrument, "bar_start", *BAR_VALUES, F.lit(False).alias("filled")).unionAll(flat)


def gaps(ticks: DataFrame, longer_than: int = 5, width: int = 60, time: str = "ts", instrument: str = "symbol") -> DataFrame:
    """Runs of more than ``longer_than`` empty buckets in trading hours, per instrument.

    All instruments are held against the same span, from the first to the last
    bucket that any of them fills.  The weekly closing ends a run.  Ticks
    without an instrument are ignored.
    """
    named = ticks.where(F.col(instrument).isNotNull() & F.col(time).isNotNull())
    bucket = F.floor(epoch_micros(time) / (width * 1_000_000))
    full = named.select(instrument, bucket.alias("at")).distinct()
    span = full.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = full.select(instrument).distinct().join(F.broadcast(span)).select(instrument, F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("at"))
    after = F.lead("at").over(Window.partitionBy(instrument).orderBy("at"))
    runs = full.unionAll(ends).select(instrument, (F.col("at") + 1).alias("a"), (after - 1).alias("b")).where("a <= b")
    opening, week, open_ = FIRST_OPENING // width, WEEK // width, OPEN_SECONDS // width
    number = lambda c: F.floor((F.col(c) - opening) / week)
    weeks = runs.select(instrument, "a", "b", F.explode(F.sequence(number("a"), number("b"))).alias("w"))
    start = F.greatest("a", F.col("w") * week + opening)
    end = F.least("b", F.col("w") * week + opening + open_ - 1)
    return weeks.select(
        instrument,
        F.timestamp_seconds(start * width).alias("gap_start"),
        F.timestamp_seconds((end + 1) * width).alias("gap_end"),
        (end - start + 1).cast("long").alias("empty_buckets"),
    ).where(F.col("empty_buckets") > longer_than)


def gap_filled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """300 s bars per symbol without holes in trading hours, for charts and models."""
    return fill_gaps(quote_bars_by_instrument(spark, folder), 300, "symbol")


def bar_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of the quote feed: more than five minutes without a quote of a symbol."""
    return gaps(read_table(spark, folder, "quotes"))


def tick_replay_free_bars(spark: SparkSession, folder: str) -> DataFrame:
    """300 s bars per symbol that count each quote once, and the replays left out of each."""
    quotes = read_table(spark, folder, "quotes")
    # copies agree in every column, so grouping by all that the bars need finds them
    once = quotes.groupBy("quote_id", "symbol", "ts", "ask").agg((F.count("*") - 1).alias("copies"))
    first, last = tie_keys(once, "ts", "quote_id")
    ask = F.col("ask")
    bars = once.groupBy("symbol", bucket_start_micros("ts", 300).alias("_at")).agg(
        open_price(ask, first).alias("open"),
        high_price(ask).alias("high"),
        low_price(ask).alias("low"),
        close_price(ask, last).alias("close"),
        F.count("*").alias("volume"),
        F.sum("copies").alias("replays"),
    )
    return bars.select("symbol", F.timestamp_micros("_at").alias("bar_start"), *BAR_VALUES, "replays")
