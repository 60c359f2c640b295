"""Jobs over a typed quote table.

``quotes``: ``quote_id BIGINT`` (arrival sequence), ``ts TIMESTAMP`` (event
time), ``received_at TIMESTAMP``, ``symbol STRING``, ``ask``, ``bid``,
``volume DOUBLE``.  Every row is one tick, replays included.  On equal
times the lowest ``quote_id`` gives both open and close; being one integral
column it packs with the time into a fixed-width key, so all bar jobs here
plan as hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.aggregates import mid_price
from tickbars.operators.bars import BAR_VALUES, multi_width_bars as _multi_width, ohlcv, window_bars
from tickbars.operators.tables import read_bars, upsert
from tickbars.plans.common import output_folder, read_table
from tickbars.plans.sql_parts import bar_aggs, bucket_us, tick_bars
from tickbars.sinks.bars import bar_text_frame, write_json_lines, write_partitioned

WIDTH = 300
SEQ = "quote_id"
INSTRUMENT = "symbol"
KEYS = [INSTRUMENT, "bar_start"]
ARRIVAL = "arrival_date"


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quotes")


def quote_bars(q: DataFrame, width: float = WIDTH, price="ask", instrument: str | None = INSTRUMENT, keys: bool = False) -> DataFrame:
    """Bars of a quote table: per symbol (or pooled), lowest quote_id wins ties."""
    return ohlcv(q, width, time="ts", price=price, instrument=instrument, seq=SEQ, keys=keys)


def quote_bars_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """300 s ask bars per symbol, kept typed (bar_start TIMESTAMP)."""
    return quote_bars(quotes(spark, folder))


def quote_bars_one_series(spark: SparkSession, folder: str) -> DataFrame:
    """300 s ask bars of all quotes pooled into one series."""
    return quote_bars(quotes(spark, folder), instrument=None)


def window_bars_epoch_label(spark: SparkSession, folder: str) -> DataFrame:
    """300 s bars per symbol by event-time windows, labelled by window start in epoch seconds."""
    return window_bars(quotes(spark, folder), WIDTH, instrument=INSTRUMENT, seq=SEQ, label="timestamp")


def bid_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """300 s bars per symbol from bid prices; quotes without a bid are left out."""
    return quote_bars(quotes(spark, folder), price="bid")


def mid_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """300 s bars per symbol from (ask + bid) / 2; quotes without a bid are left out."""
    return quote_bars(quotes(spark, folder), price=mid_price())


def multi_width_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars per symbol at 1, 5, 15, 60, 240 minutes and one day from one scan."""
    return _multi_width(
        quotes(spark, folder), [60, 300, 900, 3600, 14400, 86400], time="ts", instrument=INSTRUMENT, seq=SEQ
    )


def weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day bars per symbol, aligned to the 1970 epoch (they start on Thursdays)."""
    return quote_bars(quotes(spark, folder), width=7 * 86400)


def custom_width_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-minute bars per symbol, aligned to the epoch rather than to clock hours."""
    return quote_bars(quotes(spark, folder), width=420)


def bars_partitioned_by_day(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """300 s bars per symbol written as a table partitioned by UTC date; reruns replace whole days."""
    bars = quote_bars(quotes(spark, folder)).withColumn("bar_date", F.to_date("bar_start"))
    table = table or output_folder(spark, "bars_partitioned_by_day")
    write_partitioned(bars, table, ["bar_date"])
    return spark.read.schema(bars.schema).parquet(table).select(*KEYS[:1], "bar_start", *BAR_VALUES, "bar_date")


def late_tick_bar_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Daily runs by arrival date: each day's quotes update the bars they touch in a keyed table.

    Batches are the UTC dates of ``received_at``, run in order with the date
    (days since year 1) as batch id.  One pass over the quotes builds every
    day's partial bars (grouped by arrival date, symbol and bucket, with tie
    keys) and writes them partitioned by arrival date; each run then adds
    its day's partial bars to the table.  The result is
    the same as recomputing each touched bar over all quotes received so
    far.  Reruns of a batch change nothing.
    """
    work = output_folder(spark, "late_tick_bar_upsert")
    table = table or f"{work}/bars"
    arrivals = f"{work}/arrivals"
    q = quotes(spark, folder).withColumn(ARRIVAL, F.to_date("received_at"))
    partial = ohlcv(q, WIDTH, instrument=[ARRIVAL, INSTRUMENT], seq=SEQ, keys=True)
    write_partitioned(partial, arrivals, [ARRIVAL])
    landed = spark.read.schema(partial.schema).parquet(arrivals)
    days = sorted(r[0] for r in landed.select(ARRIVAL).distinct().collect())
    for day in days:
        upsert(spark, table, landed.where(F.col(ARRIVAL) == F.lit(day)).drop(ARRIVAL), KEYS, day.toordinal())
    if not days:
        return spark.createDataFrame([], partial.select(*KEYS, *BAR_VALUES).schema)
    return read_bars(spark, table).select(*KEYS, *BAR_VALUES)


def run_arrival_day(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge one arrival day's quotes into the keyed bar table."""
    upsert(spark, table, quote_bars(batch, keys=True), KEYS, batch_id)


def bars_to_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """300 s bars per symbol written as JSON-lines files (NULL symbol kept as null) and read back."""
    bars = bar_text_frame(quote_bars(quotes(spark, folder)), instrument=INSTRUMENT)
    out = output_folder(spark, "bars_to_json_files")
    write_json_lines(bars, out)
    schema = "timestamp string, open double, high double, low double, close double, volume bigint, symbol string"
    return spark.read.schema(schema).option("allowNonNumericNumbers", "true").json(out)


# Result SQL: the same result stated in DuckDB SQL (tables as views under their names) -----------------


def _quote_ticks(price: str) -> str:
    return f"SELECT symbol, quote_id, epoch_us(ts) AS us, {price} AS price FROM quotes WHERE ({price}) IS NOT NULL"


QUOTE_BARS_BY_SYMBOL_SQL = tick_bars(_quote_ticks("ask"), 300, "price", "symbol", "quote_id")
QUOTE_BARS_POOLED_SQL = tick_bars(_quote_ticks("ask"), 300, "price", "", "quote_id")
BID_BARS_BY_SYMBOL_SQL = tick_bars(_quote_ticks("bid"), 300, "price", "symbol", "quote_id")
MID_BARS_BY_SYMBOL_SQL = tick_bars(_quote_ticks("(ask + bid) / 2"), 300, "price", "symbol", "quote_id")
WEEKLY_BARS_BY_SYMBOL_SQL = tick_bars(_quote_ticks("ask"), 604800, "price", "symbol", "quote_id")
SEVEN_MINUTE_BARS_BY_SYMBOL_SQL = tick_bars(_quote_ticks("ask"), 420, "price", "symbol", "quote_id")
WINDOW_BARS_EPOCH_LABEL_SQL = (
    f"SELECT symbol, CAST({bucket_us('us', 300)} AS DOUBLE) / 1e6 AS timestamp, "
    f"{bar_aggs('price', 'quote_id')}, count(*) AS volume FROM ({_quote_ticks('ask')}) GROUP BY ALL"
)
MULTI_WIDTH_BARS_SQL = " UNION ALL ".join(
    f"SELECT CAST({w} AS BIGINT) AS width_seconds, * FROM ({tick_bars(_quote_ticks('ask'), w, 'price', 'symbol', 'quote_id')})"
    for w in (60, 300, 900, 3600, 14400, 86400)
)
DAILY_PARTITIONED_BARS_SQL = f"SELECT *, CAST(bar_start AS DATE) AS bar_date FROM ({QUOTE_BARS_BY_SYMBOL_SQL})"
BAR_TEXT_BY_SYMBOL_SQL = (
    "SELECT strftime(bar_start, '%Y-%m-%d %H:%M:%S') AS timestamp, open, high, low, close, volume, symbol "
    f"FROM ({QUOTE_BARS_BY_SYMBOL_SQL})"
)
