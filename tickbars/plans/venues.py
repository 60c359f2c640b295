"""Jobs over ticks polled from several venues (``venue_ticks``): times in epoch seconds, prices as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.columns import cast_numeric, select_columns
from tickbars.functions.times import bucket_start_micros, event_time
from tickbars.operators.bars import ohlcv
from tickbars.operators.guards import require_valid
from tickbars.plans.common import output_folder, read_table
from tickbars.plans.sql_parts import tick_bars
from tickbars.plans.tick_lines import BAR_TEXT_SCHEMA, WIDTH
from tickbars.sinks.bars import bar_text_frame, write_json_lines
from tickbars.storage import delete_own

#: Columns of a typed tick table and the types of those that a source may lack.
TICK_COLUMNS = ["ts", "ask", "bid", "volume", "symbol"]
TICK_TYPES = {"ts": "timestamp", "ask": "double", "bid": "double", "volume": "double"}


def epoch_ticks_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Venue ticks to a typed tick table and 300 s bars per symbol; one price that is no number fails the job."""
    ticks = read_table(spark, folder, "venue_ticks").withColumn("ts", event_time("epoch_seconds"))
    ticks = cast_numeric(ticks, ["ask", "bid"], strict=False)
    missing = F.when(F.col("ask").isNull(), "ask").when(F.col("bid").isNull(), "bid")
    ticks = require_valid(ticks.withColumn("reason", missing), ["ask", "bid"])
    out = output_folder(spark, "epoch_ticks_to_bars")
    try:
        select_columns(ticks, TICK_COLUMNS, TICK_TYPES).write.parquet(f"{out}/ticks")
        bars = ohlcv(ticks, WIDTH, instrument="symbol", seq="tick_id", skip_unpriced=False)
        write_json_lines(bar_text_frame(bars, instrument="symbol"), f"{out}/bars")
    except Exception:
        delete_own(spark, out)
        raise
    return spark.read.schema(BAR_TEXT_SCHEMA + ", symbol string").json(f"{out}/bars")


def price_outliers(ticks: DataFrame, tolerance: float = 0.005, others: int = 3) -> DataFrame:
    """Ticks whose ask is further than ``tolerance`` from the median of the other venues' prices.

    ``ticks`` holds tick_id, venue, symbol, ts and ask; rows that repeat a
    tick_id are copies.  A venue's price for a symbol and minute is the median
    of its asks there.  Ticks with fewer than ``others`` other venues are left
    out, since one broken feed could sway so small a median.
    """
    # one shuffle serves the copies, the venues' prices and the join back to the ticks
    place = ["symbol", "minute", "venue"]
    named = ticks.where("symbol is not null").withColumn("minute", bucket_start_micros("ts", 60))
    once = named.select(*place, "tick_id", "ask").repartition(*place).dropDuplicates([*place, "tick_id"])
    prices = once.groupBy(*place).agg(F.median("ask").alias("price"))

    minute = Window.partitionBy("symbol", "minute")
    ranked = prices.withColumn("rank", F.row_number().over(minute.orderBy("price", "venue"))).withColumn("n", F.count("*").over(minute))
    # without this venue n - 1 prices are left, with their middle at these ranks; later ones move up by one
    low, high = F.floor(F.col("n") / 2), F.floor((F.col("n") - 1) / 2) + 1
    at = lambda k: F.max(F.when(F.col("rank") == k, F.col("price"))).over(minute)
    middle = {f"p{k}": at(F.floor(F.col("n") / 2) + k) for k in range(3)}
    price_at = lambda k: F.when(k == low, F.col("p0")).when(k == low + 1, F.col("p1")).otherwise(F.col("p2"))
    shifted = lambda k: price_at(F.when(k < F.col("rank"), k).otherwise(k + 1))
    rivals = ranked.where(f"n > {others}").withColumns(middle).select(*place, ((shifted(low) + shifted(high)) / 2).alias("other_price"))

    deviation = (F.col("ask") - F.col("other_price")) / F.col("other_price")
    return (
        once.join(rivals, place)
        .select("tick_id", "venue", "symbol", F.timestamp_micros("minute").alias("minute_start"), "ask", "other_price", deviation.alias("deviation"))
        .where(F.abs("deviation") > tolerance)
    )


def venue_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks far from the other venues' price of the same symbol and minute, which point to broken feeds."""
    ticks = read_table(spark, folder, "venue_ticks").withColumn("ts", event_time("epoch_seconds"))
    return price_outliers(cast_numeric(ticks, "ask"))


# Result SQL: the same result stated in DuckDB SQL (tables as views under their names) -----------------

EPOCH_TICK_BARS_SQL = (
    "SELECT strftime(bar_start, '%Y-%m-%d %H:%M:%S') AS timestamp, open, high, low, close, volume, symbol FROM ("
    + tick_bars(
        "SELECT symbol, tick_id, CAST(round(epoch_seconds * 1e6) AS BIGINT) AS us, CAST(ask AS DOUBLE) AS price FROM venue_ticks",
        WIDTH,
        "price",
        "symbol",
        "tick_id",
    )
    + ")"
)
VENUE_OUTLIERS_SQL = """
    WITH ticks AS (
        SELECT DISTINCT tick_id, venue, symbol, make_timestamp(CAST(floor(epoch_seconds / 60) * 60000000 AS BIGINT)) AS minute_start,
               CAST(ask AS DOUBLE) AS ask
        FROM venue_ticks WHERE symbol IS NOT NULL
    ),
    prices AS (SELECT symbol, minute_start, venue, median(ask) AS price FROM ticks GROUP BY ALL),
    rivals AS (
        SELECT a.symbol, a.minute_start, a.venue, median(b.price) AS other_price
        FROM prices a JOIN prices b ON a.symbol = b.symbol AND a.minute_start = b.minute_start AND a.venue <> b.venue
        GROUP BY ALL HAVING count(*) >= 3
    )
    SELECT tick_id, venue, symbol, minute_start, ask, other_price, (ask - other_price) / other_price AS deviation
    FROM ticks JOIN rivals USING (symbol, minute_start, venue) WHERE abs((ask - other_price) / other_price) > 0.005"""
