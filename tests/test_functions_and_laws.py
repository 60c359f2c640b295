"""Time arithmetic, projections and the laws the bars obey, on generated ticks."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tickbars.functions.columns import cast_numeric, select_columns
from tickbars.functions.times import bucket_index, bucket_start, epoch_seconds, event_time, floor_time, parse_tick_time
from tickbars.operators.bars import multi_width_bars, ohlcv, rebar, tumbling_window, window_bars, window_start
from tickbars.operators.guards import require_valid
from tickbars.sources.lines import line_order
from tickbars.sources.ticks import csv_ticks, json_ticks


def make_ticks(n: int, seed: int, symbols=("EURUSD", "USDJPY", None)) -> list[tuple]:
    """Random ticks with repeated times, repeated rows and a few NaN prices (made up for the test)."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 4, 21, 50)
    out = []
    for i in range(n):
        t = base + dt.timedelta(microseconds=rnd.choice([0, 1, 2, 3]) * 250_000 + rnd.randrange(0, 3 * 3600) * 1_000_000)
        ask = float("nan") if rnd.random() < 0.02 else round(1 + rnd.random(), 5)
        out.append((i + 1, t, rnd.choice(symbols), ask, round(ask - 0.0001, 5) if rnd.random() > 0.1 else None))
    out += [out[j] for j in rnd.sample(range(n), n // 20)]
    return out


SCHEMA = "quote_id bigint, ts timestamp, symbol string, ask double, bid double"


def test_bucket_arithmetic_equals_windows(spark):
    df = spark.createDataFrame(make_ticks(300, 1), SCHEMA)
    a = df.select("quote_id", bucket_start(bucket_index("ts", 300), 300).alias("s"), floor_time("ts", 300).alias("f"))
    b = window_start(tumbling_window(df, 300), column="w", epoch=False).select("quote_id", "w")
    joined = a.join(b, "quote_id").where((F.col("s") != F.col("w")) | (F.col("f") != F.col("w")))
    assert joined.count() == 0


def test_epoch_seconds_round_trip_and_pre_epoch(spark):
    df = spark.createDataFrame([("19691231 2359595",), ("20240304 0930152",)], "t string")
    got = df.select(parse_tick_time("t").alias("ts")).select(
        epoch_seconds("ts").alias("s"), event_time(epoch_seconds("ts")).alias("back"), "ts", bucket_index("ts", 300).alias("i")
    ).collect()
    assert got[0].s == pytest.approx(-0.5) and got[0].i == -1
    assert got[1].back == got[1].ts and got[1].ts.microsecond == 200000


def test_select_columns_and_casts(spark):
    df = spark.createDataFrame([("1.5", "x")], "a string, b string")
    out = select_columns(df, ["b", "missing", "a"], {"missing": "double"})
    assert out.columns == ["b", "missing", "a"] and dict(out.dtypes)["missing"] == "double"
    assert cast_numeric(df, "a").first().a == 1.5
    assert cast_numeric(df, ["b"], strict=False).first().b is None
    with pytest.raises(Exception):
        cast_numeric(df, "b").collect()


@pytest.mark.parametrize("seed", [3, 4])
def test_partitioning_and_row_order_do_not_matter(spark, seed):
    data = make_ticks(400, seed)
    shuffled = list(data)
    random.Random(seed).shuffle(shuffled)
    a = ohlcv(spark.createDataFrame(data, SCHEMA).coalesce(1), 300, instrument="symbol", seq="quote_id")
    b = ohlcv(spark.createDataFrame(shuffled, SCHEMA).repartition(7), 300, instrument="symbol", seq="quote_id")
    assert rows(a) == rows(b)


def test_bar_invariants(spark):
    df = spark.createDataFrame(make_ticks(500, 5), SCHEMA)
    bars = ohlcv(df, 300, instrument="symbol", seq="quote_id")
    clean = bars.where(~(F.isnan("open") | F.isnan("close") | F.isnan("high") | F.isnan("low")))
    bad = clean.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high")) | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0
    assert bars.agg(F.sum("volume")).first()[0] == df.count()


def test_rollups_equal_direct_bars(spark):
    df = spark.createDataFrame(make_ticks(500, 6), SCHEMA)
    five = ohlcv(df, 300, instrument="symbol", seq="quote_id", keys=True)
    for wide in (900, 3600):
        rolled = rebar(five, wide, from_width=300, instrument="symbol")
        assert rows(rolled) == rows(ohlcv(df, wide, instrument="symbol", seq="quote_id"))


def test_several_widths_equal_bars_of_each_width(spark):
    df = spark.createDataFrame(make_ticks(500, 7), SCHEMA)
    for widths in ([60, 300, 900, 3600], [420, 300], [0.5, 2]):
        got = multi_width_bars(df, widths, instrument="symbol", seq="quote_id")
        for width in widths:
            one = ohlcv(df, width, instrument="symbol", seq="quote_id")
            assert rows(got.where(F.col("width_seconds") == width).drop("width_seconds")) == rows(one)


def test_window_bars_equal_bucket_bars(spark):
    df = spark.createDataFrame(make_ticks(400, 8), SCHEMA)
    a = window_bars(df, 300, instrument="symbol", seq="quote_id", label="t").select(
        "symbol", F.timestamp_micros((F.col("t") * 1e6).cast("bigint")).alias("bar_start"), "open", "high", "low", "close", "volume"
    )
    assert rows(a) == rows(ohlcv(df, 300, instrument="symbol", seq="quote_id"))


def test_csv_and_json_lines_give_same_bars(spark):
    ticks = [t for t in make_ticks(200, 9, symbols=("EURUSD", "GBPUSD")) if t[3] == t[3]]
    fmt = "%Y%m%d %H%M%S%f"
    csv = [f"{t[1].strftime(fmt)},{t[3]},{t[3]},0,{t[2]}" for t in ticks]
    js = [json.dumps({"symbol": t[2], "volume": "0", "ask": t[3], "bid": str(t[3]), "timestamp": t[1].strftime(fmt)}) for t in ticks]

    def bars(lines, parse):
        df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
        return ohlcv(require_valid(parse(df, "symbol"), ["ts", "ask"]), 300, instrument="symbol", seq=line_order(df))

    assert rows(bars(csv, csv_ticks)) == rows(bars(js, json_ticks))
