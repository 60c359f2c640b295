"""Streaming bars: append mode with a watermark across restarts, and keyed-table upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import rows
from tickbars.operators.bars import ohlcv
from tickbars.operators.tables import read_bars, upsert
from tickbars.streaming.bars import append_bars, run_to_parquet, upsert_bars

SCHEMA = "quote_id bigint, ts timestamp, symbol string, ask double"


def land(spark, folder: str, name: str, ticks: list[tuple]) -> None:
    df = spark.createDataFrame(
        [(i, f"2020-01-02 {t}", "EURUSD", a) for i, t, a in ticks], "quote_id bigint, t string, symbol string, ask double"
    ).select("quote_id", F.to_timestamp("t").alias("ts"), "symbol", "ask")
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*/*.parquet")


def test_append_mode_emits_final_bars_and_drops_late_ticks(spark, tmp):
    src, sink, ckpt = f"{tmp}/src", f"{tmp}/sink", f"{tmp}/ckpt"
    runs = [
        [(1, "17:00:00", 1.0), (2, "17:04:00", 2.0), (3, "17:05:30", 3.0)],
        [(4, "17:02:00", 9.0), (5, "17:07:00", 4.0)],
        [(6, "17:03:00", 0.5), (7, "17:12:00", 5.0)],
    ]
    seen = []
    for i, ticks in enumerate(runs):
        land(spark, src, f"run{i}", ticks)
        bars = append_bars(stream(spark, src), 300, "60 seconds", instrument="symbol", seq="quote_id")
        run_to_parquet(bars, sink, ckpt)
        got = spark.read.parquet(sink) if os.path.exists(sink) else None
        seen.append(sorted((r.bar_start.strftime("%H:%M"), r.open, r.high, r.low, r.close, r.volume) for r in got.collect()))
    assert seen[0] == []
    assert seen[1] == [("17:00", 1.0, 9.0, 1.0, 2.0, 3)]
    assert seen[2] == [("17:00", 1.0, 9.0, 1.0, 2.0, 3), ("17:05", 3.0, 4.0, 3.0, 4.0, 2)]


def test_upsert_stream_with_restart_equals_batch(spark, tmp):
    src, table, ckpt = f"{tmp}/src", f"{tmp}/table", f"{tmp}/ckpt"
    all_ticks = [
        [(1, "17:00:00", 1.0), (2, "17:04:00", 2.0), (3, "17:05:30", 3.0)],
        [(4, "17:02:00", 9.0), (5, "17:07:00", 4.0), (8, "17:00:00", 0.7)],
        [(6, "17:03:00", 0.5), (7, "17:12:00", 5.0), (9, "17:12:00", 6.0)],
    ]
    for i, ticks in enumerate(all_ticks):
        land(spark, src, f"run{i}", ticks)
        upsert_bars(spark, stream(spark, src), table, ckpt, 300, keys=["symbol", "bar_start"], instrument="symbol", seq="quote_id")
    batch = spark.read.parquet(f"{src}/*/*.parquet")
    want = ohlcv(batch, 300, instrument="symbol", seq="quote_id")
    assert rows(read_bars(spark, table)) == rows(want)


def test_upsert_is_idempotent_per_batch(spark, tmp):
    table = f"{tmp}/table"
    df = spark.createDataFrame(
        [(1, "2020-01-02 17:00:00", None, 1.0), (2, "2020-01-02 17:01:00", None, 2.0)], "quote_id bigint, t string, symbol string, ask double"
    ).withColumn("ts", F.to_timestamp("t"))
    part = ohlcv(df, 300, instrument="symbol", seq="quote_id", keys=True)
    upsert(spark, table, part, ["symbol", "bar_start"], batch_id=1)
    upsert(spark, table, part, ["symbol", "bar_start"], batch_id=1)
    got = [tuple(r) for r in read_bars(spark, table).select("symbol", "open", "close", "volume").collect()]
    assert got == [(None, 1.0, 2.0, 2)]
    upsert(spark, table, part, ["symbol", "bar_start"], batch_id=2)
    got = [tuple(r) for r in read_bars(spark, table).select("symbol", "open", "close", "volume").collect()]
    assert got == [(None, 1.0, 2.0, 4)]


def test_append_mode_equals_batch_when_nothing_is_late(spark, tmp):
    import datetime as dt
    import random

    rnd = random.Random(11)
    base = dt.datetime(2020, 1, 2, 17, 0)
    # Made-up ticks in time order, three symbols, with repeated times; landed in four files.
    ticks = []
    for i in range(240):
        t = base + dt.timedelta(seconds=i * 7 + rnd.choice([0, 0, 1]))
        ticks.append((i + 1, t, rnd.choice(["EURUSD", "USDJPY", None]), round(1 + rnd.random(), 4)))
    schema = "quote_id bigint, ts timestamp, symbol string, ask double"
    src, sink, ckpt = f"{tmp}/src", f"{tmp}/sink", f"{tmp}/ckpt"
    for n, start in enumerate(range(0, 240, 60)):
        spark.createDataFrame(ticks[start:start + 60], schema).coalesce(1).write.parquet(f"{src}/part{n}")
        bars = append_bars(stream(spark, src), 300, "60 seconds", instrument="symbol", seq="quote_id")
        run_to_parquet(bars, sink, ckpt)
    emitted = spark.read.parquet(sink)
    horizon = max(t[1] for t in ticks) - dt.timedelta(seconds=60)
    batch = ohlcv(spark.createDataFrame(ticks, schema), 300, instrument="symbol", seq="quote_id")
    closed = batch.where(F.col("bar_start") + F.expr("INTERVAL 300 SECONDS") <= F.lit(horizon))
    assert emitted.count() > 0
    assert rows(emitted.select(*batch.columns)) == rows(closed)
