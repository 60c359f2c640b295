"""Reruns leave tables unchanged; the event table resamples to the published bar counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import rows
from tickbars.operators.tables import read_bars
from tickbars.plans import events, quotes
from tickbars.sinks.bars import write_partitioned

EVENT_BAR_COUNTS = {"sf0.001": 987, "sf0.01": 8953}


def test_partitioned_bars_rerun_replaces_days(spark, data_dir, tmp):
    folder = os.path.join(data_dir, "sf0.001")
    table = os.path.join(tmp, "bars")
    first = rows(quotes.bars_partitioned_by_day(spark, folder, table))
    second = rows(quotes.bars_partitioned_by_day(spark, folder, table))
    assert first == second


def test_arrival_day_rerun_changes_nothing(spark, data_dir, tmp):
    folder = os.path.join(data_dir, "sf0.001")
    table = os.path.join(tmp, "upserts")
    q = quotes.quotes(spark, folder).withColumn("_arrival", F.to_date("received_at"))
    days = sorted(r[0] for r in q.select("_arrival").distinct().collect())[:3]
    for d in days:
        quotes.run_arrival_day(spark, q.where(F.col("_arrival") == d), table, d.toordinal())
    before = rows(read_bars(spark, table))
    quotes.run_arrival_day(spark, q.where(F.col("_arrival") == days[1]), table, days[1].toordinal())
    quotes.run_arrival_day(spark, q.where(F.col("_arrival") == days[2]), table, days[2].toordinal())
    assert rows(read_bars(spark, table)) == before


@pytest.mark.parametrize("name", sorted(EVENT_BAR_COUNTS))
def test_event_bars(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    bars = events.event_value_bars(spark, folder)
    assert bars.count() == EVENT_BAR_COUNTS[name]
    assert_same(bars, duck(folder), events.EVENT_VALUE_BARS_SQL)


def test_jobs_on_empty_quotes(spark, tmp):
    empty = os.path.join(tmp, "empty")
    schema = "quote_id bigint, ts timestamp, received_at timestamp, symbol string, ask double, bid double, volume double"
    spark.createDataFrame([], schema).write.parquet(os.path.join(empty, "quotes.parquet"))
    assert quotes.late_tick_bar_upsert(spark, empty).count() == 0
    assert quotes.bars_partitioned_by_day(spark, empty).count() == 0
    assert quotes.quote_bars_by_instrument(spark, empty).count() == 0


def files_by_day(table):
    days = [d for d in os.listdir(table) if d.startswith("day=")]
    return {d: len([f for f in os.listdir(os.path.join(table, d)) if f.endswith(".parquet")]) for d in days}


def test_partitioned_write_gives_large_days_more_files(spark, tmp):
    mostly_one = F.when(F.col("id") % 10 == 0, F.col("id") % 50).otherwise(F.lit(1))
    df = spark.range(0, 400_000, 1, 8).select(mostly_one.alias("day"), F.rand(1).alias("value"))
    write_partitioned(df, f"{tmp}/whole", ["day"])
    assert set(files_by_day(f"{tmp}/whole").values()) == {1}
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "500KB")
    try:
        write_partitioned(df, f"{tmp}/split", ["day"])
    finally:
        spark.conf.set(size, before)
    assert files_by_day(f"{tmp}/split")["day=1"] > 3
    assert spark.read.parquet(f"{tmp}/split").count() == 400_000
