"""Bars from in-memory tick lines: ordering, ties, buckets, NaN and validation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import rows
from tickbars.operators.bars import ohlcv, rebar
from tickbars.operators.guards import require_valid
from tickbars.sinks.bars import bar_text_frame
from tickbars.sources.lines import line_order
from tickbars.sources.ticks import csv_ticks, json_ticks


def line_frame(spark, lines, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")


def bars_from_lines(spark, lines, parse=csv_ticks, instrument=None, width=300, **kw):
    df = line_frame(spark, lines)
    parsed = require_valid(parse(df, instrument, **kw), ["ts", "ask"])
    bars = ohlcv(parsed, width, instrument=instrument, seq=line_order(df))
    return bar_text_frame(bars, instrument=instrument)


def test_one_series_csv(spark):
    assert rows(bars_from_lines(spark, fx.ONE_SERIES_CSV)) == rows(spark.createDataFrame(fx.ONE_SERIES_BARS))


def test_two_instruments_csv(spark):
    got = bars_from_lines(spark, fx.TWO_INSTRUMENTS_CSV, instrument="symbol")
    assert got.columns == ["timestamp", "open", "high", "low", "close", "volume", "symbol"]
    assert rows(got) == sorted(fx.TWO_INSTRUMENTS_BARS, key=lambda r: tuple(str(v) for v in r))


def test_json_lines(spark):
    assert rows(bars_from_lines(spark, fx.JSON_LINES, parse=json_ticks)) == fx.JSON_BARS


def test_ties_first_line_wins_both_ends(spark):
    assert rows(bars_from_lines(spark, fx.TIED_CSV)) == fx.TIED_BARS


def test_ties_numeric_sequence_uses_hash_aggregate(spark):
    df = spark.createDataFrame(
        [(3, "2020-01-02 17:00:00", 11.0), (1, "2020-01-02 17:00:00", 10.0), (2, "2020-01-02 17:01:00", 12.0), (4, "2020-01-02 17:01:00", 13.0)],
        "quote_id bigint, t string, ask double",
    ).withColumn("ts", F.to_timestamp("t"))
    bars = ohlcv(df, 300, seq="quote_id")
    assert [tuple(r) for r in bars.select("open", "high", "low", "close", "volume").collect()] == [(10.0, 13.0, 10.0, 12.0, 4)]
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_width_420_is_epoch_aligned(spark):
    got = rows(bars_from_lines(spark, fx.ONE_SERIES_CSV, width=420))
    assert [(r[0], r[5]) for r in got] == [
        ("2020-01-02 16:55:00", 2), ("2020-01-02 17:02:00", 3), ("2020-01-02 17:09:00", 2), ("2020-01-02 17:16:00", 1)
    ]


def test_weekly_bucket_starts_thursday(spark):
    got = rows(bars_from_lines(spark, ["20240103 120000000,1.0,0.9,0"], width=7 * 86400))
    assert got[0][0] == "2023-12-28 00:00:00"


def test_before_epoch_floors_down(spark):
    got = rows(bars_from_lines(spark, ["19691231 2359595,1.0,0.9,0"]))
    assert got[0][0] == "1969-12-31 23:55:00"


def test_nan_ignored_by_high_and_low(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, float("nan")), (3, 2.0), (10, float("nan"))], "quote_id bigint, ask double"
    ).withColumn("ts", F.timestamp_seconds(F.when(F.col("quote_id") < 10, F.col("quote_id")).otherwise(F.lit(1000))))
    got = {r["bar_start"].isoformat(): r for r in ohlcv(df, 300, seq="quote_id").collect()}
    a = got["1970-01-01T00:00:00"]
    assert (a.open, a.high, a.low, a.close, a.volume) == (1.0, 2.0, 1.0, 2.0, 3)
    b = got["1970-01-01T00:15:00"]
    assert math.isnan(b.open) and math.isnan(b.high) and math.isnan(b.low) and b.volume == 1


def test_source_time_zone(spark):
    got = rows(bars_from_lines(spark, ["20200102 170000000,1.0,0.9,0"], source_tz="America/New_York"))
    assert got[0][0] == "2020-01-02 22:00:00"
    gap = rows(bars_from_lines(spark, ["20240310 023000000,1.0,0.9,0"], source_tz="America/New_York"))
    assert gap[0][0] == "2024-03-10 07:30:00"


@pytest.mark.parametrize("line,reason", fx.BAD_CSV_LINES)
def test_csv_checks_name_first_failure(spark, line, reason):
    got = csv_ticks(line_frame(spark, [line])).select("reason").collect()[0][0]
    assert got == reason


@pytest.mark.parametrize("line,reason", fx.BAD_JSON_LINES)
def test_json_checks_name_first_failure(spark, line, reason):
    got = json_ticks(line_frame(spark, [line])).select("reason").collect()[0][0]
    assert got == reason


def test_json_symbol_missing_vs_null(spark):
    lines = [
        '{"timestamp": "20200102 170000000", "ask": 1.1, "bid": 1.0, "volume": 0, "symbol": null}',
        '{"timestamp": "20200102 170000000", "ask": 1.1, "bid": 1.0, "volume": 0}',
        '{"timestamp": "20200102 170000000", "ask": 1.1, "bid": 1.0, "volume": 0, "symbol": 7}',
    ]
    got = [tuple(r) for r in json_ticks(line_frame(spark, lines), "symbol").select("symbol", "reason").orderBy("line_no").collect()]
    assert got == [(None, None), (None, "symbol_missing"), ("7", None)]


@pytest.mark.parametrize("line,_", fx.BAD_CSV_LINES)
def test_one_bad_line_fails_the_job(spark, line, _):
    with pytest.raises(Exception, match="invalid tick line"):
        bars_from_lines(spark, [*fx.ONE_SERIES_CSV, line]).collect()


def test_bad_line_fails_even_when_only_counting(spark):
    with pytest.raises(Exception, match="invalid tick line"):
        bars_from_lines(spark, [*fx.ONE_SERIES_CSV, "20200102 170000000,1.1,zz,0"]).count()


def test_rebar_equals_direct(spark):
    df = line_frame(spark, fx.ONE_SERIES_CSV)
    parsed = require_valid(csv_ticks(df), ["ts", "ask"])
    fine = ohlcv(parsed, 300, seq=line_order(df), keys=True)
    wide = bar_text_frame(rebar(fine, 900, from_width=300))
    assert rows(wide) == [
        ("2020-01-02 17:00:00", 1.121, 1.123, 1.119, 1.122, 5),
        ("2020-01-02 17:15:00", 1.125, 1.125, 1.124, 1.124, 3),
    ]
    with pytest.raises(ValueError):
        rebar(fine, 420, from_width=300)


def test_width_must_be_positive(spark):
    df = line_frame(spark, fx.ONE_SERIES_CSV)
    for w in (0, -300):
        with pytest.raises(ValueError):
            ohlcv(csv_ticks(df), w)


def test_sequence_column_that_names_the_series(spark):
    df = line_frame(spark, fx.TIED_CSV)
    parsed = require_valid(csv_ticks(df), ["ts", "ask"])
    got = ohlcv(parsed, 300, instrument="file_name", seq=["file_name", "line_no"])
    assert [tuple(r) for r in got.select("file_name", "open", "close", "volume").collect()] == [("f.csv", 10.0, 12.0, 4)]
