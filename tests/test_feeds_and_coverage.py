"""Feeds with odd lines, and the bar series against the trading calendar, checked in plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickbars.functions.times import use_utc
from tickbars.operators.bars import BAR_VALUES
from tickbars.plans import bar_lines, coverage, feeds, quotes
from tickbars.plans.files_job import bar_files_to_bar_files, main, ticks_to_bar_files
from tickbars.sources.bar_files import json_bars
from tickbars.sources.ticks import json_ticks


def _refuse(text):
    raise ValueError(text)


def _one_object(line):
    try:
        value = json.loads(line, parse_constant=_refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


GOOD = '{"timestamp":"20240304 170000123","ask":1.5,"bid":"1.4","volume":0,"symbol":null}'


@pytest.mark.parametrize(
    "line",
    [GOOD + " " + GOOD, GOOD + "," + GOOD, GOOD[:-1] + "} junk}", GOOD + "}", "[" + GOOD + "]", "", "{", "null", "[]", '"x"', "7",
     GOOD.replace('"', "'"), GOOD.replace("1.5", "NaN"), GOOD + "]}", GOOD + "] [" + GOOD],
)
def test_only_one_json_object_is_valid(spark, line):
    ticks = json_ticks(spark.createDataFrame([("f", 1, GOOD), ("f", 2, line)], "file_name string, line_no long, line string"), "symbol")
    assert [r.reason for r in ticks.orderBy("line_no").collect()] == [None, "not_json"]


@pytest.mark.parametrize("table, parse", [("iso_json_lines", "ticks"), ("bar_feed_json_lines", "bars")])
def test_json_verdicts_match_a_plain_parser(spark, data_dir, table, parse):
    lines = spark.read.parquet(f"{_folder(data_dir)}/{table}.parquet")
    parsed = json_ticks(lines, "pair", time_format="iso") if parse == "ticks" else json_bars(lines, "symbol")
    got = parsed.select("line", "reason").collect()
    assert any(r.reason for r in got)
    for r in got:
        assert (r.reason == "not_json") == (_one_object(r.line) is None), r.line


def test_iso_mid_bars_match_plain_python(spark, data_dir):
    use_utc(spark)
    groups = defaultdict(list)
    rows = spark.read.parquet(f"{_folder(data_dir)}/iso_json_lines.parquet").collect()
    for r in rows:
        o = _one_object(r.line)
        try:
            at = datetime.strptime(o["timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
            price, _ = (float(o["ask"]) + float(o["bid"])) / 2, float(o["volume"])
            pair = o["pair"]
        except (TypeError, KeyError, ValueError):
            continue
        groups[pair, int(at.timestamp()) // 300 * 300].append((at, r.file_name, r.line_no, price))
    want = {}
    for (pair, start), ticks in groups.items():
        first = min(ticks, key=lambda t: t[:3])
        last = min(ticks, key=lambda t: (-t[0].timestamp(), *t[1:3]))
        prices = [t[3] for t in ticks]
        label = datetime.fromtimestamp(start, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        want[pair, label] = (first[3], max(prices), min(prices), last[3], len(ticks))
    got = {(r.pair, r.timestamp): (r.open, r.high, r.low, r.close, r.volume) for r in feeds.iso_ticks_to_mid_bars(spark, _folder(data_dir)).collect()}
    assert got == want


def test_one_series_roll_up_is_the_same_from_both_file_types(spark, data_dir):
    bars = feeds.rebar_one_series_bars(spark, _folder(data_dir)).collect()
    by_type = {t: sorted(tuple(r)[1:] for r in bars if r.file_type == t) for t in ("csv", "json")}
    assert by_type["csv"] == by_type["json"]
    assert sum(r[-1] for r in by_type["csv"]) == spark.read.parquet(f"{_folder(data_dir)}/pair_csv_lines.parquet").count()


def _open(minute):
    at = datetime.fromtimestamp(minute * 60, timezone.utc)
    day, hour = at.weekday(), at.hour
    return day < 4 or (day == 4 and hour < 22) or (day == 6 and hour >= 22)


def test_gap_report_matches_a_minute_by_minute_walk(spark, data_dir):
    rows = spark.read.parquet(f"{_folder(data_dir)}/quotes.parquet").where("symbol is not null").select("symbol", F.floor(F.unix_seconds("ts") / 60).alias("m"))
    seen = defaultdict(set)
    for r in rows.distinct().collect():
        seen[r.symbol].add(r.m)
    low, high = min(map(min, seen.values())), max(map(max, seen.values()))
    want = set()
    for symbol, full in seen.items():
        run = 0
        for m in range(low, high + 2):
            if m <= high and _open(m) and m not in full:
                run += 1
                continue
            if run > 5:
                want.add((symbol, (m - run) * 60, m * 60, run))
            run = 0
    got = coverage.bar_gap_report(spark, _folder(data_dir)).select("symbol", F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "empty_buckets")
    assert {tuple(r) for r in got.collect()} == want


def test_filled_bars_match_a_bucket_by_bucket_walk(spark, data_dir):
    plain = defaultdict(dict)
    for r in quotes.quote_bars_by_instrument(spark, _folder(data_dir)).select("symbol", F.unix_seconds("bar_start").alias("at"), "close").collect():
        plain[r.symbol][r.at] = r.close
    want = {}
    for symbol, closes in plain.items():
        for at in range(min(closes), max(closes), 300):
            price = closes.get(at, price if at > min(closes) else None)
            if at not in closes and _open(at // 60):
                want[symbol, at] = (price,) * 4 + (0,)
    got = coverage.gap_filled_bars(spark, _folder(data_dir)).where("filled").select("symbol", F.unix_seconds("bar_start"), *BAR_VALUES).collect()
    # as text, since a NaN price equals nothing
    assert len(got) == len(want) and {tuple(r)[:2]: repr(tuple(r)[2:]) for r in got} == {k: repr(v) for k, v in want.items()}


def test_hourly_bars_from_dirty_lines(spark, tmp):
    # made-up one-minute bars; volumes come as whole and fractional numbers and as text
    line = '{"timestamp":"2024-03-04 17:%02d:00","open":%s,"high":3,"low":1,"close":"%s","volume":%s,"symbol":%s}'
    good = [line % (k, k, k, v, "null") for k, v in enumerate(["12", "12.0", '"12.0"', "1.5", "1e3", '"0.5"'])]
    bad = [line % (0, 1, 1, v, '"x"') for v in ('"NaN"', '"many"', "null", '"Infinity"')] + ["not a bar"]
    rows = [("f", i, text) for i, text in enumerate([*bad, *good])]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp}/bar_feed_json_lines.parquet")
    spark.createDataFrame([r for r in rows if r[2] in good], "file_name string, line_no long, line string").write.parquet(f"{tmp}/bar_json_lines.parquet")
    want = [("2024-03-04 17:00:00", 0.0, 3.0, 1.0, 5.0, 1038, None)]
    assert [tuple(r) for r in feeds.rebar_json_bars_quarantine(spark, tmp).collect()] == want
    assert [tuple(r) for r in bar_lines.rebar_json_bars(spark, tmp).collect()] == want
    parsed = json_bars(spark.read.parquet(f"{tmp}/bar_feed_json_lines.parquet"))
    landed = feeds._landed(spark, parsed, f"{tmp}/out", ["line_no"])
    assert sorted(r.line_no for r in landed.collect()) == list(range(5, 11))
    quarantined = spark.read.parquet(f"{tmp}/out/landed/kind=quarantine").orderBy("line_no").collect()
    assert [(r.line, r.reason) for r in quarantined] == [(b, "volume") for b in bad[:4]] + [("not a bar", "not_json")]


def test_filled_and_replay_free_bars_keep_their_laws(spark, data_dir):
    plain = quotes.quote_bars_by_instrument(spark, _folder(data_dir)).cache()
    filled = coverage.gap_filled_bars(spark, _folder(data_dir)).cache()
    assert filled.where("not filled").drop("filled").exceptAll(plain).isEmpty() and filled.where("not filled").count() == plain.count()
    assert filled.groupBy("symbol", "bar_start").count().where("count > 1").isEmpty()
    times = [r[0] for r in filled.where("filled").select(F.unix_seconds("bar_start") / 60).distinct().collect()]
    assert times and all(map(_open, times))
    once = coverage.tick_replay_free_bars(spark, _folder(data_dir))
    again = once.withColumn("volume", F.col("volume") + F.col("replays")).drop("replays")
    assert again.exceptAll(plain).isEmpty() and again.count() == plain.count()
    assert once.agg(F.sum("volume")).first()[0] == spark.read.parquet(f"{_folder(data_dir)}/quotes.parquet").select("quote_id").distinct().count()
    for table in (plain, filled):
        table.unpersist()


def test_file_job_quarantine_reruns_and_numbers_exactly(spark, tmp):
    # made-up ticks over two files, each with one bad line
    os.makedirs(f"{tmp}/in")
    for name, bad in (("a", 3), ("b", 1)):
        with open(f"{tmp}/in/{name}.csv", "w") as f:
            f.writelines("bad\n" if i == bad else f"20240304 17000{i}000,1.{i},1.0,1\n" for i in range(1, 6))
    for _ in range(2):
        ticks_to_bar_files(spark, f"{tmp}/in/*.csv", f"{tmp}/out", file_type="csv", quarantine=f"{tmp}/bad", overwrite=True, price="mid")
        bad = spark.read.parquet(f"{tmp}/bad/lines").collect()
        assert sorted((os.path.basename(r.file_name), r.line_no, r.line, r.reason) for r in bad) == [("a.csv", 3, "bad", "field_count"), ("b.csv", 1, "bad", "field_count")]
        assert os.listdir(f"{tmp}/bad") == ["lines"]
        assert [r.volume for r in spark.read.json(f"{tmp}/out").collect()] == [8]


@pytest.mark.parametrize("name", ["ask", "bid", "volume", "line_no", "reason", "timestamp"])
def test_instrument_names_of_other_columns_are_refused_before_reading(spark, tmp, name):
    with pytest.raises(ValueError, match="clashes"):
        ticks_to_bar_files(spark, f"{tmp}/none", f"{tmp}/out", instrument=name)
    with pytest.raises(ValueError, match="clashes"):
        bar_files_to_bar_files(spark, f"{tmp}/none", f"{tmp}/out", 3600, instrument=name)


@pytest.mark.parametrize("options", [["--watch", "--checkpoint", "c", "--overwrite"], ["--from-bars", "60", "--quarantine", "q"], ["--continuous"]])
def test_options_without_meaning_are_refused(options):
    with pytest.raises(SystemExit):
        main(["--input", "i", "--output", "o", *options])


def test_time_column_without_zone_gives_the_same_window_bars(spark):
    from tickbars.operators.bars import window_bars

    use_utc(spark)
    start = datetime(2024, 3, 4, 17)
    rows = spark.createDataFrame([(i, start + timedelta(seconds=i * 40), float(i)) for i in range(20)], "id long, ts timestamp_ntz, ask double")
    zoned = rows.withColumn("ts", F.col("ts").cast("timestamp"))
    assert sorted(window_bars(rows, 300, seq="id").collect()) == sorted(window_bars(zoned, 300, seq="id").collect())
