"""Physical plan shape of the bar paths: shuffles, aggregate kinds, pruning, no Python."""

from __future__ import annotations

import os
import re

from tickbars.operators.bars import ohlcv
from tickbars.plans import quotes
from tickbars.plans.tick_lines import strict_bars


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_bars_hash_aggregates_long_keys_on_ticks(spark, data_dir):
    p = plan(quotes.quote_bars_by_instrument(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 2
    assert "HashAggregate" in p and "SortAggregate" not in p and "Sort " not in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    map_side = p[p.rfind("Exchange"):]
    assert "decimal" not in map_side, "per-tick keys must stay BIGINT"
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert "received_at" not in read_schema and "bid" not in read_schema and "volume" not in read_schema


def test_line_bars_never_sort_raw_lines(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pair_csv_lines.parquet"))
    p = plan(strict_bars(lines, "csv"))
    first_exchange = p.rfind("Exchange")
    below = p[first_exchange:]
    assert "Sort" not in below, "raw lines must reach the first shuffle through hash aggregation only"
    assert "HashAggregate" in below and "EvalPython" not in p


def test_bid_filter_is_pushed_to_the_scan(spark, data_dir):
    p = plan(quotes.bid_price_bars(spark, os.path.join(data_dir, "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(bid\)", p)


def test_tie_key_choice(spark):
    df = spark.createDataFrame([(1, "f", 1, 1.0)], "q bigint, f string, n bigint, ask double").selectExpr(
        "q", "f", "n", "ask", "timestamp_seconds(q) AS ts"
    )
    assert "SortAggregate" not in plan(ohlcv(df, 60, seq="q"))
    assert "SortAggregate" not in plan(ohlcv(df, 60, seq="q", keys=True))
    assert plan(ohlcv(df, 60, seq=["f", "n"])).count("Exchange") == 2
    assert plan(ohlcv(df, 60, seq="f")).count("Exchange") == 1
