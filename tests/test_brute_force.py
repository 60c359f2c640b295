"""Bars against a pure-Python brute force on generated ticks, and the quarantine count law."""

from __future__ import annotations

import datetime as dt
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows
from tickbars.operators.bars import ohlcv
from tickbars.plans import tick_lines
from tickbars.plans.common import read_table
from tickbars.sources.ticks import csv_ticks

EPOCH = dt.datetime(1970, 1, 1)

# Generated ticks: (seq, micros since epoch, symbol, ask); times straddle 1970 and repeat often.
tick = st.tuples(
    st.integers(-(2**40), 2**40),
    st.integers(-3_000_000_000, 3_000_000_000).map(lambda u: u - u % 250_000),
    st.sampled_from(["A", "B", None]),
    st.one_of(st.floats(0.5, 2.0, allow_nan=False).map(lambda x: round(x, 4)), st.just(float("nan"))),
)


def brute_force(ticks, width_us):
    groups = {}
    for seq, us, sym, ask in ticks:
        start = us - (us % width_us)
        groups.setdefault((sym, start), []).append((us, seq, ask))
    out = []
    for (sym, start), ts in groups.items():
        first = min(ts, key=lambda t: (t[0], t[1]))
        last = min(ts, key=lambda t: (-t[0], t[1]))
        prices = [t[2] for t in ts]
        numbers = [p for p in prices if not math.isnan(p)]
        high = max(numbers) if numbers else float("nan")
        low = min(numbers) if numbers else float("nan")
        out.append((sym, EPOCH + dt.timedelta(microseconds=start), first[2], high, low, last[2], len(ts)))
    return out


def as_rows(values):
    plain = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in values]
    return sorted(plain, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ticks=st.lists(tick, min_size=1, max_size=60, unique_by=lambda t: t[0]), width=st.sampled_from([1, 60, 300, 420]))
def test_bars_equal_brute_force(spark, ticks, width):
    df = spark.createDataFrame(ticks, "seq bigint, us bigint, symbol string, ask double").withColumn("ts", F.timestamp_micros("us"))
    got = ohlcv(df.repartition(3), width, instrument="symbol", seq="seq")
    assert rows(got) == as_rows(brute_force(ticks, width * 1_000_000))


def test_quarantine_conserves_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    bars = tick_lines.csv_bars_with_quarantine(spark, folder)
    lines = read_table(spark, folder, "feed_csv_lines")
    invalid = csv_ticks(lines, "symbol").where(F.col("reason").isNotNull()).count()
    assert bars.agg(F.sum("volume")).first()[0] + invalid == lines.count()
