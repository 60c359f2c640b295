"""New market jobs on small made-up quotes, against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from tests.conftest import rows
from tickbars.functions.times import use_utc
from tickbars.operators.series import numbered, with_latest
from tickbars.plans import venues

MONDAY = dt.datetime(2024, 3, 4)
QUOTES = "quote_id long, ts timestamp, symbol string, ask double, volume double"


def moment(seconds):
    return MONDAY + dt.timedelta(seconds=seconds)


def test_numbered_ticks_across_slices(spark):
    use_utc(spark)
    rng = random.Random(1)
    ticks = [(i, moment(rng.randrange(400)), rng.choice(["a", "a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(ticks, "q long, ts timestamp, s string").repartition(5)
    got = {r.q: r.at for r in numbered(df, "s", "ts", "q").collect()}
    for series in ("a", "b", None):
        order = sorted((t, q) for q, t, s in ticks if s == series)
        assert [got[q] for _, q in order] == list(range(len(order)))


def test_latest_value_before_each_event(spark):
    use_utc(spark)
    rng = random.Random(2)
    events = [(i, rng.choice(["a", "b", "c", None]), moment(rng.randrange(5000))) for i in range(300)]
    values = [(i, rng.choice("ab"), moment(rng.randrange(0, 5000, 7)), rng.choice([None, float(i)])) for i in range(60)]
    left = spark.createDataFrame(events, "e long, k string, t timestamp")
    right = spark.createDataFrame(values, "seq long, k string, t timestamp, v double")
    got = {r.e: r.v for r in with_latest(left, right, "k", "t", "v", "seq").collect()}
    assert len(got) == len(events)
    for e, k, t in events:
        known = [(at, -seq, v) for seq, key, at, v in values if key == k and at <= t and v is not None]
        assert got[e] == (max(known)[2] if known else None)


def test_outliers_against_the_other_venues(spark):
    use_utc(spark)
    rng = random.Random(3)
    ticks = [(i, f"v{rng.randrange(7)}", rng.choice("ab"), moment(rng.randrange(240)), rng.choice([1.0, 1.001, 1.002, 1.5, 0.9])) for i in range(200)]
    df = spark.createDataFrame([*ticks, *ticks[:20]], "tick_id long, venue string, symbol string, ts timestamp, ask double")
    want = []
    for i, venue, symbol, at, ask in ticks:
        prices = {}
        for _, v, s, t, a in ticks:
            if s == symbol and v != venue and t.replace(second=0) == at.replace(second=0):
                prices.setdefault(v, []).append(a)
        if len(prices) >= 3:
            other = statistics.median(statistics.median(p) for p in prices.values())
            if abs(ask - other) / other > 0.005:
                want.append((i, round(other, 9)))
    assert sorted((r.tick_id, round(r.other_price, 9)) for r in venues.price_outliers(df).collect()) == sorted(want)


def test_a_price_that_is_no_number_fails_and_leaves_nothing(spark, tmp):
    schema = "tick_id long, venue string, epoch_seconds double, symbol string, ask string, bid string"
    good, bad = (1, "v", 1709510400.123, None, "1.5", "1.4"), (2, "v", 1709510401.0, "a", "1,5", "1.4")
    spark.createDataFrame([good], schema).write.parquet(f"{tmp}/good/venue_ticks.parquet")
    spark.createDataFrame([good, bad], schema).write.parquet(f"{tmp}/bad/venue_ticks.parquet")
    assert rows(venues.epoch_ticks_to_bars(spark, f"{tmp}/good")) == [("2024-03-04 00:00:00", 1.5, 1.5, 1.5, 1.5, 1, None)]
    with pytest.raises(Exception, match="invalid tick line"):
        venues.epoch_ticks_to_bars(spark, f"{tmp}/bad").collect()
