"""Bar sinks read back exactly: dict-style text and JSON lines, with awkward values."""

from __future__ import annotations

import math

from tickbars.sinks.bars import read_dict_lines, write_dict_lines, write_json_lines

SCHEMA = "timestamp string, open double, high double, low double, close double, volume bigint, symbol string"

# Made-up bars for the test, with NaN, tiny and huge numbers and symbols holding quotes and commas.
BARS = [
    ("2024-03-04 17:00:00", 1.08312, 1.0832, 1.083, 1.08315, 42, "EURUSD"),
    ("2024-03-04 17:05:00", float("nan"), float("nan"), float("nan"), float("nan"), 1, None),
    ("2024-03-04 17:10:00", 5e-05, 1.5e300, 1e-300, 2.0, 7, "it's, \"odd\" \\ one"),
]


def plain(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_dict_lines_round_trip(spark, tmp):
    df = spark.createDataFrame(BARS, SCHEMA)
    write_dict_lines(df, f"{tmp}/d")
    first = sorted(r[0] for r in spark.read.text(f"{tmp}/d").collect())[0]
    assert first.startswith("{'timestamp': '2024-03-04 17:00:00', 'open': 1.08312, ")
    assert plain(read_dict_lines(spark, f"{tmp}/d", SCHEMA).collect()) == plain(BARS)


def test_json_lines_round_trip_keeps_nulls(spark, tmp):
    df = spark.createDataFrame(BARS, SCHEMA)
    write_json_lines(df, f"{tmp}/j")
    assert any('"symbol":null' in r[0] for r in spark.read.text(f"{tmp}/j").collect())
    back = spark.read.schema(SCHEMA).option("allowNonNumericNumbers", "true").json(f"{tmp}/j")
    assert plain(back.collect()) == plain(BARS)
