"""The CSV tick check against a plain-Python statement of the same rules, on generated lines."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickbars.sources.ticks import csv_ticks, json_ticks

# Field families, made up for the test: valid values and the broken spellings the rules name.
digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
plain_number = st.builds(lambda a, b: f"{a}.{b}", digits, digits) | digits
bad_number = st.sampled_from(["", '"1.08"', "N/A", "1.0.52", "abc", "1..2"])
number_field = plain_number | bad_number
dates = st.sampled_from(["20240304", "20240229", "20230229", "20241301", "20240230", "19991231", "2024030"])
clock = st.sampled_from(["093015", "235959", "240000", "126000", "000000"])
fraction = st.text(alphabet="0123456789", min_size=0, max_size=8)
any_time = st.builds(lambda d, sep, c, f: f"{d}{sep}{c}{f}", dates, st.sampled_from([" ", "  ", "T"]), clock, fraction)
good_time = st.builds(
    lambda d, c, f: f"{d} {c}{f}",
    st.sampled_from(["20240304", "20240229", "19991231"]),
    st.sampled_from(["093015", "235959", "000000"]),
    st.text(alphabet="0123456789", min_size=1, max_size=6),
)
time_field = st.one_of(good_time, good_time, good_time, any_time)
symbol = st.sampled_from(["EURUSD", "EUR/USD", " eurusd", ""])


def expected_reason(line: str, n: int) -> str | None:
    fields = line.split(",")
    if len(fields) != n:
        return "field_count"
    t = fields[0]
    if not re.fullmatch(r"[0-9]{8} [0-9]{7,12}", t):
        return "timestamp"
    try:
        dt.datetime.strptime(t[:15], "%Y%m%d %H%M%S")
    except ValueError:
        return "timestamp"
    for name, value in zip(("ask", "bid", "volume"), fields[1:4]):
        if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", value):
            return name
    return None


line = st.builds(
    lambda t, a, b, v, s, extra: ",".join([t, a, b, v, s][: 5 + extra] if extra <= 0 else [t, a, b, v, s] + ["x"] * extra),
    time_field, number_field, number_field, number_field, symbol, st.sampled_from([0, 0, 0, -1, 1]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=20, max_size=80))
def test_csv_check_matches_the_rules(spark, lines):
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in csv_ticks(df, "symbol").select("line_no", "reason").collect()}
    want = {i + 1: expected_reason(s, 5) for i, s in enumerate(lines)}
    assert got == want


# JSON lines, made up for the test: each key present, absent, null or broken.
MISSING = object()
json_value = st.one_of(
    st.just(MISSING), st.none(), plain_number, plain_number.map(float), bad_number, st.booleans(), st.just({"x": 1})
)


def json_line(ts, ask, bid, vol, sym, mangle):
    obj = {}
    for key, value in (("timestamp", ts), ("ask", ask), ("bid", bid), ("volume", vol), ("symbol", sym)):
        if value is not MISSING:
            obj[key] = value
    text = json.dumps(obj)
    return {"none": text, "cut": text[: max(1, len(text) // 2)], "blank": "", "array": f"[{text}]"}[mangle]


def is_number(value) -> bool:
    if isinstance(value, bool) or value is None or value is MISSING:
        return False
    if isinstance(value, (int, float)):
        return True
    return isinstance(value, str) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", value) is not None


def expected_json_reason(ts, ask, bid, vol, sym, mangle):
    if mangle != "none":
        return "not_json"
    if not isinstance(ts, str) or expected_reason(f"{ts},0,0,0,x", 5) is not None:
        return "timestamp"
    for name, value in (("ask", ask), ("bid", bid), ("volume", vol)):
        if not is_number(value):
            return name
    return "symbol_missing" if sym is MISSING else None


json_case = st.tuples(
    st.one_of(time_field, time_field, time_field, st.just(MISSING), st.none(), st.integers(0, 10**9)),
    json_value, json_value, json_value,
    st.one_of(st.just(MISSING), st.none(), symbol, st.integers(0, 9)),
    st.sampled_from(["none", "none", "none", "none", "cut", "blank", "array"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=st.lists(json_case, min_size=40, max_size=120))
def test_json_check_matches_the_rules(spark, cases):
    lines = [json_line(*c) for c in cases]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in json_ticks(df, "symbol").select("line_no", "reason").collect()}
    want = {i + 1: expected_json_reason(*c) for i, c in enumerate(cases)}
    assert got == want
    reached = {r for r in want.values()}
    assert reached & {"ask", "bid", "volume", "symbol_missing", None}, "generated lines must reach the number checks"
