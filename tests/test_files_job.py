"""The tick-file job end to end: patterns, codecs, line numbers, output folders, quarantine."""

from __future__ import annotations

import bz2
import gzip
import lzma
import os
import zlib

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import rows
from tickbars.plans.files_job import bar_files_to_bar_files, ticks_to_bar_files
from tickbars.sinks.bars import read_dict_lines
from tickbars.sources.lines import read_lines

BAR_SCHEMA = "timestamp string, open double, high double, low double, close double, volume bigint"
BAR_SCHEMA_VALUES = ["open", "high", "low", "close", "volume"]


def write(path: str, lines: list[str], codec=None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(s + "\n" for s in lines).encode()
    enc = {None: lambda b: b, "gzip": gzip.compress, "bzip2": bz2.compress, "deflate": zlib.compress}[codec]
    with open(path, "wb") as fh:
        fh.write(enc(data))


def run_job(spark, tmp, pattern, **kw):
    out = os.path.join(tmp, "out")
    ticks_to_bar_files(spark, pattern, out, **kw)
    extra = ", symbol string" if kw.get("instrument") else ""
    return spark.read.schema(BAR_SCHEMA + extra).json(out)


def test_split_and_compressed_files_give_same_bars(spark, tmp):
    lines = fx.ONE_SERIES_CSV
    write(f"{tmp}/in/a.csv.gz", lines[:3], "gzip")
    write(f"{tmp}/in/b.csv.bz2", lines[3:5], "bzip2")
    write(f"{tmp}/in/c.csv.deflate", lines[5:7], "deflate")
    write(f"{tmp}/in/d.csv", lines[7:])
    write(f"{tmp}/in/e.csv.gz", [], "gzip")
    got = run_job(spark, tmp, f"{tmp}/in/*", file_type="csv")
    assert rows(got) == fx.ONE_SERIES_BARS


def test_forced_codec_reads_any_extension(spark, tmp):
    write(f"{tmp}/in/ticks.dat", fx.ONE_SERIES_CSV, "gzip")
    assert rows(run_job(spark, tmp, f"{tmp}/in/ticks.dat", file_type="csv", compression="gzip")) == fx.ONE_SERIES_BARS


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "deflate", "xz"])
def test_named_codec_decodes_piece_by_piece(spark, tmp, codec):
    # About 10 MB, with a line longer than a decoded piece, a Windows line end and no newline at the end.
    lines = [f"line {i}" for i in range(300_000)] + ["x" * 5_000_000, "", "\u00e9\r", "last"]
    pack = {"gzip": gzip.compress, "bzip2": bz2.compress, "deflate": zlib.compress, "xz": lzma.compress}[codec]
    os.makedirs(f"{tmp}/a b%20")
    for name, data in (("ticks.dat", pack("\n".join(lines).encode())), ("none.dat", b"")):
        with open(f"{tmp}/a b%20/{name}", "wb") as file:
            file.write(data)
    got = read_lines(spark, f"{tmp}/a b%20", codec).orderBy("line_no").select("line_no", "line").collect()
    assert [tuple(r) for r in got] == [(i, s.removesuffix("\r")) for i, s in enumerate(lines, 1)]


def test_compressed_bytes_without_codec_fail(spark, tmp):
    write(f"{tmp}/in/ticks.dat", fx.ONE_SERIES_CSV, "gzip")
    with pytest.raises(Exception, match="invalid tick line"):
        run_job(spark, tmp, f"{tmp}/in/ticks.dat", file_type="csv")


def test_two_instruments_and_json(spark, tmp):
    write(f"{tmp}/csv/x.csv", fx.TWO_INSTRUMENTS_CSV)
    got = run_job(spark, tmp, f"{tmp}/csv/*.csv", file_type="csv", instrument="symbol")
    assert rows(got) == sorted(fx.TWO_INSTRUMENTS_BARS, key=lambda r: tuple(str(v) for v in r))
    write(f"{tmp}/json/x.jsonl", fx.JSON_LINES)
    out = os.path.join(tmp, "json_out")
    ticks_to_bar_files(spark, f"{tmp}/json/*.jsonl", out, file_type="json")
    assert rows(spark.read.schema(BAR_SCHEMA).json(out)) == fx.JSON_BARS


def test_missing_instrument_key_fails(spark, tmp):
    write(f"{tmp}/json/x.jsonl", fx.JSON_LINES)
    with pytest.raises(Exception, match="symbol_missing"):
        run_job(spark, tmp, f"{tmp}/json/*.jsonl", file_type="json", instrument="symbol")


def test_refusals_come_before_reading(spark, tmp):
    with pytest.raises(ValueError):
        ticks_to_bar_files(spark, f"{tmp}/missing/*", f"{tmp}/out", file_type="xml")
    with pytest.raises(ValueError):
        ticks_to_bar_files(spark, f"{tmp}/missing/*", f"{tmp}/out", width=0, file_type="csv")
    with pytest.raises(ValueError):
        bar_files_to_bar_files(spark, f"{tmp}/missing/*", f"{tmp}/out", width=420, from_width=300)


def test_existing_output_needs_overwrite(spark, tmp):
    write(f"{tmp}/in/a.csv", fx.ONE_SERIES_CSV)
    out = f"{tmp}/out"
    ticks_to_bar_files(spark, f"{tmp}/in/*", out, file_type="csv")
    with pytest.raises(FileExistsError):
        ticks_to_bar_files(spark, f"{tmp}/in/*", out, file_type="csv")
    ticks_to_bar_files(spark, f"{tmp}/in/*", out, file_type="csv", overwrite=True)
    assert rows(spark.read.schema(BAR_SCHEMA).json(out)) == fx.ONE_SERIES_BARS


def test_dict_text_output_reads_back(spark, tmp):
    write(f"{tmp}/in/a.csv", fx.ONE_SERIES_CSV)
    ticks_to_bar_files(spark, f"{tmp}/in/*", f"{tmp}/out", file_type="csv", output_format="dict")
    first = spark.read.text(f"{tmp}/out").first()[0]
    assert first.startswith("{'timestamp': '2020-01-02 ")
    assert rows(read_dict_lines(spark, f"{tmp}/out", BAR_SCHEMA)) == fx.ONE_SERIES_BARS


def test_quarantine_keeps_bad_lines_with_numbers(spark, tmp):
    bad = ["20200102 170000000,1.1,zz,0", ""]
    write(f"{tmp}/in/a.csv", [*fx.ONE_SERIES_CSV[:4], bad[0], *fx.ONE_SERIES_CSV[4:], bad[1]])
    got = run_job(spark, tmp, f"{tmp}/in/*", file_type="csv", quarantine=f"{tmp}/quarantine")
    assert rows(got) == fx.ONE_SERIES_BARS
    q = spark.read.parquet(f"{tmp}/quarantine/lines").select("line_no", "line", "reason")
    assert sorted(tuple(r) for r in q.collect()) == [(5, bad[0], "bid"), (10, "", "field_count")]


def test_line_numbers_across_many_splits(spark, tmp):
    lines = [f"line {i:06d}" for i in range(20000)]
    write(f"{tmp}/big.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_lines(spark, f"{tmp}/big.txt", numbered=True)
        assert got.rdd.getNumPartitions() > 4
        pairs = got.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r[0], r[1]) for r in pairs) == [(i + 1, s) for i, s in enumerate(lines)]


def test_bar_files_roll_up(spark, tmp):
    write(
        f"{tmp}/bars/a.csv",
        [
            "2024-03-04 17:00:00,1.0,1.2,0.9,1.1,3,EURUSD.LP0",
            "2024-03-04 17:04:00,1.1,1.5,1.0,1.4,2,EURUSD.LP0",
            "2024-03-04 17:05:00,1.4,1.4,1.3,1.3,1,EURUSD.LP0",
        ],
    )
    bar_files_to_bar_files(spark, f"{tmp}/bars/*.csv", f"{tmp}/out", width=300, file_type="csv")
    got = spark.read.schema(BAR_SCHEMA + ", symbol string").json(f"{tmp}/out")
    assert rows(got) == [
        ("2024-03-04 17:00:00", 1.0, 1.5, 0.9, 1.4, 5, "EURUSD.LP0"),
        ("2024-03-04 17:05:00", 1.4, 1.4, 1.3, 1.3, 1, "EURUSD.LP0"),
    ]


def test_failed_strict_run_leaves_no_output(spark, tmp):
    write(f"{tmp}/in/a.csv", [*fx.ONE_SERIES_CSV, "20200102 170000000,1.1,zz,0"])
    with pytest.raises(Exception, match="invalid tick line"):
        ticks_to_bar_files(spark, f"{tmp}/in/*", f"{tmp}/out", file_type="csv")
    assert not os.path.exists(f"{tmp}/out")


def test_command_line(spark, tmp):
    from tickbars.plans.files_job import main

    write(f"{tmp}/in/a.csv", fx.TWO_INSTRUMENTS_CSV)
    main(["--input", f"{tmp}/in/*.csv", "--output", f"{tmp}/out", "-ft", "csv", "-ic", "symbol", "-w", "300"])
    got = spark.read.schema(BAR_SCHEMA + ", symbol string").json(f"{tmp}/out")
    assert rows(got) == sorted(fx.TWO_INSTRUMENTS_BARS, key=lambda r: tuple(str(v) for v in r))
    with pytest.raises(SystemExit):
        main(["--input", f"{tmp}/in/*.csv", "--output", f"{tmp}/out2", "-ft", "xml"])


def test_command_line_roll_up_and_watch(spark, tmp):
    from tickbars.operators.tables import read_bars
    from tickbars.plans.files_job import main

    write(f"{tmp}/bars/a.csv", ["2024-03-04 17:00:00,1.0,1.2,0.9,1.1,3,X", "2024-03-04 17:04:00,1.1,1.5,1.0,1.4,2,X"])
    main(["-i", f"{tmp}/bars/*.csv", "-o", f"{tmp}/wide", "-ft", "csv", "-w", "300", "--from-bars", "60"])
    got = spark.read.schema(BAR_SCHEMA + ", symbol string").json(f"{tmp}/wide")
    assert rows(got) == [("2024-03-04 17:00:00", 1.0, 1.5, 0.9, 1.4, 5, "X")]

    write(f"{tmp}/landing/a.csv", fx.ONE_SERIES_CSV[:4])
    args = ["-i", f"{tmp}/landing", "-o", f"{tmp}/table", "-ft", "csv", "--watch", "--checkpoint", f"{tmp}/ckpt"]
    main(args)
    write(f"{tmp}/landing/b.csv", fx.ONE_SERIES_CSV[4:])
    main(args)
    table = read_bars(spark, f"{tmp}/table").select(F.date_format("bar_start", "yyyy-MM-dd HH:mm:ss"), *BAR_SCHEMA_VALUES)
    assert rows(table) == fx.ONE_SERIES_BARS


def test_quarantine_mode_with_no_bad_lines(spark, tmp):
    write(f"{tmp}/in/a.csv", fx.ONE_SERIES_CSV)
    got = run_job(spark, tmp, f"{tmp}/in/*", file_type="csv", quarantine=f"{tmp}/quarantine")
    assert rows(got) == fx.ONE_SERIES_BARS
    assert spark.read.parquet(f"{tmp}/quarantine/lines").count() == 0


def test_quarantine_mode_with_only_bad_lines(spark, tmp):
    write(f"{tmp}/in/a.csv", ["bad line", ""])
    got = run_job(spark, tmp, f"{tmp}/in/*", file_type="csv", quarantine=f"{tmp}/quarantine")
    assert got.count() == 0
    assert spark.read.parquet(f"{tmp}/quarantine/lines").count() == 2
