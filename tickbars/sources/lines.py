"""Text lines from files, with their file and position.

A *line frame* has ``file_name STRING, line STRING`` and a position:

* ``line_no BIGINT`` (1-based) when lines are numbered, as in a line table
  or ``read_lines(numbered=True)``;
* ``split_start, split_row`` otherwise: the byte offset of the file split and
  the row's rank inside its task.  Sorting by (file, split_start, split_row)
  is file order, which is all the tie rule of the bars needs.

``line_order`` returns the right sequence columns for either form.

Plain and Hadoop-compressed files (``.gz``, ``.bz2``, ``.deflate``, ...) are
read by Spark's text scan, which splits plain files across tasks; lines end
at ``\n``, ``\r\n`` or ``\r``.  A codec
named by the caller is applied to every file whatever its extension; a task
opens such a file through pyarrow's file systems and decodes it piece by
piece, so its size does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "file_name string, line_no bigint, line string"

# Codec names accepted when forcing a codec.
_CODECS = ("gzip", "bzip2", "deflate", "xz")
_ALIASES = {"gz": "gzip", "bz2": "bzip2", "zlib": "deflate"}
AUTO = {None, "", "auto"}
UNCOMPRESSED = {"none", "uncompressed"}


def codec_name(compression: str | None) -> str | None:
    """Canonical codec name, ``None`` for automatic choice by extension."""
    if compression is None:
        return None
    c = compression.lower()
    if c in AUTO:
        return None
    c = _ALIASES.get(c, c)
    if c not in _CODECS and c not in UNCOMPRESSED:
        raise ValueError(f"unknown compression {compression!r}; use auto, gzip, bzip2, deflate, xz or none")
    return c


def line_order(lines: DataFrame) -> list[str]:
    """Sequence columns that order lines as they stand in their files."""
    if "line_no" in lines.columns:
        return ["file_name", "line_no"]
    return ["file_name", "split_start", "split_row"]


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    compression: str | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Lines of every file matching ``paths`` (globs allowed).

    ``compression``: ``None``/``auto`` picks the codec from each file's
    extension; a codec name decodes every file with it; ``none`` reads bytes
    as they are.  ``numbered`` adds exact 1-based line numbers; that costs a
    second, counting pass and a join of every line, so no bar job asks for it.
    """
    codec = codec_name(compression)
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if codec is not None and codec not in UNCOMPRESSED:
        return _read_forced(spark, path_list, codec)
    df = spark.read.text(path_list)
    df = df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("split_row"),
        F.col("value").alias("line"),
    )
    if numbered:
        return number_lines(df)
    return df


def number_lines(lines: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Exact 1-based line numbers, in place of the split position.

    ``of`` holds all lines of the files that ``lines`` are a selection of
    (default: ``lines`` themselves).  One small aggregate per file split gives
    the lines before it, and only ``lines`` meet that table, so a job that
    numbers just its quarantined lines moves no others.
    """
    splits = (lines if of is None else of).groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("split_row").alias("_first")
    )
    per_file = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    joined = lines.join(splits, ["file_name", "split_start"])
    rest = [c for c in lines.columns if c not in ("file_name", "split_start", "split_row")]
    return joined.select(
        "file_name",
        (F.col("_before") + F.col("split_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        *rest,
    )


def _read_forced(spark: SparkSession, paths: list[str], codec: str) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Self-contained, so executors need only the standard library and pyarrow.
        import bz2
        import gzip
        import lzma
        import zlib
        from urllib.parse import quote

        import pyarrow
        from pyarrow import fs

        piece = 1 << 20

        def inflated(file):
            stream = zlib.decompressobj()
            while data := file.read(piece):
                while data:
                    yield stream.decompress(data, 4 * piece)
                    data = stream.unconsumed_tail
            yield stream.flush()
            if not stream.eof:
                raise EOFError("compressed file ends too early")

        def pieces(file):
            if codec == "deflate":
                yield from inflated(file)
                return
            with {"gzip": gzip, "bzip2": bz2, "xz": lzma}[codec].open(file) as plain:
                while data := plain.read(4 * piece):
                    yield data

        def lines(file):
            rest = b""
            for data in pieces(file):
                *whole, rest = (rest + data).split(b"\n")
                yield whole
            if rest:
                yield [rest]

        for batch in batches:
            for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                if not length:
                    continue
                system, place = fs.FileSystem.from_uri(quote(path, safe="/:@"))
                done = 0
                with system.open_input_file(place) as file:
                    for found in lines(file):
                        text = [line.removesuffix(b"\r").decode("utf-8", "replace") for line in found]
                        yield pyarrow.RecordBatch.from_arrays(
                            [
                                pyarrow.array([path] * len(text), pyarrow.string()),
                                pyarrow.array(range(done + 1, done + len(text) + 1), pyarrow.int64()),
                                pyarrow.array(text, pyarrow.string()),
                            ],
                            names=["file_name", "line_no", "line"],
                        )
                        done += len(text)

    files = spark.read.format("binaryFile").load(paths).select("path", "length")
    return files.mapInArrow(decode, LINE_SCHEMA)
