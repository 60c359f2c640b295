"""Bar writers: JSON lines, dict-style text lines, partitioned tables.

Every writer writes into a new folder and refuses an existing one unless
``overwrite`` is set.  Output is a folder of part files (one per task),
written through Spark's commit protocol, so a failed job leaves no bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.times import format_time

BAR_TEXT_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume"]


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def bar_text_frame(bars: DataFrame, label: str = "bar_start", instrument: str | None = None) -> DataFrame:
    """Bars with the start as ``yyyy-MM-dd HH:mm:ss`` text under ``timestamp``, in output order."""
    cols = [format_time(label).alias("timestamp"), *BAR_TEXT_COLUMNS[1:]]
    if instrument:
        cols.append(instrument)
    return bars.select(*cols)


def write_json_lines(df: DataFrame, path: str, overwrite: bool = False, compression: str | None = None) -> None:
    """One JSON object per row; NULL values are written as ``null``, not left out."""
    w = df.write.mode(_mode(overwrite)).option("ignoreNullFields", "false")
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def _py_value(c: Column, dtype: str) -> Column:
    if dtype == "string":
        quoted = F.concat(F.lit("'"), F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")), F.lit("'"))
        return F.coalesce(quoted, F.lit("None"))
    if dtype == "double":
        text = F.when(F.isnan(c), F.lit("nan")).otherwise(c.cast("string"))
        return F.coalesce(text, F.lit("None"))
    return F.coalesce(c.cast("string"), F.lit("None"))


def dict_lines(df: DataFrame) -> DataFrame:
    """Each row as one Python-dict-style text line ``{'k': v, ...}`` (column order kept)."""
    types = dict(df.dtypes)
    parts: list[Column] = []
    for i, name in enumerate(df.columns):
        parts.append(F.lit(("" if i == 0 else ", ") + repr(name) + ": "))
        parts.append(_py_value(F.col(f"`{name}`"), types[name]))
    return df.select(F.concat(F.lit("{"), *parts, F.lit("}")).alias("value"))


def write_dict_lines(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write rows as dict-style text lines in sharded part files."""
    dict_lines(df).write.mode(_mode(overwrite)).text(path)


def read_dict_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read dict-style lines written by ``write_dict_lines`` back into typed rows.

    ``schema`` names the keys in written order.  Each value is the text
    between its key and the next one; quoted strings are unescaped, ``None``
    becomes NULL and ``nan`` NaN, and the rest is cast to the field type.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    text = F.col("value")
    cols = []
    for i, (name, dtype) in enumerate(fields):
        end = f", '{fields[i + 1][0]}': " if i + 1 < len(fields) else "}"
        pattern = "^.*?" + _quote_re(f"'{name}': ") + "(.*?)" + _quote_re(end) + ("" if i + 1 < len(fields) else "$")
        raw = F.regexp_extract(text, pattern, 1)
        if dtype.strip() == "string":
            inner = F.regexp_replace(F.regexp_replace(F.substring(raw, 2, 1 << 30), "'$", ""), r"\\(.)", "$1")
            value = F.when(raw == F.lit("None"), F.lit(None)).otherwise(inner)
        else:
            value = F.when(raw == F.lit("None"), F.lit(None)).otherwise(
                F.when(raw == F.lit("nan"), F.lit("NaN")).otherwise(raw)
            ).cast(dtype.strip())
        cols.append(value.alias(name))
    return spark.read.text(path).select(*cols)


def _quote_re(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write a table partitioned by ``partition_by``, replacing only the partitions present in ``df``.

    Rows meet by partition value before they are written, so a small partition
    is one file however many tasks produced it.  Adaptive execution splits a
    large one by its measured size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``),
    so the number of its writers grows with it.  Small partitions that share a
    shuffle partition with a large one are split along with it.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )
