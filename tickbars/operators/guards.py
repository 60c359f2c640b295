"""Strict validation and quarantine splits over parsed lines.

Parsed frames carry a ``reason`` column: NULL for a valid line, else the
name of the first failed check.

``require_valid`` is the strict mode: the values a job consumes are routed
through a guard, so any plan that uses them raises on the first invalid
line.  The guard lives inside the value expressions rather than in a
separate filter, so no pushed-down or reordered predicate can drop a bad
line before it is checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


def _location(df: DataFrame) -> Column:
    if "line_no" in df.columns:
        return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    if "file_name" in df.columns:
        return F.col("file_name")
    return F.lit("?")


def require_valid(df: DataFrame, guarded: Iterable[str], reason: str = REASON) -> DataFrame:
    """Fail the job on any invalid line that reaches one of the ``guarded`` columns.

    Every guarded column becomes ``CASE WHEN reason IS NULL THEN c ELSE
    raise_error(...) END``; the reason column is dropped.
    """
    message = F.concat(F.lit("invalid tick line "), _location(df), F.lit(" ("), F.col(reason), F.lit(")"))
    ok = F.col(reason).isNull()
    return df.withColumns(
        {c: F.when(ok, F.col(c)).otherwise(F.raise_error(message)) for c in guarded}
    ).drop(reason)


def valid_rows(df: DataFrame, reason: str = REASON) -> DataFrame:
    """The lines that passed every check, without the reason column."""
    return df.where(F.col(reason).isNull()).drop(reason)


def invalid_rows(df: DataFrame, reason: str = REASON, columns: Iterable[str] = ("file_name", "line_no", "line")) -> DataFrame:
    """Quarantine rows: the failed lines with their reason."""
    return df.where(F.col(reason).isNotNull()).select(*columns, reason)


def verdicts(df: DataFrame, reason: str = REASON, keys: Iterable[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per line: keys, ``valid`` and the first failed check (NULL when valid)."""
    return df.select(*keys, F.col(reason).isNull().alias("valid"), F.col(reason).alias("reason"))
