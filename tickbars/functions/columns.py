"""Projection and numeric casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Iterable[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in the given order; a column the frame lacks becomes a typed NULL."""
    types = dict(types or {})
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return df.select(*out)


def cast_numeric(df: DataFrame, fields: str | Iterable[str], strict: bool = True) -> DataFrame:
    """Cast one or more columns to DOUBLE.

    ``strict`` uses the ANSI cast, which fails the job on text that is not a
    number; otherwise such values become NULL.
    """
    names = [fields] if isinstance(fields, str) else list(fields)
    return df.withColumns({c: F.col(c).cast("double") if strict else F.col(c).try_cast("double") for c in names})
