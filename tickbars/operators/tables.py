"""A keyed bar table on plain Parquet: batches append partial bars, readers merge them.

A row is one batch's partial bar of one key (for example symbol and bar
start), with the open and close tie keys that make bars mergeable and
``last_batch``, the id of its batch.  Rows are partitioned by ``bar_date``
(UTC date of the bar start).  So a batch writes as much as it brings, however
large the days it touches are.  Now and then ``compact`` merges what has piled
up in each day.

``upsert`` is idempotent per batch id: rows of one key and batch are copies of
each other, and a compacted bar outranks all batches up to its own
``last_batch``.  Replaying a batch (a restarted stream, a rerun of a daily
job) thus never counts a tick twice, even if a previous attempt stopped half
way.  Batch ids must increase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.aggregates import CLOSE_KEY, OPEN_KEY, high_price
from tickbars.operators.bars import BAR_VALUES
from tickbars.sinks.bars import write_partitioned

DATE = "bar_date"
LAST_BATCH = "last_batch"
#: Marks bars that ``compact`` has merged.
MERGED = "merged"


def merge_partial_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial bars that share ``keys`` (NULL is a key value) into one bar each."""
    out = bars.groupBy(*keys).agg(
        F.min_by("open", OPEN_KEY).alias("open"),
        high_price(F.col("high")).alias("high"),
        F.min("low").alias("low"),
        F.min_by("close", CLOSE_KEY).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.min(OPEN_KEY).alias(OPEN_KEY),
        F.min(CLOSE_KEY).alias(CLOSE_KEY),
        *([F.max(LAST_BATCH).alias(LAST_BATCH)] if LAST_BATCH in bars.columns else []),
    )
    return out


def upsert(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    time: str = "bar_start",
    compact_every: int = 16,
) -> None:
    """Add a batch of partial bars (``ohlcv(..., keys=True)``) to the keyed table at ``table``.

    Every ``compact_every``-th batch id is followed by a ``compact``.
    """
    batch = updates.select(*keys, *BAR_VALUES, OPEN_KEY, CLOSE_KEY).withColumns(
        {DATE: F.to_date(F.col(time)), LAST_BATCH: F.lit(batch_id).cast("bigint"), MERGED: F.lit(False)}
    )
    batch.hint("rebalance", F.col(DATE)).write.mode("append").partitionBy(DATE).parquet(table)
    if batch_id % compact_every == 0:
        compact(spark, table)


def _merged_rows(rows: DataFrame) -> DataFrame:
    keys = [c for c in rows.columns if c not in (*BAR_VALUES, OPEN_KEY, CLOSE_KEY, LAST_BATCH, MERGED)]
    settled = F.max(F.when(F.col(MERGED), F.col(LAST_BATCH))).over(Window.partitionBy(*keys))
    counted = rows.withColumn("_settled", settled).where(
        F.col(MERGED) | F.col("_settled").isNull() | (F.col(LAST_BATCH) > F.col("_settled"))
    )
    return merge_partial_bars(counted.dropDuplicates([*keys, LAST_BATCH]), keys)


def compact(spark: SparkSession, table: str) -> None:
    """Rewrite the days that hold unmerged batches, with one row per bar.

    Tasks read the old files of a day before the commit swaps in the new
    ones, so a failed run leaves the table as it was.
    """
    rows = spark.read.parquet(table)
    # one value per day
    days = [r[0] for r in rows.where(~F.col(MERGED)).select(DATE).distinct().collect()]
    if days:
        write_partitioned(_merged_rows(rows.where(F.col(DATE).isin(days))).withColumn(MERGED, F.lit(True)), table, [DATE])


def read_bars(spark: SparkSession, table: str, keep_date: bool = False) -> DataFrame:
    """The bars of a keyed table, one row per key, without the merge bookkeeping."""
    drop = [OPEN_KEY, CLOSE_KEY, LAST_BATCH] + ([] if keep_date else [DATE])
    return _merged_rows(spark.read.parquet(table)).drop(*drop)
