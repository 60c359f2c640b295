"""Mixing sources to target weights by weighted fair queueing.

Every source hands out its documents in a shuffled order.  A document's
virtual finish time is the number of words its source has handed out up to
and including it, divided by the source's target; a source that must give more
than it has starts again from its first document.  Sorted by finish time, any
prefix of the mix holds the sources in their target shares, and the mix ends
where the total budget is spent.

Everything runs in DataFrame expressions.  Running totals come from totals of
equal slices of each source's shuffled order, so that no task ever holds a
whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import WORD, saved, with_rows

#: Documents per slice of a source's shuffled order.
_SLICE_ROWS = 2_500


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Adds target to (source, weight, size, ...): shares of the total size by weight.

    No target exceeds ``max_repeats`` times the source's size.  What a capped
    source leaves is shared among the others by weight again, until no source
    is above its cap; each pass is one aggregate, and at least one source is
    capped in every pass but the last.
    """
    cap = F.col("size") * float(max_repeats)
    level = 0.0
    total = sources.agg(F.sum("size")).first()[0] or 0
    while True:
        over = cap <= F.lit(level) * F.col("weight")
        held, open_weight, n = sources.agg(
            F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count("*")
        ).first()
        if not n or not open_weight:
            break
        higher = (total - held) / open_weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")).cast("double"))


def by_rank(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Adds weight: the given weights in turn over the sources by code point, null last."""
    # one row per source, already aggregated
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def schedule(docs: DataFrame, weigh=by_rank, max_repeats: int = 3, seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its place in every round of its source.

    Columns: id, source, size, source_size, target, upto (words of the source
    up to and including the document), copies (how many rounds take it).  ``weigh`` maps (source, size, rows) to the same rows with a
    weight above 0.  Documents without words take no room and are taken once.
    Missing and repeated ids make no difference: every row has its own place.
    The columns that ``keep`` names pass through.
    """
    rows = saved(
        docs.select(
            F.col("doc_id").alias("id"),
            F.xxhash64(F.col("doc_id").cast("string"), "text", F.lit(seed)).alias("order_key"),
            "source",
            word_count(F.col("text")).alias("size"),
            *keep,
        ),
        "sizes",
    )
    sources = saved(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "sources")
    sources = saved(targets(weigh(sources), max_repeats), "targets").select(
        F.col("source").alias("of"),
        F.col("size").alias("source_size"),
        "target",
        F.greatest(F.lit(1), F.ceil(F.col("rows") / _SLICE_ROWS)).alias("slices"),
    )
    rows = rows.join(F.broadcast(sources) if sources.count() < 100_000 else sources, F.col("source").eqNullSafe(F.col("of")))
    # the order key is spread evenly over the signed range, so equal slices hold about equally many rows
    part = F.floor((F.col("order_key") / 2.0**64 + 0.5) * F.col("slices"))
    rows = rows.withColumn("slice", F.least(part, F.col("slices") - 1))
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")
    )
    # rows that tie here are copies of each other, so any order among them gives the same mix
    inside = Window.partitionBy("source", "slice").orderBy("order_key", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("inside", F.sum("size").over(inside)).join(
        sums, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice"))
    )
    return (
        placed.withColumn("upto", F.col("before") + F.col("inside"))
        .withColumn("copies", _rounds_taken(max_repeats))
        .select("id", "source", "size", "source_size", "target", "upto", "copies", *keep)
    )


def _rounds_taken(max_repeats: int) -> Column:
    """Rounds whose finish time is at most 1; the document that crosses the line counts where half of it fits."""
    target = F.greatest(F.col("target"), F.lit(1.0))
    taken = [((r * F.col("source_size") + F.col("upto") - F.col("size") / 2) / target <= 1.0).cast("int") for r in range(max_repeats)]
    return F.when(F.col("size") == 0, F.lit(1)).otherwise(sum(taken[1:], taken[0]))


def mix(docs: DataFrame, weigh=by_rank, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The documents of the mix in training order, with mix_round and mix_finish.

    Rows are sorted by virtual finish time over the whole result and end where
    the budget, as many words as ``docs`` hold, is spent: by then every source
    has given its target.  A document comes once per round of its source,
    never more than ``max_repeats`` times.  Every column of ``docs`` passes
    through.
    """
    rows = with_rows(docs)
    places = schedule(rows, weigh, max_repeats, seed, keep=("_row",)).where("copies > 0").select(
        F.col("_row").alias("_of"),
        F.explode(F.transform(F.sequence(F.lit(1), F.col("copies")), lambda r: F.struct(
            (r - 1).alias("round"),
            (((r - 1) * F.col("source_size") + F.col("upto")) / F.greatest(F.col("target"), F.lit(1.0))).alias("finish"),
        ))).alias("_place"),
    )
    places = saved(places, "mix")
    mixed = rows.join(places, rows["_row"] == places["_of"]).select(
        *(rows[c] for c in docs.columns), F.col("_place.round").alias("mix_round"), F.col("_place.finish").alias("mix_finish")
    )
    return mixed.orderBy("mix_finish", "doc_id", "mix_round")
