"""Exact top-k search by inner product over quantised vectors.

Queries are multiplied with one tile of candidates at a time.  Each tile keeps
its k best per query, each task merges its tiles as it goes, and the tasks'
short lists are merged in a tree.  Queries reach the tasks in passes of bounded
size, so neither the query set nor the candidates must fit anywhere whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import saved
from tickbars.storage import new_folder

#: Bytes of query vectors that one pass sends to every task.
_PASS_BYTES = 32 << 20
_TILE = 2048
_FAN_IN = 16


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, v): components as floor(scale * x), one row per id.

    Rows with a null id or vector, or any null, NaN or infinite component, are
    left out.  Of differing rows that share an id, the smallest vector counts.
    """
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(F.col(vector_col), lambda x: _floor(x.cast("double") * scale))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    return rows.select(F.col(id_col).alias("id"), whole.alias("v")).groupBy("id").agg(F.min("v").alias("v"))


def _floor(x: Column) -> Column:
    """floor as a double, also beyond the range of BIGINT, where doubles have no fraction left."""
    return F.when(F.abs(x) < 2.0**53, F.floor(F.when(F.abs(x) < 2.0**53, x)).cast("double")).otherwise(x)


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond the range of BIGINT they stop at its ends."""
    limit = isqrt((1 << 53) // max(1, tile.shape[1]))
    with np.errstate(over="ignore", invalid="ignore"):
        scores = queries @ tile.T
    wide_q, wide_t = (np.flatnonzero(np.abs(x).max(axis=1, initial=0) > limit) for x in (queries, tile))
    if not len(wide_q) and not len(wide_t):
        return scores.astype(np.int64)
    # doubles hold products exactly only up to 2**53, so the few rows with huge components use Python's integers
    exact = np.where(np.isfinite(scores) & (np.abs(scores) < 2.0**62), scores, 0).astype(np.int64)
    whole = lambda x: [[int(c) for c in row] for row in x]
    clip = lambda n: max(-(1 << 63), min((1 << 63) - 1, n))
    for i in wide_q:
        (q,) = whole(queries[i : i + 1])
        exact[i] = [clip(sum(a * b for a, b in zip(q, t))) for t in whole(tile)]
    for j in wide_t:
        (t,) = whole(tile[j : j + 1])
        exact[:, j] = [clip(sum(a * b for a, b in zip(q, t))) for q in whole(queries)]
    return exact


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id; ids has one row per row of scores."""
    if scores.shape[1] > 4 * k:
        # everything at or above the k-th score; ties beyond k leave by id below
        floor = ~np.partition(~scores, k - 1, axis=1)[:, k - 1 : k]
        most = int((scores >= floor).sum(axis=1).max())
        if most < scores.shape[1]:
            picked = np.argpartition(~scores, most - 1, axis=1)[:, :most]
            ids, scores = np.take_along_axis(ids, picked, 1), np.take_along_axis(scores, picked, 1)
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the k best other rows of every row that ``is_query`` picks.

    ``is_query`` is a condition on the id, which it may name as ``id``.  Ties
    go to the smaller id; fewer rows than k give them all.  Only vectors with as
    many components as the query's compare.  An empty table gives no rows.
    """
    rows = saved(quantised(vectors, id_col, vector_col, scale), "vectors")
    queries = rows.where(is_query)
    count, components = queries.agg(F.count("*"), F.sum(F.size("v"))).first()
    passes = max(1, ceil((components or 0) * 8 / _PASS_BYTES))
    path = new_folder(rows.sparkSession, "top-lists")
    for p in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p)
        lists, sent = _lists(rows, part.toArrow(), k)
        lists.write.parquet(f"{path}/pass={p}")
        sent.destroy()  # no more than one pass of queries is held at a time
    lists = rows.sparkSession.read.parquet(path).drop("pass")
    slots = max(1, rows.rdd.getNumPartitions())
    better = Window.orderBy(F.desc("score"), "id")
    while True:
        slots = ceil(slots / _FAN_IN)
        lists = lists.withColumn("slot", F.floor(F.col("slot") / _FAN_IN))
        lists = lists.withColumn("rank", F.row_number().over(better.partitionBy("query_id", "slot"))).where(F.col("rank") <= k)
        if slots == 1:
            return lists.select("query_id", "rank", "id", "score")
        lists = lists.drop("rank")


def _lists(rows: DataFrame, queries: pa.Table, k: int) -> tuple[DataFrame, Broadcast]:
    """Each task's k best candidates per query, with the task's number as slot, and the queries as sent to the tasks."""
    lengths = np.array([len(v) for v in queries["v"]], np.int64)
    ids = queries["id"].to_numpy()
    blocks = {
        int(n): (ids[lengths == n], np.array([v for v in queries["v"].to_pylist() if len(v) == n], np.float64).reshape(-1, n))
        for n in np.unique(lengths)
    }
    sent = rows.sparkSession.sparkContext.broadcast(blocks)  # at most about _PASS_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        slot = TaskContext.get().partitionId()
        kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            own, lengths = b.column(0).to_numpy(), np.asarray(b.column(1).value_lengths())
            for n in np.unique(lengths):
                if int(n) not in sent.value:
                    continue
                query_ids, matrix = sent.value[int(n)]
                same = np.flatnonzero(lengths == n)
                tile_rows = np.asarray(b.column(1).take(pa.array(same)).flatten()).reshape(-1, int(n))
                for low in range(0, len(same), _TILE):
                    tile, tile_ids = tile_rows[low : low + _TILE], own[same[low : low + _TILE]]
                    for at in range(0, len(query_ids), 1024):
                        scores = _products(matrix[at : at + 1024], tile)
                        found = np.broadcast_to(tile_ids, scores.shape)
                        # a query is no candidate of its own: one more row is kept and the query left out below
                        scores[found == query_ids[at : at + 1024, None]] = np.iinfo(np.int64).min
                        best = _best(found, scores, k + 1)
                        if (int(n), at) in kept:
                            old = kept[int(n), at]
                            best = _best(np.hstack((old[0], best[0])), np.hstack((old[1], best[1])), k + 1)
                        kept[int(n), at] = best
        for (n, at), (found, scores) in kept.items():
            query = np.repeat(sent.value[n][0][at : at + 1024], found.shape[1])
            real = found.ravel() != query
            yield pa.record_batch(
                [pa.array(query[real]), pa.array(found.ravel()[real]), pa.array(scores.ravel()[real]), pa.array(np.full(real.sum(), slot))],
                names=["query_id", "id", "score", "slot"],
            )

    return rows.mapInArrow(run, "query_id bigint, id bigint, score bigint, slot bigint"), sent
