"""SimHash near-duplicate groups, verified behind tables of distances to pivot fingerprints.

Fingerprints that differ in at most ``radius`` bits agree in some of their bit
blocks, which brings each such pair into a common bucket.  In a bucket the
distances to fixed pivot fingerprints are computed once per fingerprint; by
the triangle inequality a pair whose distances to any pivot differ by more
than the radius cannot be linked, and only the survivors are compared.

Only distinct fingerprints take part, so copies cost nothing beyond a row in
an aggregate, and buckets emit a spanning set of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.graph import components
from tickbars.llm.text import lower_words, saved, with_rows

#: Shingles whose bits are summed at a time, which bounds the memory of very long texts.
_CHUNK = 1 << 16
#: Buckets above this size are linked around their own members instead of pair by pair.
_SMALL = 64


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles (repeats included); 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    ones, total, last = np.zeros(64, np.int64), len(starts), ends[size - 1 :].tolist()
    for at in range(0, total, _CHUNK):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[at : at + _CHUNK], last[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) per row; fp holds the fingerprint's 64 bits as a BIGINT."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([b.column(0), pa.array(fps, pa.int64())], names=["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fp bigint")


def pivots(count: int = 16) -> np.ndarray:
    """Fixed reference fingerprints, spread at random over the 64-bit space."""
    return np.random.default_rng(64).integers(0, 1 << 64, count, np.uint64)


def _close_pairs(fps: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within the radius, inside runs of equal ``bucket``."""
    table = np.bitwise_count(fps[:, None] ^ pivots()[None, :]).astype(np.int8)
    left, right = [], []
    for step in range(1, len(fps)):
        i = np.flatnonzero(bucket[step:] == bucket[:-step])
        if not len(i):
            break
        for p in range(table.shape[1]):
            i = i[np.abs(table[i, p] - table[i + step, p]) <= radius]
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= radius]
        left.append(i)
        right.append(i + step)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what the radius connects in one large bucket, without all its pairs.

    Each pivot is a member itself.  Members within the radius join it at once.
    Only those within twice the radius can touch its group, and one touching
    member is enough to join them.
    """
    out = []
    while len(fps) > 1:
        pivot, rest = fps[0], fps[1:]
        far = np.bitwise_count(rest ^ pivot)
        group = np.concatenate(([pivot], rest[far <= radius]))
        out += [(int(pivot), int(x)) for x in group[1:]]
        open_ = rest[(far > radius) & (far <= 2 * radius)]
        for at in range(1, len(group), 256):
            if not len(open_):
                break
            block = group[at : at + 256]
            for low in range(0, len(open_), 1 << 14):
                part = open_[low : low + (1 << 14)]
                near = np.bitwise_count(part[:, None] ^ block[None, :]) <= radius
                hit = near.any(axis=1)
                out += zip(map(int, part[hit]), map(int, block[near[hit].argmax(axis=1)]))
                open_[low : low + (1 << 14)][hit] = pivot
            open_ = open_[open_ != pivot]
        fps = rest[far > radius]
    return out


def _block_masks(count: int, radius: int) -> list[int]:
    """Masks of which each pair within the radius agrees on at least one, the fewer the better.

    With ``radius + k`` blocks, k of them hold no differing bit.  k grows with
    the number of fingerprints so that random buckets stay small.
    """
    for k in range(1, 9):
        if k == 8 or count / 2 ** (64 * k / (radius + k)) <= _SMALL / 2 or comb(radius + k + 1, k + 1) > 200:
            break
    cuts = [round(64 * i / (radius + k)) for i in range(radius + k + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [sum(c) for c in combinations(blocks, k)]


def fingerprint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all within the radius."""
    masks = _block_masks(fps.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fps.select("fp", F.posexplode(F.array(*[F.lit(m).bitwiseAND(F.col("fp")) for m in signed])).alias("block", "key"))
    buckets = keyed.groupBy("block", "key").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1").select("fps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(0)
            sizes = np.asarray(lists.value_lengths())
            flat = np.asarray(lists.flatten()).view(np.uint64)
            bucket = np.repeat(np.arange(len(sizes)), sizes)
            small = (sizes <= _SMALL)[bucket]
            some = flat[small]
            i, j = _close_pairs(some, bucket[small], radius)
            a, c = some[i], some[j]
            for k in np.flatnonzero(sizes > _SMALL):
                more = np.array(_spanning_links(flat[bucket == k].copy(), radius), np.uint64).reshape(-1, 2)
                a, c = np.concatenate((a, more[:, 0])), np.concatenate((c, more[:, 1]))
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"a": a.view(np.int64), "b": c.view(np.int64)}), preserve_index=False)

    return buckets.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fp, component): documents linked by fingerprints that differ in at most ``radius`` bits.

    component is the smallest id reachable over any number of links, the
    document's own included.  Null and empty texts have fingerprint 0 and link
    like any other.  Repeated rows come back once each; a null id belongs to
    its group but never names it, unless the group has no other.
    """
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    firsts = saved(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(firsts, radius))
    grouped = firsts.join(roots, firsts.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lows = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = saved(grouped.join(lows, "root").select(F.col("fp").alias("print"), "component"), "groups")
    return prints.join(named, prints.fp == named["print"]).select("id", "fp", "component")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Rows without an id stay only where their group has no other.  Of rows that
    repeat the smallest id, one stays.
    """
    rows = with_rows(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    found = near_duplicates(rows.select(rank.alias("rank"), "text"), shingle, radius, id_col="rank")
    gone = saved(found.where("id != component").select(F.col("id._row").alias("_gone")), "dropped")
    return rows.join(gone, rows["_row"] == gone["_gone"], "left_anti").select(*docs.columns)
