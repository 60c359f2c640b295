"""Finding benchmark items inside documents with SimHash windows.

1. Only words around a five-word shingle that some item holds can be part of
   an item, since any other window has similarity zero.  There, windows of the
   items' own lengths are laid over the document.  An item of fewer words is
   one shingle of its own length.
2. Each window and item gets a 64-bit SimHash of its words.  Both are indexed
   by ``radius + 1`` bit blocks; two fingerprints within the radius agree on
   at least one block, so the equi-join on (length, block, bits) misses none.
3. Candidates within the radius are verified by the exact similarity of their
   shingles, weighted by how often each occurs.

All steps are DataFrame expressions.  Words are runs of letters and digits in
lower case, so changed punctuation, case or line breaks hide nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import saved

SHINGLE = 5


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; empty array for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def shingle_hashes(words: Column, size: int = SHINGLE) -> Column:
    """A hash per run of ``size`` words; shorter arrays give one hash of all their words, empty ones none."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - size + 1, F.least(F.size(words), F.lit(1))))
    return F.transform(starts, lambda w, i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def simhash(words: Column) -> Column:
    """64-bit SimHash of the words, repeats included, as a BIGINT."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    zero = F.array_repeat(F.lit(0), 64)
    ones = F.aggregate(
        hashes, zero, lambda acc, h: F.zip_with(acc, F.sequence(F.lit(0), F.lit(63)), lambda n, b: n + F.getbit(h, b).cast("int"))
    )
    bits = F.transform(ones, lambda n, b: F.when(n * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(b))


def _block_keys(fp: Column, radius: int) -> Column:
    """(block, bits) for ``radius + 1`` blocks that cover the fingerprint."""
    cuts = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    keys = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        mask = ((1 << (b - a)) - 1) << a
        keys.append(F.struct(F.lit(i).alias("block"), fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    return F.array(*keys)


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays: shared occurrences over all occurrences."""
    count = lambda x, v: F.size(F.filter(x, lambda y: y == v))
    kinds = F.array_distinct(F.concat(a, b))
    low = F.aggregate(kinds, F.lit(0), lambda acc, v: acc + F.least(count(a, v), count(b, v)))
    return low / (F.size(a) + F.size(b) - low)


def text_key(text: Column) -> Column:
    """Tells texts apart, so that rows without an id or with a repeated one are handled like any other."""
    return F.md5(text)


def _windows(
    docs: DataFrame, benchmark: DataFrame, radius: int, threshold: float, id_col: str, item_col: str, text_col: str
) -> DataFrame:
    """The rows of ``contaminated_windows`` with the key of their text."""
    items = benchmark.select(F.col(item_col).alias("item_id"), normal_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    items = items.select("item_id", F.size("words").alias("length"), shingle_hashes(F.col("words")).alias("shingles"), simhash(F.col("words")).alias("item_fp"))
    items = saved(items, "items")
    # saved, so that its size decides between sending it to every task and a shuffle
    places = saved(
        items.select("length", F.posexplode("shingles").alias("at", "shingle")).groupBy("shingle").agg(F.collect_set(F.struct("at", "length")).alias("fits")),
        "item-shingles",
    )

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("text_key"))
    words = docs.select("text_key", normal_words(F.col("text")).alias("words"))
    hashed = lambda size: words.select("text_key", F.posexplode(shingle_hashes(F.col("words"), size)).alias("place", "hash"))
    found = hashed(SHINGLE)
    # items too short for a shingle are looked up by runs of their own length
    for short in items.where(F.col("length") < SHINGLE).select("length").distinct().orderBy("length").collect():
        found = found.unionAll(hashed(short.length))
    found = found.join(places, found.hash == F.col("shingle")).select("text_key", "place", F.explode("fits").alias("fit"))
    window = F.struct(F.greatest(F.col("place") - F.col("fit.at"), F.lit(0)).alias("start"), F.col("fit.length").alias("length"))
    hits = saved(found.groupBy("text_key").agg(F.collect_set(window).alias("windows")), "hits")
    # only texts with hits are split into words again, and each window keeps its own words alone
    hit = docs.join(hits, "text_key").select("doc_id", "text_key", "windows", normal_words(F.col("text")).alias("words"))
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), F.slice("words", w["start"] + 1, w["length"]).alias("words")))
    # asking for the size as well keeps the words from being split anew for every window
    windows = hit.select("doc_id", "text_key", F.explode(F.when(F.size("words") > 0, cut)).alias("w"))
    windows = saved(windows.select("doc_id", "text_key", "w.*").distinct(), "windows")
    # fingerprints depend on the words alone, so passages that many documents share are judged once
    texts = windows.select("length", "words").distinct().select("length", "words", simhash(F.col("words")).alias("fp"))
    texts = saved(texts, "window-texts")
    left = texts.select("length", "words", "fp", F.explode(_block_keys(F.col("fp"), radius)).alias("key"))
    right = items.select(F.col("length").alias("item_length"), "item_id", "item_fp", "shingles", F.explode(_block_keys(F.col("item_fp"), radius)).alias("item_key"))
    near = left.join(right, (left.length == right.item_length) & (left.key == right.item_key)).where(
        F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius
    )
    alike = near.select("length", "words", "item_id", "shingles").distinct().select(
        F.col("length").alias("_length"), F.col("words").alias("_words"), "item_id", _similarity(shingle_hashes(F.col("words")), F.col("shingles")).alias("similarity")
    ).where(F.col("similarity") >= threshold)
    return windows.join(alike, (windows.length == F.col("_length")) & (windows.words == F.col("_words")))


def contaminated_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 15,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, start, length, similarity) of every window that holds a benchmark item.

    start counts words from 0, length is the item's own number of words.  A
    document holding an item twice gives two rows; windows that overlap for
    the same item all appear.  Items without words match nothing.  Null texts
    and empty tables give no rows; repeated rows give one result.
    """
    found = _windows(docs, benchmark, radius, threshold, id_col, item_col, text_col)
    return found.select("doc_id", "item_id", "start", "length", "similarity")


def decontaminate(docs: DataFrame, benchmark: DataFrame, radius: int = 15, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, whatever their ids."""
    found = _windows(docs, benchmark, radius, threshold, "doc_id", "item_id", "text")
    bad = saved(found.select(F.col("text_key").alias("_bad")).distinct(), "contaminated")
    return docs.join(bad, text_key(docs.text) == bad["_bad"], "left_anti")
