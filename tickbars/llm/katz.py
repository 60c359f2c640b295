"""Katz backoff language model: learned from part of a corpus, scoring all of it.

The probability of a word after another is its Good-Turing discounted share of
the pairs seen after that word.  A pair never seen falls back to the word's
own probability, scaled by a backoff weight that makes the probabilities after
each word sum to exactly one; a word never seen falls back once more to the
mass that discounting the single words left.

Words travel as numbers in packed blocks, a few bytes each, instead of as rows:

1. Word counts of the training texts; the most frequent words get short codes.
2. Every pair goes to the bucket of its second word (very frequent words are
   spread by pair), where all its occurrences meet.  That yields pair counts,
   which are stored, sums per first word, and partial scores per text.
3. Sums per first word meet, give the backoff weights, and settle the pairs
   that were not seen.
4. Partial scores meet again by text.

Since every text's first words are also its second words, the counts of the
first words cancel out of a text's score except for unseen pairs; only those
make the trip of step 3.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import saved

#: Words with short codes; their counts are sent to every task (about 1 MB).
HEAD = 1 << 16
#: Pair occurrences that one bucket holds on average, about 60 bytes each while it is counted.
BUCKET_PAIRS = 2_000_000
#: A bucket is counted in so many parts, one after the other, which keeps the sorting arrays small.
_PARTS = 8
#: Pair buckets per bucket of first words.  Fewer of those keep the blocks sent between the two large.
_FIRSTS_SHARE = 4
#: Partial scores travel as whole multiples of this, which packs to half the size of floats.
_STEP = 2.0**-28
#: Counts up to this one are discounted by Good-Turing; above it by a fixed small amount.
SMALL = 5
_LOST_ABOVE = 0.01
_BATCH_BYTES = 4 << 20
_TAIL = np.uint64(1 << 63)
END = np.uint64(1)
_ODD, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ZSTD = pa.Codec("zstd", compression_level=1)


def _release() -> None:
    """Hand freed memory back to the system, since Python workers live on after their task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words, without splitting; END is none of them.

    A word's hash is a polynomial of its bytes, taken from running sums.
    """
    out, low = [], 0
    while low < len(text):
        high = low + (1 << 20)
        while high < len(text) and not _SPACE[text[high]]:  # cut at a space, so that no word is torn
            high += 1
        data = np.frombuffer(text, np.uint8, min(high, len(text)) - low, low)
        edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
        start, end = edges[::2], edges[1::2]
        power = np.full(len(data) + 1, _ODD)
        power[0] = 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(power)[:-1], out=sums[1:])
        power = np.full(len(data) + 1, _BACK)
        power[0] = 1
        value = (sums[end] - sums[start]) * np.multiply.accumulate(power)[start]
        out.append(np.maximum(_mixed(value + (end - start).astype(np.uint64)), np.uint64(2)))
        low = high
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and then END, and the number per text."""
    data = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    counts = _word_counts(data)
    return np.insert(word_hashes(b" ".join(data)), np.cumsum(counts), END), counts + 1


def _word_counts(data: list[bytes]) -> np.ndarray:
    buffer = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    space = _SPACE[buffer]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(d) + 1 for d in data])
    return np.diff(np.searchsorted(starts, ends), prepend=0)


def _pack(*arrays: np.ndarray) -> bytes:
    """Columns of equal length, byte plane by byte plane, which packs small numbers tightly."""
    planes = b"".join(np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T).tobytes() for a in arrays)
    return _ZSTD.compress(planes, asbytes=True)


def _unpack(data: bytes, n: int, *kinds: str) -> list[np.ndarray]:
    widths = [np.dtype(k).itemsize for k in kinds]
    raw = np.frombuffer(_ZSTD.decompress(data, sum(widths) * n), np.uint8)
    cuts = np.cumsum([0, *widths]) * n
    return [np.ascontiguousarray(raw[a:b].reshape(w, n).T).view(k).ravel() for k, w, a, b in zip(kinds, widths, cuts, cuts[1:])]


def _steps(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _STEP).astype(np.int64)


def _gaps(ascending: np.ndarray) -> np.ndarray:
    """Differences between neighbours, which are small; ``np.cumsum`` restores the numbers."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def discounts(kinds: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 1 to SMALL, from the numbers of kinds seen 1, 2, ... times.

    Where too few kinds exist for a factor between 0 and 1, half a count is
    taken off instead.
    """
    n = [kinds.get(r, 0) for r in range(SMALL + 2)]
    common = (SMALL + 1) * n[SMALL + 1] / n[1] if n[1] else 1.0
    out = np.ones(SMALL + 1)
    for r in range(1, SMALL + 1):
        d = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if n[r] and common < 1 else 0.0
        out[r] = d if 0 < d < 1 else 1 - 0.5 / r
    return out


@dataclass
class WordModel:
    """Single-word counts: totals, discounts, and the head words by hash with their counts by code."""

    total: int
    distinct: int
    factor: np.ndarray
    unseen: float
    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return hashes | _TAIL
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], hashes | _TAIL)

    def probability(self, count: np.ndarray) -> np.ndarray:
        kept = np.where(count > SMALL, count - _LOST_ABOVE, count * self.factor[np.minimum(count, SMALL)])
        return np.where(count > 0, kept / max(1, self.total), self.unseen)


def _count_words(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            words = np.concatenate(held)
            held.clear()
            words.sort()
            new = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
            n = np.diff(new, append=len(words))
            return pa.record_batch([pa.array(words[new].view(np.int64)), pa.array(n)], names=["word", "n"])

        for b in batches:
            for texts in _portions(b.column(0)):
                held.append(_tokens(texts)[0])
                size += len(held[-1])
                if size > 1_000_000:
                    yield flush()
                    size = 0
                    _release()
        if held:
            yield flush()

    return docs.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    held, size = [], 0
    for t in texts:
        held.append(t.as_py())
        size += len(held[-1] or "")
        if size > _BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_model(docs: DataFrame) -> WordModel:
    """Counts the single column of texts; what reaches the driver is bounded by HEAD."""
    words = saved(_count_words(docs), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    kinds = {r.n: r.kinds for r in words.where(F.col("n") <= SMALL + 1).groupBy("n").agg(F.count("*").alias("kinds")).collect()}
    top = words.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    hashes, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    factor = discounts(kinds)
    lost = sum(kinds.get(r, 0) * r * (1 - factor[r]) for r in range(1, SMALL + 1))
    lost += (distinct - sum(kinds.get(r, 0) for r in range(1, SMALL + 1))) * _LOST_ABOVE
    return WordModel(total, distinct, factor, lost / total if total else 1.0, hashes[order], order.astype(np.uint64), counts)


_BLOCK = "kind string, dest bigint, batch bigint, n bigint, data binary"
_NAMES = [c.split()[0] for c in _BLOCK.split(", ")]


def _blocks(rows: list[tuple]) -> pa.Table:
    """The blocks in chunks of about a MB, which cross over to Spark one by one in small buffers."""
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    chunks, size = [[]], 0
    for row in rows:
        chunks[-1].append(row)
        size += len(row[4] or b"")
        if size > 1 << 20:
            chunks.append([])
            size = 0
    tables = [pa.table([pa.array(c, k) for c, k in zip(list(zip(*part)) or [()] * 5, kinds)], names=_NAMES) for part in chunks]
    return pa.concat_tables(tables)


def _pairs(docs: DataFrame, model, buckets: int) -> DataFrame:
    """Blocks of (text, first word, second word, times) for each bucket, and a block of ids per batch of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batch = TaskContext.get().partitionId() << 24
        for b in batches:
            low = 0
            for texts in _portions(b.column(2)):
                hashes, counts = _tokens(texts)
                ids, train = b.column(0).slice(low, len(texts)), b.column(1).slice(low, len(texts))
                low += len(texts)
                second = model.value.encode(hashes)
                del hashes
                end = model.value.encode(np.array([END]))[0]
                first = np.concatenate(([end], second[:-1]))
                doc = np.repeat(np.arange(len(texts), dtype=np.uint32) * np.uint32(2) + np.asarray(train).astype(np.uint32), counts)
                pair = _mixed(first * _ODD + second)
                bucket = (np.where(second >= _TAIL, _mixed(second), pair) % np.uint64(buckets)).astype(np.int64)
                # repeats of a pair in one text become one entry
                order = np.lexsort((pair, doc, bucket))
                pair, doc = pair[order], doc[order]
                new = np.concatenate(([True], (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1]))).nonzero()[0]
                times = np.diff(new, append=len(pair)).astype(np.uint32)
                del pair
                order, doc = order[new], doc[new]
                first = first[order]  # one at a time, so that each old column is freed before the next copy
                second = second[order]
                bucket = bucket[order]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                rows = [
                    ("pairs", k, batch, int(z - a), _pack(_gaps(doc[a:z]), first[a:z], second[a:z], times[a:z]))
                    for k, (a, z) in enumerate(zip(cuts, cuts[1:]))
                    if z > a
                ]
                head = pa.record_batch([ids, train, pa.array(counts)], names=["id", "train", "n_tokens"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, head.schema) as out:
                    out.write_batch(head)
                rows.append(("texts", batch // (1 << 24) % buckets, batch, len(texts), sink.getvalue().to_pybytes()))
                yield from _blocks(rows).to_batches()
                del rows, first, second, doc, order, new, times, bucket
                _release()
                batch += 1

    return docs.mapInArrow(run, _BLOCK)


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order, first places of equal values in it, and each entry's group number."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(values) else np.empty(0, bool)
    group = np.empty(len(values), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def _count_pairs(model, buckets: int):
    """What one bucket makes of its pairs: stored counts, sums per first word, unseen pairs and partial scores."""

    places = ceil(buckets / _FIRSTS_SHARE)

    def split_by_word(kind: str, words: np.ndarray, *columns: np.ndarray) -> list[tuple]:
        """One block per bucket of first words."""
        place = (_mixed(words) % np.uint64(places)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(places + 1))
        parts = ((k, order[a:z]) for k, (a, z) in enumerate(zip(cuts, cuts[1:])) if z > a)
        return [(kind, k, 0, len(own), _pack(words[own], *(c[own] for c in columns))) for k, own in parts]

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words = model.value
        blocks = table.to_pylist()
        out = [("texts", b["batch"], b["batch"], b["n"], b["data"]) for b in blocks if b["kind"] == "texts"]
        blocks = [b for b in blocks if b["kind"] == "pairs"]
        if not blocks:
            return _blocks(out)
        del table
        size, low = sum(b["n"] for b in blocks), 0
        doc, times, first, second = (np.empty(size, k) for k in ("<u4", "<u4", "<u8", "<u8"))
        for b in blocks:  # filled block by block, each packed one dropped once it is read
            own = slice(low, low + b["n"])
            low += b["n"]
            gaps, first[own], second[own], times[own] = _unpack(b.pop("data"), b["n"], "<u4", "<u8", "<u8", "<u4")
            doc[own] = np.cumsum(gaps, dtype=np.uint32)
        times_seen = np.empty(len(second), np.uint32)  # of each entry's pair, in training
        count = np.empty(len(second), np.int64)  # of its second word
        places_of = _mixed(second) >> np.uint64(32)  # a word's pairs stay together, as in the bucket itself
        kinds, known = np.zeros(SMALL + 2, np.int64), []
        for part in range(_PARTS):
            at = np.flatnonzero(places_of % np.uint64(_PARTS) == part)
            h, w = first[at], second[at]
            learned = times[at] * (doc[at] & 1).astype(np.int64)
            order, starts, pair = _grouped(_mixed(h * _ODD + w))
            seen = np.add.reduceat(learned[order], starts) if len(at) else learned
            times_seen[at] = seen[pair]
            counted = np.zeros(len(at), np.int64)
            head = w < _TAIL
            counted[head] = words.counts[w[head].astype(np.int64)]
            if not head.all():
                _, _, word = _grouped(w[~head])
                counted[~head] = np.bincount(word, learned[~head]).astype(np.int64)[word]
            count[at] = counted

            one = order[starts]  # one entry per kind of pair
            one = one[seen > 0]
            h, w, r = h[one], w[one], seen[seen > 0]
            out.append(("counts", int(key[0].as_py()), part, len(h), _pack(h, w, r.astype(np.uint32))))
            size = np.minimum(r, SMALL + 1)
            kinds += np.bincount(size, minlength=SMALL + 2)
            known.append((h, size.astype(np.uint8), words.probability(counted[one])))
        out += [("kinds", k, 0, int(kinds[k]), None) for k in range(1, SMALL + 2)]
        # sums per first word, made here so that a very common one sends one entry
        h, size, share = (np.concatenate(x) for x in zip(*known))
        del known, second, places_of, at, w, learned, order, pair, counted, head, one
        by, at, group = _grouped(h)
        sums = [np.bincount(group, size == k, len(at)).astype(np.uint32) for k in range(1, SMALL + 2)]
        firsts, shares = h[by[at]], np.bincount(group, share, len(at))
        del by, group, size, share, h
        out += split_by_word("firsts", firsts, shares, *sums)

        low, away = 0, []
        for b in blocks:  # a block at a time, which keeps the scores of the whole bucket out of memory
            own = slice(low, low + b["n"])
            low += b["n"]
            c, r, t, h, text = count[own], times_seen[own], times[own], first[own], doc[own]
            lone = r == 0
            if lone.any():
                away.append((h[lone], np.full(lone.sum(), b["batch"]), text[lone] >> 1, t[lone]))
            base = t * np.log10((c + 0.1) / (words.total + 0.1 * (words.distinct + 1)))
            share = np.where(r > SMALL, r - _LOST_ABOVE, np.maximum(r, 1))
            score = t * (np.log10(np.where(lone, words.probability(c), share)) - np.log10(np.maximum(c, 1)))
            at = np.flatnonzero(np.diff(text, prepend=np.uint32(0xFFFFFFFF)))
            small = [np.add.reduceat(t * (r == k), at).astype(np.uint32) for k in range(1, SMALL + 1)]
            known = np.add.reduceat(t * (c > 0), at).astype(np.uint32)
            sums = (_steps(np.add.reduceat(base, at)), _steps(np.add.reduceat(score, at)), known, *small)
            out.append(("scores", b["batch"], b["batch"], len(at), _pack(_gaps(text[at] >> 1), *sums)))
        if away:
            out += split_by_word("unseen", *(np.concatenate(x) for x in zip(*away)))
        del first, doc, times, times_seen, count, away
        _release()
        return _blocks(out)

    return run


def _settle_unseen(factor: np.ndarray):
    """Backoff weights of the first words of one bucket, applied to the pairs that were not seen."""

    def run(table: pa.Table) -> pa.Table:
        blocks = table.to_pylist()
        known = [_unpack(b["data"], b["n"], "<u8", "<f8", *["<u4"] * (SMALL + 1)) for b in blocks if b["kind"] == "firsts"]
        asked = [b for b in blocks if b["kind"] == "unseen"]
        if not asked:
            return _blocks([])
        weights, firsts = np.zeros(0), np.empty(0, np.uint64)
        if known:
            h, share, *sizes = (np.concatenate(x) for x in zip(*known))
            order, starts, group = _grouped(h)
            lost = sum(s * (k * (1 - factor[k]) if k <= SMALL else _LOST_ABOVE) for k, s in enumerate(sizes, 1))
            total = lambda x: np.bincount(group, x, len(starts))
            # mass left after the first word, over the mass of the words never seen after it
            weights = np.log10(total(lost) / np.maximum(1 - total(share), 1e-12))
            firsts = h[order[starts]]
        parts = [_unpack(b["data"], b["n"], "<u8", "<i8", "<u4", "<u4") for b in asked]
        h, batch, doc, times = (np.concatenate(x) for x in zip(*parts))
        value = np.zeros(len(h))
        if len(firsts):
            at = np.minimum(np.searchsorted(firsts, h), len(firsts) - 1)
            value = np.where(firsts[at] == h, weights[at], 0.0) * times
        order = np.lexsort((doc, batch))
        batch, doc, value = batch[order], doc[order], value[order]
        at = np.flatnonzero(np.concatenate(([True], (batch[1:] != batch[:-1]) | (doc[1:] != doc[:-1]))))
        batch, doc, value = batch[at], doc[at], np.add.reduceat(value, at)
        batches, cuts = np.unique(batch, return_index=True)
        out = [
            ("backoff", int(k), int(k), int(z - a), _pack(_gaps(doc[a:z]), _steps(value[a:z])))
            for k, a, z in zip(batches, cuts, [*cuts[1:], len(batch)])
        ]
        return _blocks(out)

    return run


def score_corpus(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that ``train`` picks and score every row.

    Columns: id, train, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 under add-0.1 single words) and
    score (log10 under the Katz model).  A null text is one end token.  Without
    training rows every token has the probability of an unseen word, one.
    Repeated rows and ids are scored row by row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    words = word_model(rows.where("train").select("text"))
    model = spark.sparkContext.broadcast(words)
    buckets = max(1, ceil(words.total / BUCKET_PAIRS))
    counted = _pairs(rows, model, buckets).groupBy("dest").applyInArrow(_count_pairs(model, buckets), _BLOCK)
    counted = saved(counted, "pair-counts")
    kinds = counted.where("kind = 'kinds'").groupBy("dest").agg(F.sum("n").alias("n")).collect()
    factor = discounts({r.dest: r.n for r in kinds})
    backoff = counted.where("kind in ('firsts', 'unseen')").groupBy("dest").applyInArrow(_settle_unseen(factor), _BLOCK)
    parts = counted.where("kind in ('texts', 'scores')").unionAll(backoff)
    id_kind = rows.schema["id"].dataType.simpleString()
    logs = np.log10(factor)

    def finish(table: pa.Table) -> pa.Table:
        blocks = table.to_pylist()
        head = next(pa.ipc.open_stream(b["data"]).read_all() for b in blocks if b["kind"] == "texts")
        base, score, known = np.zeros(len(head)), np.zeros(len(head)), np.zeros(len(head), np.int64)
        for b in blocks:
            if b["kind"] == "scores":
                gaps, more, value, seen, *small = _unpack(b["data"], b["n"], "<u4", "<i8", "<i8", *["<u4"] * (SMALL + 1))
                doc = np.cumsum(gaps)
                base[doc] += more * _STEP
                score[doc] += value * _STEP + sum(s * logs[k] for k, s in enumerate(small, 1))
                known[doc] += seen
            elif b["kind"] == "backoff":
                gaps, value = _unpack(b["data"], b["n"], "<u4", "<i8")
                score[np.cumsum(gaps)] += value * _STEP
        total = pa.array(np.full(len(head), words.total))
        return pa.table(
            [head["id"], head["train"], head["n_tokens"], pa.array(known), total, pa.array(base), pa.array(score)],
            names=["id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return parts.groupBy("batch").applyInArrow(
        finish, f"id {id_kind}, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
