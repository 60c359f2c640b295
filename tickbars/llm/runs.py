"""Repetitions in texts: every stretch of words that repeats with some period.

A run is a stretch at least two periods long that no neighbouring word
extends.  Every run holds a root that is the longest Lyndon word at its place,
under the order of the words or under the reverse one.  So the work is:

1. The grouping phase of Baier's suffix sorter, once per order.  It never sorts
   suffixes; it groups them by their longest Lyndon prefix, whose length is
   the Lyndon array.
2. Each Lyndon word is extended to both sides as far as its period holds
   (longest common extension).  What reaches two periods is a run.

Only words that lie in a repeated passage of a few words can be part of a run
of the wanted length, so the rest of a text never enters step 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_BYTES = 4 << 20
_ODD = 0x9E3779B97F4A7C15


def lyndon_array(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Negative letters are walls: smaller than all others, in no word, and of length 0.
    """
    n = len(letters)
    length = np.zeros(n, np.int64)
    order = np.argsort(letters, kind="stable")
    order = order[np.searchsorted(letters[order], 0) :]
    if not len(order):
        return length
    members = [m.tolist() for m in np.split(order, np.flatnonzero(np.diff(letters[order])) + 1)]
    # groups from low to high; each is a context, the part of the Lyndon prefix known so far
    context = [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members))) + [-1]
    group = [-1] * (n + 1)
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    # neighbours among the places whose groups are not finished; n and -1 are the ends
    before, after = list(range(-1, n)), list(range(1, n + 1)) + [0]
    g = len(members) - 1
    while g >= 0:
        size, moved = context[g], {}
        last, times = -1, 0
        done = [i for i in members[g] if group[i] == g]
        members[g] = None
        length[done] = size
        for i in done:
            # ascending, so the next smaller suffix to the left is the nearest place still left
            left, right = before[i], after[i]
            after[left] = right
            before[right] = left
            if left == last:
                times += 1
                continue
            if last >= 0 and group[last] >= 0:
                moved.setdefault((times, group[last]), []).append(last)
            last, times = left, 1
        if last >= 0 and group[last] >= 0:
            moved.setdefault((times, group[last]), []).append(last)
        # a context followed by more copies of this group's word ranks higher
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            places, new = moved[times, old], len(context)
            members.append(places)
            context.append(context[old] + times * size)
            up = higher[old]
            lower.append(old)
            higher.append(up)
            higher[old] = new
            if up >= 0:
                lower[up] = new
            for i in places:
                group[i] = new
        g = lower[g]
    return length


class _Extensions:
    """Longest common extensions of pairs of places, from names of all blocks of 1, 2, 4, ... letters."""

    def __init__(self, letters: np.ndarray):
        self.n = len(letters)
        self.names = [np.unique(letters, return_inverse=True)[1]]
        while (size := 1 << len(self.names)) <= self.n:
            half = self.names[-1]
            pairs = half[: self.n - size + 1] * (self.n + 1) + half[size // 2 :][: self.n - size + 1]
            known, name = np.unique(pairs, return_inverse=True)
            if len(known) == len(name):  # no block of this length comes twice
                break
            self.names.append(name)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree from a and b (a < b) on."""
        got = np.zeros(len(a), np.int64)
        for k, names in reversed(list(enumerate(self.names))):
            fits = np.flatnonzero(b + got + (1 << k) <= self.n)
            x = a[fits] + got[fits]
            got[fits] += (names[x] == names[x + (b - a)[fits]]) * (1 << k)
        return got

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree before a and b (a < b)."""
        got = np.zeros(len(a), np.int64)
        for k, names in reversed(list(enumerate(self.names))):
            fits = np.flatnonzero(a - got >= 1 << k)
            x = a[fits] - got[fits] - (1 << k)
            got[fits] += (names[x] == names[x + (b - a)[fits]]) * (1 << k)
        return got


def find_runs(letters: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``shortest`` letters, by start and period.

    Negative letters are walls that no run contains.
    """
    if len(letters) < 2:
        return np.empty((0, 3), np.int64)
    wall = letters < 0
    apart = np.where(wall, letters.max() + 1 + np.arange(len(letters)), letters)  # no two walls are alike
    common, found = _Extensions(apart), []
    for order in (letters, np.where(wall, letters, letters.max() - letters)):
        period = lyndon_array(order)
        start = np.flatnonzero(period)
        period = period[start]
        inside = start + period < len(letters)
        start, period = start[inside], period[inside]
        low = start - common.left(start, start + period)
        length = start + period + common.right(start, start + period) - low
        runs = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([low, length, period], axis=1)[runs])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _repeated_passages(words: list[bytes], doc: np.ndarray, size: int) -> np.ndarray:
    """True for words inside a passage of ``size`` words that comes again in the same text."""
    inside = np.zeros(len(words) + 1, np.int64)
    starts = len(words) - size + 1
    if starts > 1:
        code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        code ^= code >> np.uint64(29)
        key = doc[:starts].astype(np.uint64) * np.uint64(_ODD)
        for k in range(size):  # equal passages get equal keys; a chance match only means more work
            key = (key + code[k : k + starts]) * np.uint64(_ODD + 2 * k)
        key[doc[:starts] != doc[size - 1 :]] = np.arange((doc[:starts] != doc[size - 1 :]).sum())
        ranked = np.sort(key)
        twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if len(twice):
            at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key)
            inside[at] += 1
            inside[at + size] -= 1
    return np.cumsum(inside)[:-1] > 0


def _runs_of_texts(texts: list[list[bytes]], shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and run (start, length, period) of all runs, ordered by text, start and period."""
    words = list(chain.from_iterable(texts))
    sizes = np.array([len(t) for t in texts], np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    # a run of that length agrees with itself, one period on, in half of it or more
    inside = _repeated_passages(words, doc, max(1, (shortest + 1) // 2))
    at = np.flatnonzero(inside)
    if not len(at):
        return np.empty(0, np.int64), np.empty((0, 3), np.int64)
    number: dict[bytes, int] = {}
    letters = np.fromiter((number.setdefault(words[i], len(number)) for i in at), np.int64, len(at))
    # a wall wherever words were left out or a text ends
    cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(doc[at]) > 0)) + 1
    found = find_runs(np.insert(letters, cuts, -1), shortest)
    place = np.insert(at, cuts, -1)[found[:, 0]]
    text = doc[place]
    found[:, 0] = place - (np.cumsum(sizes) - sizes)[text]
    return text, found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those after the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    start, length, period = runs.T
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    return b" ".join(compress(words, np.cumsum(dropped) == 0))


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of a few MB together, and the place of the first one."""
    held, size, low = [], 0, 0
    for i, t in enumerate(texts):
        held.append(t.as_py() or b"")
        size += len(held[-1])
        if size > _BATCH_BYTES:
            yield low, held
            held, size, low = [], 0, i + 1
    if held:
        yield low, held


def text_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: id, n_words, runs and collapsed.

    ``runs`` lists every run of at least ``shortest`` words as start (number of
    its first word, from 0), length and period, by start and then period.
    ``collapsed`` is the text with single spaces, each run cut down to its
    first period.  Words end at spaces and ASCII control spaces only, and are
    compared as they are.  Null and empty texts have no runs and collapse to
    an empty text.  Repeated rows and ids are handled row by row.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    run_type = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for low, data in _portions(b.column(1)):
                texts = [d.split() for d in data]
                text, found = _runs_of_texts(texts, shortest)
                cuts = np.searchsorted(text, np.arange(len(texts) + 1))
                collapsed = [_without_repeats(t, found[a:z]) for t, a, z in zip(texts, cuts, cuts[1:])]
                values = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], fields=list(run_type))
                yield pa.record_batch(
                    [
                        b.column(0).slice(low, len(texts)),
                        pa.array([len(t) for t in texts], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=["id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(
        search, f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
