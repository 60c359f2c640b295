"""Toxicity scores over text whose disguised words are restored first.

Writers hide words with look-alike digits and signs, with spaces between the
letters, and with repeated letters.  Each suspicious stretch becomes a lattice
of what its characters may stand for, and a Viterbi search picks the reading
that a character model of the corpus finds likeliest.  Every telling word of
the restored text, and every one it lacks, then counts for or against the text
by how often toxic and clean labelled texts hold it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import saved

#: What a sign may stand for inside a word, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Four or more single characters with one separator between each two.
SPACED = re.compile(r"(?:(?<=\s)|^)(?:[^\W_@$!|][ .*_-]|[@$!|][ .*_-]){3,}(?:[^\W_]|[@$!|])(?=\W|$)")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_TRIPLE = re.compile(r"(.)\1\1")
_BEGINNING = 5
#: Labels up to this many rows are sent to every task (about 16 bytes each); more are joined by shuffle.
_SENT_LABELS = 1_000_000
_REMEMBERED = 500_000
#: Least likelihood ratio statistic of a telling word; chance alone gives it to about one word in 2000.
_TELLING = 12.0


@dataclass
class CharacterModel:
    """log P(letter | two letters before) over a-z, with 0 for everything else."""

    logs: np.ndarray
    table: list = field(default_factory=list)

    def __post_init__(self):
        self.table = self.logs.tolist()

    def restore(self, text: str) -> str:
        """The likeliest reading of a disguised stretch, in lower case."""
        best = {(0, 0): (0.0, "")}
        waiting: dict[int, dict] = {0: best}
        for i in range(len(text)):
            for state, (score, made) in waiting.pop(i, {}).items():
                for step, letters in _readings(text, i):
                    a, b = state
                    total = score
                    for c in letters:
                        k = ord(c) - 96 if "a" <= c <= "z" else 0
                        total += self.table[a][b][k]
                        a, b = b, k
                    later = waiting.setdefault(i + step, {})
                    if (a, b) not in later or later[a, b][0] < total:
                        later[a, b] = (total, made + letters)
        ends = {s: (v + self.table[s[0]][s[1]][0], t) for s, (v, t) in waiting[len(text)].items()}
        return max(ends.values())[1]


def _readings(text: str, i: int) -> list[tuple[int, str]]:
    """(characters used, letters read) for what may stand at place i."""
    c = text[i]
    if c in " .*_-":
        return [(1, ""), (1, " ")]
    run = 1
    while i + run < len(text) and text[i + run] == c:
        run += 1
    letters = LOOKALIKES.get(c, c)
    if run >= 3:
        return [(run, x * n) for x in letters for n in (1, 2)]
    return [(1, x) for x in letters]


def character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Letter trigram counts over every text; the table has 27**3 entries at any corpus size."""
    code = np.zeros(256, np.int32)
    code[97:123] = code[65:91] = np.arange(1, 27)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(27**3, np.int64)
        for b in batches:
            for text in b.column(0):
                data = np.frombuffer(b"  " + (text.as_py() or "").encode("utf-8", "replace") + b" ", np.uint8)
                for low in range(0, len(data), 1 << 20):
                    c = code[data[low : low + (1 << 20) + 2]]
                    counts += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27**3)
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some), pa.array(counts[some])], names=["gram", "n"])

    got = docs.select(text_col).mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(27**3, 0.1)
    counts[got["gram"].to_numpy()] += got["n"].to_numpy()
    counts = counts.reshape(27, 27, 27)
    return CharacterModel(np.log(counts / counts.sum(axis=2, keepdims=True)))


class Reader:
    """Features of texts: the restored words and the first letters of longer ones."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self.known: dict[str, tuple[str, ...]] = {}

    def word(self, raw: str) -> tuple[str, ...]:
        word = _EDGES.sub("", raw)
        core = raw if len(word) + 1 < len(raw) else word
        if not word or not any(map(str.isalpha, core)):
            return ()
        if not word.isalpha() or _TRIPLE.search(word):
            # signs at the edges may be letters too (a$$), so both readings count
            return (*self.parts(self.model.restore(word)), *(self.parts(self.model.restore(raw)) if raw != word and len(raw) < 40 else ()))
        return self.parts(word)

    @staticmethod
    def parts(text: str) -> tuple[str, ...]:
        words = [w for w in re.split(r"[\W\d_]+", text) if w]
        return tuple(f for w in words for f in ((w, w[:_BEGINNING] + "*") if len(w) >= _BEGINNING else (w,)))

    def features(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        found: set[str] = set()
        for raw in set(text.split()):
            parts = self.known.get(raw)
            if parts is None:
                parts = self.known[raw] = self.word(raw)
            found.update(parts)
        for stretch in SPACED.finditer(text):
            found.update(self.parts(self.model.restore(stretch.group())))
        return found


@dataclass
class ToxicityModel:
    """``start`` is the log odds of a text without telling words; ``weights`` is what each word adds."""

    characters: CharacterModel
    start: float
    weights: dict[str, float]


def fit(docs: DataFrame, labels: DataFrame, usable, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the labelled documents whose id satisfies ``usable`` (a function of the id column).

    Each distinct text counts once, however many copies it has.  The model
    keeps every word whose share of toxic texts differs from the overall share
    by more than chance explains, in either direction.  Labels that are null do
    not count; of several labels of one document or text the highest does.
    """
    characters = character_model(docs, text_col)
    known = labels.where(usable(F.col(id_col)) & F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("_toxic"))
    known = saved(known, "labels")
    if known.count() <= _SENT_LABELS:
        known = F.broadcast(known)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(known, rows.id == F.col("_id")).groupBy("text").agg(F.max("_toxic").cast("int").alias("toxic"))
    sent = docs.sparkSession.sparkContext.broadcast(characters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(sent.value)
        tallies = (Counter(), Counter())

        def flush():
            names = list(tallies[1].keys() | tallies[0].keys())
            out = [pa.array(names, pa.string()), *(pa.array([t[n] for n in names], pa.int64()) for t in tallies)]
            for t in tallies:
                t.clear()
            return pa.record_batch(out, names=["feature", "clean", "toxic"])

        for b in batches:
            for text, toxic in zip(b.column(0), b.column(1).to_pylist()):
                side = tallies[1 if toxic == 1 else 0]
                side.update(reader.features(text.as_py()))
                side["\n"] += 1  # counts the documents themselves
                if len(tallies[0]) + len(tallies[1]) > 1_000_000:
                    yield flush()
        yield flush()

    counts = rows.mapInArrow(run, "feature string, clean bigint, toxic bigint").groupBy("feature")
    counts = saved(counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic + clean > 1 or feature = '\n'"), "word-labels")
    total = counts.where(F.col("feature") == "\n").first()
    if not total or not total.toxic:
        return ToxicityModel(characters, -math.inf, {})
    base = total.toxic / (total.toxic + total.clean)
    surprise = lambda n, share: F.when(n > 0, 2 * n * F.log(n / ((F.col("toxic") + F.col("clean")) * share))).otherwise(0.0)
    telling = surprise(F.col("toxic"), base) + surprise(F.col("clean"), 1 - base) if total.clean else F.lit(0.0)
    words = counts.where((F.col("feature") != "\n") & (telling >= _TELLING)).orderBy("feature").toArrow()
    # shares of toxic and of clean texts that hold the word, as if one more text had been seen
    held = (words["toxic"].to_numpy() + base) / (total.toxic + 1), (words["clean"].to_numpy() + 1 - base) / (total.clean + 1)
    # a missing word says nothing more where its beginning is telling too
    names = words["feature"].to_pylist()
    known = set(names)
    lone = np.array([w.endswith("*") or w[:_BEGINNING] + "*" not in known for w in names], bool)
    absent = np.where(lone, np.log((1 - held[0]) / (1 - held[1])), 0.0)
    start = math.log(total.toxic / (total.clean + 1)) + float(absent.sum())
    return ToxicityModel(characters, start, dict(zip(names, (np.log(held[0] / held[1]) - absent).tolist())))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): how likely the text is toxic, by all telling words it holds and lacks.

    Texts without any telling word, null and empty ones included, always score
    under one half.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, weights = Reader(sent.value.characters), sent.value.weights
        for b in batches:
            scores = []
            for text in b.column(1):
                hits = sorted(reader.features(text.as_py()) & weights.keys())
                odds = math.fsum((sent.value.start, *map(weights.__getitem__, hits)))
                chance = (1 + math.tanh(odds / 2)) / 2
                scores.append(chance if hits else min(0.49, chance))
            yield pa.record_batch([b.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
