"""Language identification with a small byte convolutional network.

Text is cut into fixed-length windows of bytes.  Filters of several widths
slide over each window, the largest response of every filter is kept, and a
softmax layer turns those into language probabilities.  The network is trained
in numpy on windows from a bounded sample of labelled documents and scores
every window of every text.  A last class, trained on the same windows with
their letters exchanged, stands for text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNDETERMINED = "und"
_LEAK = 0.1
#: Mean probability of the last class from which a text counts as undetermined.  Labelled documents
#: left out of training stay far below it, other languages and random letters lie above.
_FOREIGN = 0.9


@dataclass
class ByteNetwork:
    """``tables[w][j, byte]`` is the contribution of a byte at place j of the width-w filters.

    The classes are the languages and, last, text in none of them.
    """

    languages: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest filter responses (windows x filters) and where they occur."""
        best, where, windows = [], [], windows.astype(np.intp)
        for w, table in self.tables.items():
            span = windows.shape[1] - w + 1
            total = table[0].take(windows[:, :span], axis=0)
            for j in range(1, w):
                total += table[j].take(windows[:, j : j + span], axis=0)
            at = total.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(total, at[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(where, axis=1)

    def largest(self, windows: np.ndarray) -> np.ndarray:
        """The responses without their places, for scoring; few windows at a time, to stay in the CPU's cache."""
        out = np.empty((len(windows), FILTERS * len(self.tables)), np.float32)
        for low in range(0, len(windows), 16):
            part = windows[low : low + 16].astype(np.intp)
            for k, (w, table) in enumerate(self.tables.items()):
                span = part.shape[1] - w + 1
                total = table[0].take(part[:, :span], axis=0, mode="clip")
                for j in range(1, w):
                    total += table[j].take(part[:, j : j + span], axis=0, mode="clip")
                total.max(axis=1, out=out[low : low + 16, k * FILTERS : (k + 1) * FILTERS])
        return out + self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(_activated(self.largest(windows)) @ self.dense + self.offset)


def _activated(x: np.ndarray) -> np.ndarray:
    """Negative responses keep a tenth of their value, so that no filter falls silent for good in training."""
    return np.where(x > 0, x, _LEAK * x)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: str, size: int = WINDOW) -> np.ndarray:
    """All bytes of the text in rows of ``size``, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = np.zeros(-(-len(data) // size) * size, np.uint8)
    rows[: len(data)] = data
    return rows.reshape(-1, size)


def foreign_windows(windows: np.ndarray, seed: int = 11) -> np.ndarray:
    """Text in no known language: each window with its letters exchanged, every other one for two-byte letters."""
    rng = np.random.default_rng(seed)
    out = np.zeros_like(windows)
    for i, row in enumerate(windows):
        table = np.arange(256, dtype=np.uint8)
        letters = rng.permutation(26).astype(np.uint8)
        table[97:123], table[65:91] = 97 + letters, 65 + letters
        table[128:192] = 128 + rng.permutation(64).astype(np.uint8)
        made = table[row]
        if i % 2:
            letter = ((row | 32) >= 97) & ((row | 32) < 123)
            lead, shift = rng.integers(0xC3, 0xE0), rng.integers(0, 32)
            pairs = np.where(letter, lead, 0), np.where(letter, 0x80 + (made & 31) + shift, made)
            made = np.stack(pairs, axis=1).ravel()
            made = made[made > 0][: len(row)]
        out[i, : len(made)] = made
    return out


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit by mini-batch Adam; only the bytes under a filter's largest response get its gradient."""
    rng = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    params = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    params |= {
        "bias": np.zeros(n_filters, np.float32),
        "dense": rng.normal(0, 0.3, (n_filters, len(languages) + 1)).astype(np.float32),
        "offset": np.zeros(len(languages) + 1, np.float32),
    }
    first, second = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    net = ByteNetwork(languages, {w: params[w] for w in WIDTHS}, params["bias"], params["dense"], params["offset"])
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            x, y = windows[rows], labels[rows]
            raw, where = net.responses(x)
            hidden = _activated(raw)
            error = _softmax(hidden @ net.dense + net.offset)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * np.where(raw > 0, 1, _LEAK)
            grads = {"dense": hidden.T @ error, "offset": error.sum(axis=0), "bias": back.sum(axis=0)}
            for k, w in enumerate(WIDTHS):
                own, place = back[:, k * FILTERS : (k + 1) * FILTERS], where[:, k * FILTERS : (k + 1) * FILTERS]
                grads[w] = np.zeros_like(params[w])
                for j in range(w):
                    np.add.at(grads[w][j], (np.take_along_axis(x, place + j, axis=1), np.arange(FILTERS)[None, :]), own)
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                params[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return net


def fit(
    docs: DataFrame,
    usable: Column,
    docs_per_language: int = 1500,
    windows_per_doc: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> ByteNetwork:
    """Train on the ``usable`` rows that have a text and a language.

    About ``docs_per_language`` documents per language are used, picked by a
    hash of their id and text, with ``windows_per_doc`` windows of each at
    spread-out places; that bounds what reaches the driver, since equal windows
    count once.  No labelled row gives a
    network without languages, which calls every text undetermined.
    """
    rows = docs.where(usable & (F.col(lang_col) != UNDETERMINED)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col).cast("string"), text_col).alias("pick"), F.col(text_col).alias("text")
    )
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([], {}, np.empty(0), np.empty(0), np.empty(0))
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, docs_per_language / counts[k]))])
    rows = rows.where((F.pmod("pick", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)) & (F.length("text") > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lang, data = [], []
            for name, pick, text in zip(*(c.to_pylist() for c in b.columns)):
                windows = cut_windows(text)
                for k in range(min(windows_per_doc, len(windows))):
                    lang.append(name)
                    data.append(windows[(pick + k * (len(windows) // windows_per_doc or 1)) % len(windows)].tobytes())
            yield pa.record_batch([pa.array(lang, pa.string()), pa.array(data, pa.binary())], names=["lang", "bytes"])

    got = rows.mapInArrow(run, "lang string, bytes binary").distinct().toArrow().sort_by([("lang", "ascending"), ("bytes", "ascending")])
    windows = np.frombuffer(b"".join(got["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    place = {k: i for i, k in enumerate(languages)}
    labels = np.array([place[x] for x in got["lang"].to_pylist()], np.int64)
    foreign = foreign_windows(windows[::2])
    return train(np.concatenate((windows, foreign)), np.concatenate((labels, np.full(len(foreign), len(languages)))), languages)


def _scored(net: ByteNetwork, texts: list[str | None], reject: bool) -> tuple[list[str], list[float]]:
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if not net.languages:
        return names, scores
    sums = np.zeros((len(texts), len(net.languages) + 1))
    counts = np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    held, owner = [], []
    size = 0
    for i in known:
        windows = cut_windows(texts[i])
        for low in range(0, len(windows), 512):
            part = windows[low : low + 512]
            held.append(part)
            owner.append(np.full(len(part), i))
            size += len(part)
            if size >= 512 or (i == known[-1] and low + 512 >= len(windows)):
                own = np.concatenate(owner)
                np.add.at(sums, own, net.probabilities(np.concatenate(held)))
                np.add.at(counts, own, 1)
                held, owner, size = [], [], 0
    for i in known:
        if reject and sums[i, -1] >= _FOREIGN * counts[i]:
            continue
        best = int(sums[i, :-1].argmax())
        names[i], scores[i] = net.languages[best], float(min(1.0, sums[i, best] / counts[i]))
    return names, scores


def identify(
    docs: DataFrame, net: ByteNetwork, text_col: str = "text", keep: tuple[str, ...] | None = None, reject: bool = False
) -> DataFrame:
    """``docs`` with lang_pred and lang_score: the mean probability over all windows of the text.

    A null text and one without any letter is ``und`` with score 0; with
    ``reject``, so is one that fits no learned language.  Otherwise every text
    with letters gets the learned language it comes closest to.  The columns ``keep`` names (default: all) pass through unchanged.
    """
    keep = tuple(docs.columns) if keep is None else keep
    model = docs.sparkSession.sparkContext.broadcast(net)  # a few hundred KB at any corpus size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = _scored(model.value, b.column(b.schema.get_field_index(text_col)).to_pylist(), reject)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(b.schema.get_field_index(c)) for c in keep), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*keep, "lang_pred", "lang_score"],
            )

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("lang_score", "double")
    return docs.mapInArrow(run, schema)
