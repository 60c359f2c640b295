"""Token ids as length-delimited binary records with a separate offset index.

A record is ``length (u64) | checksum of the length (u32) | ids | checksum of
the ids (u32)``, all little-endian.  Checksums are CRC-32 values, rotated and
offset so that data holding checksums does not check itself.  Ids are stored
as u16 where the vocabulary fits and as u32 otherwise.

The index is a Parquet table with one row per record (file, offset, bytes),
which is all a shuffled reader needs: it reads any record with one range
read.  A file counts only through its index rows, which Spark commits once per
task, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import open_input, open_output, partitions_for
from tickbars.storage import new_folder

_FRAME = 16
#: Pieces or words that a worker remembers before it forgets those not used lately, about 200 bytes each.
_REMEMBERED = 400_000
_READ = 16 << 20
#: Characters of text that are cut into pieces at once.
_AT_ONCE = 4 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframe(record: bytes | memoryview) -> bytes:
    """The payload of one framed record; raises ValueError where a checksum fails."""
    length, check = struct.unpack_from("<QI", record)
    data = bytes(record[12 : 12 + length])
    if masked_checksum(bytes(record[:8])) != check or struct.unpack_from("<I", record, 12 + length)[0] != masked_checksum(data):
        raise ValueError("damaged record")
    return data


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE files write for each byte: visible Latin-1 as itself, the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Ids of whole texts by one tokenizer file, with the ids of repeated pieces remembered.

    Byte-level BPE never merges across a space, unless it stands amid other
    white space.  Texts are cut there, each distinct piece is split into the
    words of the published pattern, and only new words go through the merges.
    Texts that spell out an added token, such as an end-of-text mark, and any
    other kind of tokenizer encode whole texts.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    #: The same words in visible ASCII text, found in half the time.
    ASCII_WORDS = re.compile(r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^ A-Za-z0-9]+| +(?![^ ])| +")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        kinds = json.loads(self.tokenizer.to_str())
        first = kinds["pre_tokenizer"] or {}
        self.by_words = (
            first.get("type") == "ByteLevel"
            and first.get("use_regex", True)
            and not first.get("add_prefix_space")
            and kinds["normalizer"] is None
            and kinds["model"]["type"] == "BPE"
        )
        added = [re.escape(t["content"]) for t in kinds["added_tokens"] if t["content"]]
        self.added = re.compile("|".join(added) or r"(?!)")
        letters, model = _byte_letters(), self.tokenizer.model
        space = letters[32]

        def word_ids(word: str) -> bytes:
            if word.isascii() and word.isprintable():
                spelled = word.replace(" ", space)
            else:
                spelled = word.encode("utf-8", "replace").decode("latin-1").translate(letters)
            return array(self.kind, [t.id for t in model.tokenize(spelled)]).tobytes()

        def piece_ids(piece: str) -> bytes:
            plain = piece.isascii() and piece.isprintable()
            words = (self.ASCII_WORDS if plain else self.WORDS).findall(piece)
            return word_ids(piece) if len(words) == 1 else b"".join(map(self.words.__getitem__, words))

        self.words = _Remembered(word_ids)
        self.pieces = _Remembered(piece_ids)
        self.spaced = _Remembered(lambda piece: piece_ids(" " + piece))

    def ids(self, texts: list[str], end_id: int) -> list[bytes]:
        """Little-endian ids of each text, followed by ``end_id``."""
        last = array(self.kind, [end_id]).tobytes()
        if not self.by_words:
            got = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            return [array(self.kind, g.ids).tobytes() + last for g in got]
        for memory in (self.words, self.pieces, self.spaced):
            memory.forget_unused()
        whole = [self.added.search(text) is not None for text in texts]
        cut = self._ids_by_pieces([text for text, w in zip(texts, whole) if not w])
        return [
            (array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if w else next(cut)) + last
            for text, w in zip(texts, whole)
        ]

    def _ids_by_pieces(self, texts: list[str]) -> Iterator[bytes]:
        """Looks up each distinct piece once, then lays the ids of all pieces end to end."""
        cut = _pieces(pa.array(texts, pa.large_string()))
        starts, pieces = cut.offsets.to_numpy(), cut.flatten()
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)  # far faster than to_pylist
        known = pa.array(map(self.spaced.__getitem__, distinct), pa.large_binary())
        laid = known.take(coded.indices)
        _, ends, data = laid.buffers()
        ends = np.frombuffer(ends, np.int64)
        for first, low, high in zip(pieces.take(pa.array(starts[:-1])).to_pylist(), ends[starts[:-1] + 1], ends[starts[1:]]):
            yield self.pieces[first] + data[low:high].to_pybytes()


class _Remembered(dict):
    """A dict that works out a missing value, and keeps those in use when it has grown full."""

    def __init__(self, make):
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def forget_unused(self) -> None:
        if len(self) > _REMEMBERED:
            self.older = dict(self)
            self.clear()


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find its words remembered."""
    return Encoder(tokenizer_file)


#: A space with white space, or nothing more, on both sides; and the spaces to cut at in texts that hold one.
_AMID_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}] (?:[\x09-\x0D\x1C-\x20\x{85}\p{Z}]|\z)"
_CUT = re.compile(r"(?<!\s) | (?=\S)")


def _pieces(texts: pa.Array) -> pa.Array:
    """Each text cut at its spaces, save those amid white space; the spaces cut at are left out."""
    amid = pc.match_substring_regex(texts, _AMID_SPACE)
    cut = pc.split_pattern(texts.filter(pc.invert(amid)), " ")
    if len(cut) == len(texts):
        return cut
    others = pa.array(map(_CUT.split, texts.filter(amid).to_pylist()), cut.type)
    places = np.argsort(np.argsort(amid.to_numpy(zero_copy_only=False), kind="stable"))
    return pa.concat_arrays([cut, others]).take(pa.array(places))


def write_records(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Encode and write every text in ascending order of ``order`` (default: the ids); returns the saved index.

    Index columns: file (rising with the order), id, at (place in the file),
    first_token (ids before it in the file), offset, bytes.  A null text is
    encoded as an empty one.  Nulls come first, and rows that tie lie side by
    side, by a hash of their text.  An empty table gives an empty index.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "token-records")
    kind = docs.schema[id_col].dataType.simpleString()
    places = [F.col(o) if isinstance(o, str) else o for o in order or [id_col]]
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *(p.alias(f"order{i}") for i, p in enumerate(places)),
        F.xxhash64(text_col).alias("tie"),
        F.monotonically_increasing_id().alias("row"),  # spreads a large group of equal rows
    )
    keys = [*(f"order{i}" for i in range(len(places))), "tie", "row"]
    rows = rows.repartitionByRange(partitions_for(spark), *keys).sortWithinPartitions(*keys).select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, out = None, None
        place = offset = tokens = 0
        for b in batches:
            ends = np.cumsum(pc.utf8_length(b.column(1)).to_numpy().astype(np.int64))
            starts = np.unique(ends // _AT_ONCE, return_index=True)[1]
            for low, high in zip(starts, [*starts[1:], b.num_rows]):
                part = b.slice(low, high - low)
                if out is None:
                    encoder = encoder_for(tokenizer_file)
                    name = f"{path}/records/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.tok"
                    out = open_output(name)
                data = encoder.ids(part.column(1).to_pylist(), end_id)
                width = array(encoder.kind).itemsize
                counts = np.array([len(d) for d in data], np.int64) // width
                sizes = np.array([len(d) + _FRAME for d in data], np.int64)
                for d in data:
                    out.write(frame(d))
                yield pa.record_batch(
                    [
                        pa.array([name] * len(data)),
                        part.column(0),
                        pa.array(np.arange(place, place + len(data))),
                        pa.array(tokens + np.cumsum(counts) - counts),
                        pa.array(offset + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array([width] * len(data), pa.int32()),
                    ],
                    names=["file", "id", "at", "first_token", "offset", "bytes", "width"],
                )
                place, offset, tokens = place + len(data), offset + int(sizes.sum()), tokens + int(counts.sum())
        if out is not None:
            out.close()

    schema = f"file string, id {kind}, at bigint, first_token bigint, offset bigint, bytes bigint, width int"
    index = rows.mapInArrow(run, schema)
    index.write.parquet(f"{path}/index")
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def _ranges(file: list[str], offset: np.ndarray, size: np.ndarray) -> Iterable[tuple[int, int]]:
    """Row ranges that one read of at most ``_READ`` bytes (or one record) covers."""
    start = 0
    for i in range(1, len(file) + 1):
        if (
            i == len(file)
            or file[i] != file[start]
            or offset[i] != offset[i - 1] + size[i - 1]
            or offset[i] + size[i] - offset[start] > _READ
        ):
            yield start, i
            start = i


def read_records(index: DataFrame) -> DataFrame:
    """(file, id, at, first_token, ids) for the index rows given, in any order or selection.

    ids holds the stored ids as an array of INT.  Neighbouring records are
    fetched with one range read.
    """
    return _read(index, "ids array<int>", lambda ids: (pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),))


def record_summaries(index: DataFrame) -> DataFrame:
    """(file, id, at, first_token, n_tokens, ids_crc32) read from the record files.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian u32 values.
    """
    return _read(
        index,
        "n_tokens bigint, ids_crc32 bigint",
        lambda ids: (
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
        ),
    )


def _read(index: DataFrame, columns: str, made) -> DataFrame:
    rows = index.select("file", "id", "at", "first_token", "offset", "bytes", "width")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        names = ["file", "id", "at", "first_token", *(c.split()[0] for c in columns.split(", "))]
        for b in batches:
            file, offset, size = b.column(0).to_pylist(), b.column(4).to_numpy(), b.column(5).to_numpy()
            width = b.column(6).to_numpy()
            for low, high in _ranges(file, offset, size):
                if file[low] != name:
                    name, source = file[low], open_input(file[low])
                source.seek(int(offset[low]))
                data = memoryview(source.read(int(offset[high - 1] + size[high - 1] - offset[low])))
                ids = [
                    np.frombuffer(unframe(data[int(offset[i] - offset[low]) :]), f"<u{width[i]}") for i in range(low, high)
                ]
                part = b.slice(low, high - low)
                yield pa.record_batch([*(part.column(i) for i in range(4)), *made(ids)], names=names)

    kind = index.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"file string, id {kind}, at bigint, first_token bigint, {columns}")


def with_starts(records: DataFrame) -> DataFrame:
    """Adds start: the number of ids in all records before this one, over all files in order."""
    totals = records.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    # one row per file, so a single window over them stays small
    before = totals.select(
        F.col("file").alias("_file"), (F.sum("held").over(Window.orderBy("file")) - F.col("held")).alias("_before")
    )
    return records.join(before, records.file == before["_file"]).withColumn("start", F.col("_before") + F.col("first_token"))
