"""WARC archives with a two-level capture index.

Records are written one gzip member each, so that any record can be read alone.
The capture index holds a line per record, sorted by the URL with its host
reversed (``com,example,www)/path``).  Lines are packed into compressed blocks,
and each index file ends with a sparse directory of its blocks' first keys.  A
lookup searches the few index files' first keys, then one directory, and reads
only the blocks that can hold the URL and the byte ranges they name.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import open_input, open_output, partitions_for, saved
from tickbars.storage import new_folder

_BLOCK_LINES = 2048
_READ = 8 << 20
_CAPTURE = "key string, url string, page_id bigint, record_type string, file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, without scheme, port 80/443 or fragment; '-' for a null one."""
    if url is None:
        return "-"
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # no URL at all, so the text is its own key
        return quote(url, safe="/:?&=%,)(;+~@!*'$#[]")
    host = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return quote(f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}", safe="/:?&=%,)(;+~@!*'$[]")


def _packed(data: bytes) -> bytes:
    gz = zlib.compressobj(4, zlib.DEFLATED, 31)
    return gz.compress(data) + gz.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip-packed response record, or a revisit record without payload where ``refers_to`` is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=_HEADER_SAFE)}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return _packed("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")


_HEADER_SAFE = "".join(map(chr, range(33, 127)))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers (names in lower case) and payload of one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda block: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in block.decode().split("\r\n")[1:])}
    headers = fields(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_archives(pages: DataFrame, path: str | None = None, least_shared: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page; returns the saved captures (key, url, page_id, record_type, file, offset, length).

    Of pages with the same content of at least ``least_shared`` bytes, that
    with the largest page_id is stored as a response and the others as
    revisits of it.  A null html is an empty payload.  Pages without an id are
    always responses.
    """
    path = path or new_folder(pages.sparkSession, "archives")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sums = pages.select("page_id", F.sha1(html).alias("digest"), F.length(html).alias("size")).where(F.col("size") >= least_shared)
    shared = saved(sums.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    rows = rows.join(shared, rows.sha1 == shared.digest, "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for b in batches:
            made = []
            for page_id, url, payload, digest, refers_to in zip(*(c for c in b.columns)):
                page_id, url, refers_to = page_id.as_py(), url.as_py(), refers_to.as_py()
                data = record(page_id, url, payload.as_py(), digest.as_py(), refers_to, date)
                if out is None:
                    name = f"{path}/warc/{uuid.uuid4().hex}.warc.gz"
                    out = open_output(name)
                out.write(data)
                made.append((url_key(url), url, page_id, "response" if refers_to is None else "revisit", name, offset, len(data)))
                offset += len(data)
            if made:
                yield pa.record_batch(list(map(pa.array, zip(*made))), schema=_arrow(_CAPTURE))
        if out is not None:
            out.close()

    captures = rows.mapInArrow(run, _CAPTURE)
    captures.write.parquet(f"{path}/captures")
    return pages.sparkSession.read.schema(_CAPTURE).parquet(f"{path}/captures")


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ddl.split(", "))])


def build_index(captures: DataFrame, path: str | None = None) -> DataFrame:
    """Write the sorted index files; returns the saved list of them (first_key, file, directory, size)."""
    path = path or new_folder(captures.sparkSession, "capture-index")
    order = ["key", "file", "offset"]  # the last two split the captures of a very common URL
    rows = captures.repartitionByRange(partitions_for(captures.sparkSession), *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, directory, out, offset = [], [], None, 0

        def close_block():
            nonlocal offset
            data = zlib.compress("\n".join(lines).encode())
            directory.append((lines[0].partition(" ")[0], offset, len(data)))
            out.write(data)
            offset += len(data)
            lines.clear()

        for b in batches:
            if out is None and b.num_rows:
                name = f"{path}/blocks/{uuid.uuid4().hex}.idx"
                out = open_output(name)
            for row in b.to_pylist():
                lines.append(f"{row.pop('key')} {json.dumps(row)}")
                if len(lines) == _BLOCK_LINES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield pa.record_batch([[directory[0][0]], [name], [offset], [len(data)]], names=["first_key", "file", "directory", "size"])

    files = rows.mapInArrow(run, "first_key string, file string, directory bigint, size bigint")
    return saved(files, "index-files")


def look_up(urls: DataFrame, index: DataFrame, url_col: str = "url") -> DataFrame:
    """The captures of the given URLs, each once; a null URL finds the captures without one."""
    # one row per index file, which is one per task of the build
    files = sorted((r.first_key, r.file, r.directory, r.size) for r in index.collect())
    firsts = [f[0] for f in files]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([pa.array([url_key(u) for u in b.column(0).to_pylist()], pa.string())], names=["key"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, directory, first_keys = None, [], []
        for b in batches:
            found = []
            for key in b.column(0).to_pylist():
                # a key's lines may begin in the block before the first one that starts with it
                at = max(0, bisect_left(firsts, key) - 1)
                while at < len(files) and firsts[at] <= key:
                    if held != at:
                        _, name, offset, size = files[at]
                        directory = json.loads(zlib.decompress(_range(open_input(name), offset, size)))
                        first_keys, held = [d[0] for d in directory], at
                    low = max(0, bisect_left(first_keys, key) - 1)
                    found += [(key, files[at][1], o, n) for _, o, n in directory[low : bisect_right(first_keys, key)]]
                    at += 1
            if found:
                yield pa.record_batch(list(map(pa.array, zip(*found))), names=["key", "block_file", "block", "size"])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, text, starts = None, [], []
        for b in batches:
            found = []
            for key, name, offset, size in zip(*(c.to_pylist() for c in b.columns)):
                if held != (name, offset):
                    text = zlib.decompress(_range(open_input(name), offset, size)).decode().split("\n")
                    starts, held = [t.partition(" ")[0] for t in text], (name, offset)
                for line in text[bisect_left(starts, key) : bisect_right(starts, key)]:
                    found.append({"key": key} | json.loads(line.partition(" ")[2]))
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=_arrow(_CAPTURE))

    wanted = urls.select(F.col(url_col)).distinct().mapInArrow(keys, "key string").distinct()
    wanted = wanted.repartitionByRange(partitions_for(urls.sparkSession), "key").sortWithinPartitions("key")
    places = wanted.mapInArrow(blocks, "key string, block_file string, block bigint, size bigint")
    places = places.repartition("block_file", "block").sortWithinPartitions("block_file", "block", "key")
    return places.mapInArrow(lines, _CAPTURE)


def _range(source, offset: int, size: int) -> bytes:
    with source:
        source.seek(offset)
        return source.read(size)


def read_captures(captures: DataFrame) -> DataFrame:
    """Read records by their byte ranges.

    Columns: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload (null for revisits).  Size and digest are those of
    the full payload; a stored payload that does not match its digest raises
    ValueError.
    """
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = source = None
        low, data = 0, b""
        for b in batches:
            made, size = [], 0
            for name, offset, length, url in zip(*(c.to_pylist() for c in b.columns)):
                if held != name:
                    held, source, low, data = name, open_input(name), 0, b""
                if not low <= offset <= offset + length <= low + len(data):
                    source.seek(offset)
                    low, data = offset, source.read(max(length, _READ))
                headers, http, payload = parse_record(zlib.decompress(data[offset - low : offset - low + length], 31))
                digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record in {name} at {offset}")
                made.append((
                    _number(headers["warc-record-id"]), url, kind, _number(headers.get("warc-refers-to", "")), int(http["content-length"]), digest,
                    payload if kind == "response" else None,
                ))
                size += len(payload)
                if size > _READ:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=names)
                    made, size = [], 0
            if made:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=names)

    # neighbours in a file stay together, in stretches that many tasks can share
    stretch = F.floor(F.col("offset") / (8 * _READ))
    ranges = captures.select("file", "offset", "length", "url").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(run, schema)


def _number(record_id: str) -> int | None:
    digits = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None
