"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. The last frame of a
bundle is a skippable one with a seek table of all frame sizes, so any reader finds
every frame from the end of the file, and ordinary Zstandard tools still read the
whole. An index maps each record to its bundle, frame and place inside the frame.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_rows import body

#: Uncompressed bytes after which a frame ends; a longer record has a frame of its own.
FRAME = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame_start long, frame_size long, record_start long, record_size long"
NO_ID = "none"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a local path or any address that Arrow knows."""
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the headers of the answer and no payload."""
    name = NO_ID if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the compressed and full size of every frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_frames(path: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle, from its seek table."""
    system, place = _open(path)
    with system.open_input_file(place) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entries = file.read_at(8 * count, size - 9 - 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", entries):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(path: str, start: int, size: int) -> bytes:
    system, place = _open(path)
    with system.open_input_file(place) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def write_bundles(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of pages with equal payloads, the one with the smallest id holds it and the
    others revisit that one; rows that repeat its id hold it too. A null html is
    empty; rows without an id revisit a page that has one, if there is one. Each
    task writes a bundle under a new name, and only bundles of finished tasks are in
    the index, so a repeated task leaves no double records.
    """
    spark = pages.sparkSession
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.select("page_id", "digest").groupBy("digest").agg(F.min("page_id").alias("first"))
    linked = rows.join(first, "digest").select("page_id", "url", "payload", "first")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, place = _open(path)
        packer, file, frames, at, size, held, entries = zstandard.ZstdCompressor(level=3), None, [], 0, 0, [], []
        try:
            for page_id, url, payload, origin in _rows(batches):
                if file is None:
                    file = system.open_output_stream(place, compression=None)
                data = record(page_id, url, payload, origin, origin is not None and page_id != origin, date)
                entries.append((page_id, size, len(data)))
                held.append(data)
                size += len(data)
                if size >= FRAME:
                    packed = packer.compress(b"".join(held))
                    file.write(packed)
                    yield _index_rows(entries, path, at, len(packed))
                    frames.append((len(packed), size))
                    at, size, held, entries = at + len(packed), 0, [], []
            if file is not None:
                if held:
                    packed = packer.compress(b"".join(held))
                    file.write(packed)
                    frames.append((len(packed), size))
                file.write(seek_table(frames))
        finally:
            if file is not None:
                file.close()
        if held:
            yield _index_rows(entries, path, at, len(packed))

    system, place = _open(folder)
    system.create_dir(place, recursive=True)
    linked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))


def _index_rows(entries: list[tuple], path: str, start: int, size: int) -> pa.RecordBatch:
    ids, starts, sizes = zip(*entries)
    n = len(ids)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([path] * n), *(pa.array(x, pa.int64()) for x in ([start] * n, [size] * n, starts, sizes))],
        names=["page_id", "bundle", "frame_start", "frame_size", "record_start", "record_size"],
    )


def read_bundles(index: DataFrame) -> DataFrame:
    """Read every record of the bundles in ``index``: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` (null for revisits).

    Frames are found by the bundles' seek tables and dealt out over all tasks. A
    payload that doesn't match its digest raises an error.
    """

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                starts, sizes = zip(*read_frames(path))
                yield pa.RecordBatch.from_pydict({"bundle": [path] * len(starts), "start": list(starts), "size": list(sizes)})

    def page(name: str) -> int | None:
        value = name.removeprefix("<urn:page:").removesuffix(">")
        return None if value == NO_ID else int(value)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in zip(*(column.to_pylist() for column in batch.columns)):
                out = []
                for headers, block in parse_records(read_frame(*place)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"{place[0]}: {headers['warc-record-id']} is damaged")
                    out.append({
                        "page_id": page(headers["warc-record-id"]), "payload_bytes": int(http.rpartition(b":")[2]),
                        "payload_digest": digest, "record_type": headers["warc-type"],
                        "refers_to": page(headers["warc-refers-to"]) if revisit else None, "payload": None if revisit else payload,
                    })
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    found = index.select("bundle").distinct().mapInArrow(frames, "bundle string, start long, size long")
    return found.repartition("bundle", "start").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def read_record(bundle: str, frame_start: int, frame_size: int, record_start: int, record_size: int) -> bytes:
    """One record by its index entry; only its frame is read."""
    return read_frame(bundle, frame_start, frame_size)[record_start : record_start + record_size]
