"""Web archives in seekable Zstandard bundles.

WARC records are grouped into frames that decompress independently. A seek
table in a skippable frame at the end of each bundle lists the frames' sizes,
and an index table maps every record to its bundle, frame and offset within
the frame, so one record is read without touching the rest. Payloads stored
before are written as revisits that refer to the first record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import new_file, open_folder, resolve, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SEEK_MAGIC, SEEK_END = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id {}, record_type string, bundle string, frame int, frame_start long, frame_size long, offset long, size long"
RECORD = "page_id {}, payload_bytes long, payload_digest string, record_type string, refers_to {}, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id, url: str | None, payload: bytes, refers_to=None, revisit: bool = False,
                date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record; a revisit has headers only."""
    block = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("X-Payload-Length", len(payload))]
    if revisit:
        fields += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:head_end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines if ": " in line)
        block = data[head_end:head_end + int(headers["Content-Length"])]
        yield at, headers, block[block.find(b"\r\n\r\n") + 4:] if block else b""
        at = head_end + len(block) + 4


class Bundle:
    """Writes records into frames, then the seek table."""

    def __init__(self, folder: str):
        self.path = new_file(folder, ".warc.zst")
        system, path = resolve(self.path)
        self.file = system.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.held = self.written = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset and size of the record."""
        place = (len(self.frames), self.held, len(record))
        self.records.append(record)
        self.held += len(record)
        return place

    def end_frame(self) -> tuple[int, int]:
        """Write what is held as one frame; its place in the file."""
        raw = b"".join(self.records)
        packed = zstandard.ZstdCompressor(level=3).compress(raw)
        self.file.write(packed)
        place = (self.written, len(packed))
        self.frames.append((len(packed), len(raw)))
        self.written += len(packed)
        self.records, self.held = [], 0
        return place

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_END)
        self.file.write(struct.pack("<II", SEEK_MAGIC, len(entries)) + entries)
        self.file.close()


def read_seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle opened for random access."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_END:
        raise ValueError("the bundle has no seek table")
    file.seek(end - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", file.read(8 * count))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_record(entry) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record by its index entry, reading one frame only."""
    system, path = resolve(entry["bundle"])
    with system.open_input_file(path) as file:
        file.seek(entry["frame_start"])
        raw = zstandard.ZstdDecompressor().decompress(file.read(entry["frame_size"]))
    return next(parse_records(raw[entry["offset"]:entry["offset"] + entry["size"]]))[1:]


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write a record per page; returns the index of records.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest ``page_id`` is kept (of repeated ids, the first row read; null ids
    come last) and the others refer to it. A null payload is empty.
    """
    folder = folder or open_folder(pages.sparkSession, "archives")
    kind = pages.schema["page_id"].dataType.simpleString()
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.unhex(F.sha1(F.encode("html", "UTF-8"))).alias("digest"),
        F.struct(F.col("page_id").isNull().alias("none"), F.col("page_id").alias("id"), F.monotonically_increasing_id().alias("row")).alias("rank"))
    # Rows are numbered anew whenever they are read, so both sides below start from one copy.
    keyed = stored(keyed, "numbered-pages")
    first = (keyed.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    marked = keyed.join(first, "digest", "left").select(
        "page_id", "url", "html", F.col("first.id").alias("refers_to"), F.coalesce(F.col("rank") != F.col("first"), F.lit(False)).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, index = None, []

        def end_frame() -> pa.RecordBatch:
            start, size = bundle.end_frame()
            rows = [{**row, "frame_start": start, "frame_size": size} for row in index]
            index.clear()
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            schema = pa.schema([("page_id", batch.schema.field("page_id").type), ("record_type", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
                                *((x, pa.int64()) for x in ("frame_start", "frame_size", "offset", "size"))])
            for page_id, url, html, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or Bundle(folder)
                frame, offset, size = bundle.add(make_record(page_id, url, html.encode(), refers_to, revisit))
                index.append({"page_id": page_id, "record_type": "revisit" if revisit else "response", "bundle": bundle.path,
                              "frame": frame, "offset": offset, "size": size})
                if bundle.held >= FRAME_BYTES:
                    yield end_frame()
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            if index:
                yield end_frame()
            bundle.close()

    return stored(marked.mapInArrow(write, INDEX.format(kind)), "archive-index")


def read_archives(index: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Every record of the indexed bundles, read frame by frame through the seek tables.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest``
    describe the full payload either way.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    schema = RECORD.format(kind, kind)
    schema = schema if keep_payload else schema.removesuffix(", payload binary")

    def page_of(urn: str | None):
        value = urn[len("<urn:page:"):-1] if urn else ""
        return None if not value else value if kind == "string" else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["bundle"].to_pylist():
                system, path = resolve(name)
                with system.open_input_file(path) as file:
                    for start, size in read_seek_table(file):
                        file.seek(start)
                        rows = []
                        for _, headers, payload in parse_records(zstandard.ZstdDecompressor().decompress(file.read(size))):
                            revisit = headers["WARC-Type"] == "revisit"
                            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                            if not revisit and payload_digest(payload) != digest:
                                raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                            row = [page_of(headers["WARC-Record-ID"]), int(headers["X-Payload-Length"]), digest, headers["WARC-Type"],
                                   page_of(headers.get("WARC-Refers-To"))]
                            rows.append([*row, None if revisit else payload] if keep_payload else row)
                        page = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
                        types = [page, pa.int64(), pa.string(), pa.string(), page, pa.binary()]
                        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names[:len(rows[0])])

    return index.select("bundle").distinct().mapInArrow(read, schema)
