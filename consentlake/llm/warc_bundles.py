"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress independently. A table of all frames'
sizes follows in a skippable frame, so any Zstandard tool reads a bundle from end to end,
and a reader that knows a record's frame and offset fetches that frame alone.

Of pages with the same payload, one record holds it; the others are revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.files import NewFile, open_folder
from consentlake.llm.storage import stored

#: Bytes of records in a frame, and compressed bytes in a bundle, at which it is closed.
FRAME, BUNDLE = 1 << 20, 256 << 20
#: Payloads below this many bytes are stored each time.
SHARED = 1000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id bigint, bundle string, frame bigint, offset bigint"


class BundleWriter:
    """Writes records to one bundle, frame by frame, with the seek table at its end."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self._file = NewFile(folder, name)
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._records: list[bytes] = []
        self._held = 0
        self._frames: list[tuple[int, int]] = []

    @property
    def size(self) -> int:
        return self._file.size

    def add(self, record: bytes) -> tuple[int, int]:
        """Add a record; return its frame and its offset in the decompressed frame."""
        place = len(self._frames), self._held
        self._records.append(record)
        self._held += len(record)
        if self._held >= FRAME:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self._compressor.compress(b"".join(self._records))
        self._file.write(packed)
        self._frames.append((len(packed), self._held))
        self._records, self._held = [], 0

    def close(self) -> None:
        if self._records:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames) + struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._file.close()


class Bundle:
    """A bundle opened for reading; it keeps the last frame."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        self._file = system.open_input_file(f"{path}/{name}")
        size = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self._file.read_at(8 * count, size - 9 - 8 * count)
        self._frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self._frames.append((at, packed, full))
            at += packed
        self._last: tuple[int, bytes] = (-1, b"")

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        """A record's headers and its block."""
        if self._last[0] != frame:
            at, packed, full = self._frames[frame]
            self._last = frame, zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=full)
        data = self._last[1]
        end = data.index(b"\r\n\r\n", offset)
        headers = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
        return headers, data[end + 4 : end + 4 + int(headers["Content-Length"])]


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if it refers to a page.

    Both have the HTTP headers; only a response has the payload. Line breaks and other
    control characters of a URL are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    url = "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url or "")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Target-URI: {url}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page and return the index: page_id, bundle, frame, offset.

    Of equal payloads of 1,000 bytes or more, the record of the largest page_id is the
    response. Null html is an empty payload; repeated rows get a record each.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = stored(
        records.where(F.octet_length("payload") >= SHARED).groupBy(F.col("digest").alias("copied"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    placed = records.join(copied, F.col("digest") == F.col("copied"), "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, bundle = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            index: dict[str, list] = {"page_id": [], "bundle": [], "frame": [], "offset": []}
            for row in zip(*batch.columns, strict=True):
                page_id, url, payload, digest, refers_to = (value.as_py() for value in row)
                if bundle is None:
                    bundle = BundleWriter(folder, f"{partition:06d}-{number:06d}.warc.zst")
                frame, offset = bundle.add(make_record(page_id, url, payload, digest, refers_to))
                for column, value in zip(index.values(), (page_id, bundle.name, frame, offset), strict=True):
                    column.append(value)
                if bundle.size >= BUNDLE:
                    bundle.close()
                    bundle, number = None, number + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(index["page_id"], pa.int64()), pa.array(index["bundle"], pa.string()), pa.array(index["frame"], pa.int64()), pa.array(index["offset"], pa.int64())],
                list(index),
            )
        if bundle is not None:
            bundle.close()

    return stored(placed.mapInArrow(write, _INDEX))


def read_archives(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Fetch every indexed record: page_id, url, payload_bytes, payload_digest (hexadecimal),
    record_type, refers_to, and payload, which is null for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str | None, Bundle | None] = (None, None)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                for name, frame, offset in zip(*(column.to_pylist() for column in batch.slice(first, 500).columns), strict=True):
                    if opened[0] != name:
                        opened = name, Bundle(folder, name)
                    headers, block = opened[1].record(frame, offset)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    refers_to = headers.get("WARC-Refers-To")
                    rows.append({
                        "page_id": _page(headers["WARC-Record-ID"]),
                        "url": headers["WARC-Target-URI"],
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
                        "record_type": headers["WARC-Type"],
                        "refers_to": _page(refers_to) if refers_to else None,
                        "payload": None if refers_to else payload,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    types = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    bundles = max(1, index.select("bundle").distinct().count())  # one task each; a task per shuffle block would get many
    return index.select("bundle", "frame", "offset").repartition(bundles, "bundle").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, types)
