"""Web archives in seekable Zstandard bundles: independent frames, a seek table, and an index of records."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored
from cabflow.llm.text import small_batches

# The seekable format: a skippable frame at the end lists the sizes of the frames before it.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame int, start int, length int"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page `first` that leaves the equal payload out."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": "sha1:" + payload_digest(payload), "X-Payload-Length": str(len(payload))}
    if url:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if first is None:
        body += payload
    else:
        fields["WARC-Refers-To"] = name(first)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload, and where the next record starts."""
    body = data.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    return fields, data[data.index(b"\r\n\r\n", body) + 4 : end], end + 4


class BundleWriter:
    """One bundle; `add` returns where the record will stand."""

    def __init__(self, folder: str, frame_bytes: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root)
        self.name = f"{uuid.uuid4().hex}.warc.zst"  # a task that runs again writes another file
        self.file = self.store.open_output_stream(f"{root}/{self.name}", compression=None)
        self.frame_bytes, self.frames, self.open, self.written = frame_bytes, [], bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self.open and len(self.open) + len(record) > self.frame_bytes:
            self.flush()
        place = len(self.frames), len(self.open), len(record)
        self.open += record
        return place

    def flush(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
            self.file.write(packed)
            self.frames.append((len(packed), len(self.open)))
            self.written, self.open = self.written + len(packed), bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Frames of a bundle, found through its seek table."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        self.file.seek(self.file.size() - 9)
        count, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(self.file.size() - 9 - 8 * count)
        sizes = [s[0] for s in struct.iter_unpack("<II", self.file.read(8 * count))]
        self.starts = [0]
        for size in sizes:
            self.starts.append(self.starts[-1] + size)

    def frame(self, number: int) -> bytes:
        self.file.seek(self.starts[number])
        return zstandard.ZstdDecompressor().decompress(self.file.read(self.starts[number + 1] - self.starts[number]))

    def frames(self) -> Iterator[bytes]:
        return map(self.frame, range(len(self.starts) - 1))


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, frame_bytes: int = 2**20,
                   bundle_bytes: int = 2**28, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) to bundles in `folder`; return the record index.

    `folder` must be storage that all executors reach.  The index tells for
    each page_id the bundle, the frame, and the record's place in the
    unpacked frame.  Of equal payloads of at least `min_payload` bytes, the
    one with the smallest page_id is stored and the others refer to it.  Null
    html is an empty payload.  A page without page_id is stored in full.
    """
    day = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    long = keyed.where(F.octet_length("html") >= min_payload) if min_payload else keyed
    shared = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(shared.select("digest", "first"), "digest", "left")
    keyed = keyed.select("page_id", "url", "html", F.when(
        (F.col("first") < F.col("page_id")) & (F.octet_length("html") >= min_payload), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in small_batches(batches, 200):
            places = []
            for page_id, url, html, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first"))):
                if bundle is None or bundle.written >= bundle_bytes:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder, frame_bytes)
                places.append((page_id, bundle.name, *bundle.add(warc_record(page_id, url, html.encode(), first, day))))
            columns = zip(*places) if places else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["page_id", "bundle", "frame", "start", "length"])
        if bundle:
            bundle.close()

    return stored(keyed.mapInArrow(write, _INDEX), "warc-index").withColumn("bundle", F.concat(F.lit(folder + "/"), "bundle"))


_PAGE = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _row(fields: dict[str, str], payload: bytes) -> dict:
    page = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload": payload,
            "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To"))}


_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(bundles: DataFrame) -> DataFrame:
    """All records of the bundles whose paths are in the column `bundle`, frame by frame; see `fetch_records` for the columns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("bundle").to_pylist():
                for frame in BundleReader(path).frames():
                    rows, at = [], 0
                    while at < len(frame):
                        fields, payload, at = parse_record(frame, at)
                        if fields["WARC-Type"] == "response" and payload_digest(payload) != fields["WARC-Payload-Digest"][5:]:
                            raise ValueError(f"{fields['WARC-Record-ID']} in {path} is damaged")
                        rows.append(_row(fields, payload))
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    paths = bundles.select("bundle").distinct()
    return paths.repartition(bundles.sparkSession.sparkContext.defaultParallelism * 4, "bundle").mapInArrow(read, _PAGE)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records of some rows of the index, unpacking only the frames that hold them.

    A revisit has an empty payload; `refers_to` names the page with the text.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reader, number, frame = None, None, None, b""
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["bundle"] != last:
                    last, reader, number = r["bundle"], BundleReader(r["bundle"]), None
                if r["frame"] != number:
                    number, frame = r["frame"], reader.frame(r["frame"])
                rows.append(_row(*parse_record(frame[r["start"] : r["start"] + r["length"]])[:2]))
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    wanted = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "start")
    return wanted.mapInArrow(fetch, _PAGE)
