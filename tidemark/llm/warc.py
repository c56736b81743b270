"""Web archives with dictionary compression.

Pages become WARC 1.1 records, each its own Zstandard frame, so that any record can be read alone. Small pages share
little within themselves but much with each other: every file has a dictionary trained on its first records, stored in
a skippable frame at its start. A payload seen before is written as a revisit that names the first page with it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize, resolve
from tidemark.session import job_dir

#: Marks the skippable frame that holds a file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Bytes of records that a file's dictionary is trained on.
SAMPLE_BYTES = 2 * 1024 * 1024
#: Uncompressed bytes after which a task starts another file.
FILE_BYTES = 1024 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; too few of them to train on serve as it themselves."""
    samples = [r[:SAMPLE_BYTES // 16] for r in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class ArchiveWriter:
    """Writes one file; the first records wait until the dictionary is trained on them."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
        system, path = resolve(self.uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.waiting: list[bytes] = []
        self.bytes = self.records = 0
        self.compressor = None

    def add(self, record: bytes) -> None:
        self.records += 1
        self.bytes += len(record)
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        if self.bytes >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = train_dictionary(self.waiting)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        for record in self.waiting:
            self.out.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> dict:
        if not self.compressor:
            self._start()
        self.out.close()
        return {"file": self.uri, "records": self.records, "bytes": self.bytes}


def read_records(uri: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record, one at a time."""
    system, path = resolve(uri)
    with system.open_input_stream(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} doesn't start with a dictionary")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        text = io.BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 20)
        while text.readline():
            headers = _headers(text)
            block = io.BytesIO(text.read(int(headers["Content-Length"])))
            text.read(4)
            block.readline()
            yield headers, _headers(block), block.read()


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        out[name] = value
    return out


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    writer, files = None, []
    for batch in batches:
        columns = [batch.column(i) for i in range(4)]
        columns[2] = columns[2].cast(pa.binary())
        for page_id, url, html, refers_to in zip(*[c.to_pylist() for c in columns]):
            writer = writer or ArchiveWriter(folder)
            writer.add(build_record(page_id, url, html or b"", refers_to, date))
            if writer.bytes >= FILE_BYTES:
                files.append(writer.close())
                writer = None
    if writer:
        files.append(writer.close())
    if files:
        yield pa.RecordBatch.from_pylist(files)


def write_archives(spark: SparkSession, pages: DataFrame, folder: str | None = None, least_revisit: int = 0,
                   date: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``; a null html is an empty payload); one row per file written.

    Of equal payloads of at least ``least_revisit`` bytes, the page with the smallest id is a response and all others
    revisit it. Rows that repeat that page's id are responses too, and so are pages without an id. ``folder`` is shared
    storage, by default a new one of the session. Files of failed tasks may stay there; the rows name the whole ones.
    """
    folder = folder or job_dir(spark, "warc")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(html))
    same = pages.where(F.octet_length(html) >= least_revisit).select("page_id", "digest")
    first = same.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = same.join(first, "digest").where("page_id != first").select(
        "page_id", "digest", F.col("first").alias("refers_to")).distinct()
    planned = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return materialize(spark, planned.mapInArrow(lambda b: _write(b, folder, stamp),
                                                 "file string, records bigint, bytes bigint"), "warc-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda uri: int(digits) if (digits := uri[len("<urn:page:"):-1]) else None
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            rows: list[dict] = []
            for warc, http, payload in read_records(uri):
                revisit = warc["WARC-Type"] == "revisit"
                rows.append({
                    "page_id": number(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"],
                    "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                    "payload_digest": warc["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
                    "record_type": warc["WARC-Type"],
                    "refers_to": number(warc["WARC-Refers-To"]) if revisit else None})
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _INDEX)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _INDEX)


_INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the ``files``; digests of responses are computed anew from what was read."""
    spread = files.select("file").repartition(max(1, files.count()))
    return spread.mapInArrow(_read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
                                    "record_type string, refers_to bigint")
