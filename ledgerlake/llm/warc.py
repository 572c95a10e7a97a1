"""Writing pages to dictionary-compressed WARC archives, and reading them back.

Every archive (``.warc.zst``) trains a Zstandard dictionary on its own first records and
carries it in a leading skippable frame, so it can be read on its own; every record is a
frame of its own. Of pages with the same payload one is stored in full, the others refer
to it. Archives are written by the tasks that hold the pages. A retried task writes new
files, and only files named in the list of finished ones are ever read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import pick, sized, stored

DICTIONARY_FRAME = 0x184D2A5D  # marks a skippable frame that holds a dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # records held back to train an archive's dictionary
ARCHIVE_BYTES = 64 << 20  # records of one archive, before compression
_END = b"\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PAGE = "urn:x-page:"


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path behind a folder as Spark names it."""
    if uri.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pa.fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or only its head if it repeats another page."""
    revisit = refers_to is not None
    body = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PAGE}{'' if page is None else page}>",
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else _PAGE + "unknown",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<{_PAGE}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + _END


class ArchiveWriter:
    """Writes records to one archive; the dictionary comes from the first of them."""

    def __init__(self, stream):
        self.stream, self.held, self.size, self.compressor = stream, [], 0, None

    def add(self, data: bytes) -> None:
        self.size += len(data)
        if self.compressor:
            self.stream.write(self.compressor.compress(data))
            return
        self.held.append(data)
        if self.size >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        try:
            trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, self.size // 8), self.held)
        except zstandard.ZstdError:  # too few records to learn from
            trained = None
        if trained:
            content = trained.as_bytes()
            self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        for data in self.held:
            self.stream.write(self.compressor.compress(data))
        self.held = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.stream.close()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, one at a time."""
    magic = stream.read(8)
    dictionary, begun = None, magic
    if len(magic) == 8 and struct.unpack("<II", magic)[0] == DICTIONARY_FRAME:
        dictionary, begun = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", magic)[1])), b""

    class Rest:
        """The stream again from the first frame of records."""

        def read(self, size: int = -1) -> bytes:
            nonlocal begun
            if begun:
                data, begun = begun, b""
                return data
            return stream.read(size)

    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(Rest(), read_across_frames=True)
    buffer = bytearray()

    def need(size: int) -> bool:
        while len(buffer) < size:
            data = reader.read(max(1 << 16, size - len(buffer)))
            if not data:
                return False
            buffer.extend(data)
        return True

    while need(1):
        while (end := buffer.find(_END)) < 0:
            if not need(len(buffer) + 1):
                raise ValueError("the archive ends within a record's head")
        fields = dict(line.split(": ", 1) for line in buffer[:end].decode().split("\r\n")[1:])
        start, size = end + len(_END), int(fields["Content-Length"])
        if not need(start + size + len(_END)):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(buffer[start : start + size])
        del buffer[: start + size + len(_END)]


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        task, names, writer = TaskContext.get(), [], None
        for batch in batches:
            ids, urls, payloads, refers = batch.columns
            for i in range(len(batch)):
                if writer is None:
                    names.append(f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(names):04d}.warc.zst")
                    writer = ArchiveWriter(files.open_output_stream(f"{path}/{names[-1]}"))
                payload = (payloads[i].as_py() or "").encode()
                writer.add(record(ids[i].as_py(), urls[i].as_py(), payload, refers[i].as_py(), date))
                if writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    writer = None
        if writer:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], names=["archive"])

    return run


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str | None = None,
) -> DataFrame:
    """Write a record for every page to archives in ``folder``; return the finished ``archive`` files.

    The payload is the page's text in UTF-8 (null: empty). Of pages with equal payloads of
    at least ``least_bytes`` bytes the one with the largest id is stored, the others become
    revisit records that refer to it. A page without an id is always stored. ``folder``
    must be on storage that all executors share. Ids must be integers.
    """
    rows = pick(pages, id=id_col, url=url_col, html=html_col).select(
        F.col("id").cast("long").alias("id"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    )
    large = F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes
    repeated = stored(
        spark,
        rows.where(large & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.max("id").alias("largest"), F.count("id").alias("n"))
        .where("n > 1")
        .select("digest", "largest"),
        "payloads",
    )
    records = rows.join(sized(repeated), "digest", "left").select(
        "id", "url", "html", F.when(F.col("id") != F.col("largest"), F.col("largest")).alias("refers_to")
    )
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(spark, records.mapInArrow(_write(folder, date), "archive string"), "archives")


def _page(urn: str | None) -> int | None:
    number = urn.strip("<>").removeprefix(_PAGE) if urn else ""
    return int(number) if number else None


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                folder, _, file = name.rpartition("/")
                files, path = open_folder(folder)
                with files.open_input_stream(f"{path}/{file}") as stream:
                    for fields, block in read_records(stream):
                        head, _, payload = block.partition(_END)
                        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                        if not revisit and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} doesn't have its digest")
                        rows.append(
                            {
                                "page_id": _page(fields["WARC-Record-ID"]),
                                "url": fields["WARC-Target-URI"],
                                "record_type": fields["WARC-Type"],
                                "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
                                "payload_digest": digest,
                                "refers_to": _page(fields.get("WARC-Refers-To")),
                                "payload": payload if with_payload and not revisit else None,
                            }
                        )
                        size += 500 + len(rows[-1]["payload"] or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return run


_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the files named in the column ``archive``, checked against their digests.

    Returns ``page_id, url`` (percent-encoded), ``record_type`` (response or revisit),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``refers_to`` (the page that
    a revisit repeats) and ``payload`` (null for revisits, or if not asked for).
    """
    schema = (
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary"
    )
    spread = max(2, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.select("archive").repartition(spread, "archive").mapInArrow(_read(with_payload), schema)
