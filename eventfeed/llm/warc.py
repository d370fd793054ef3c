"""Web archives (WARC 1.1) compressed record by record with a shared dictionary.

Records of one crawl resemble each other more than themselves, so a Zstandard
dictionary trained on some of them makes small records much smaller.  Each
archive starts with a skippable frame that holds the dictionary; every record
then is a frame of its own, so that a reader can start at any record.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.staging import staged
from eventfeed.session import new_run_dir
from eventfeed.tables import read_table

#: Magic number of the skippable frame that carries a dictionary, as the format for Zstandard WARC files states it.
DICTIONARY_FRAME = 0x184D2A5D
#: Payloads shorter than this are always stored, as a reference would not be smaller.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
_NUMBER = re.compile(rb"<urn:x-page:(-?\d+)>")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One ``response`` record, or a ``revisit`` of page ``refers_to``.  A revisit
    keeps the HTTP header with the payload's length, but not the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields (names in lower case) and block of each record of a decompressed archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip()
        size = int(fields[b"content-length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError("an archive ends within a record")
        yield fields, block


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A dictionary for records like ``samples``, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def open_archive(path: str) -> io.BufferedReader:
    """A buffered stream of the archive's records, decompressed with the dictionary that it carries."""
    store, name = _located(path)
    with store.open_input_stream(name, compression=None) as head:
        magic, size = struct.unpack("<II", head.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        dictionary = head.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    frames = reader.stream_reader(store.open_input_stream(name, compression=None), read_across_frames=True)
    return io.BufferedReader(frames, 1 << 20)


def write_archives(pages: DataFrame, folder: str, samples: int = 1000, sample_bytes: int = 16 << 10) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, payload binary) and return (path, records).

    Of the rows with equal payloads of at least ``REVISIT_BYTES``, the one with the
    smallest page_id is stored and the others refer to it.  A null payload is an
    empty one.  Repeated rows of the smallest page_id are all stored.

    The dictionary learns from the first ``sample_bytes`` of about ``samples`` records
    chosen by a hash, and never more than twice as many.  A task writes archives under names of its own and reports
    those that it finished; what a lost or repeated task leaves is never listed.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    repeated = (pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    share = F.lit(samples / max(pages.count(), 1) * 2**32)
    some = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(2**32)) < share).select(
        "page_id", "url", F.substring("payload", 1, sample_bytes).alias("payload"), "digest").limit(2 * samples)
    dictionary = train_dictionary([record(r["page_id"], r["url"], bytes(r["payload"]), r["digest"], None, date)
                                   for r in some.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        store, root = _located(folder)
        out = path = None
        records = 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    path = f"{folder}/{name}"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(compressor.compress(record(*(v.as_py() for v in row), date)))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    _located(folder)[0].create_dir(_located(folder)[1], recursive=True)
    revisit = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    return staged(pages.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", revisit.alias("refers_to")).mapInArrow(
        run, "path string, records long"), "archive_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, record_type, payload_bytes, payload_digest, refers_to) of every
    record in ``archives`` (path).  Stored payloads are hashed again and must
    agree with their record's digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(value: bytes | None) -> int | None:
            found = _NUMBER.match(value or b"")
            return int(found[1]) if found else None

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for fields, block in read_records(open_archive(path)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields[b"warc-payload-digest"].decode().removeprefix("sha256:")
                    kind = fields[b"warc-type"].decode()
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"a payload in {path} does not match its digest")
                    rows.append({"page_id": number(fields[b"warc-record-id"]), "record_type": kind,
                                 "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
                                 "payload_digest": digest, "refers_to": number(fields.get(b"warc-refers-to"))})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("refers_to", pa.int64())]))

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(
        run, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages = read_table(spark, base, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    return read_archives(write_archives(pages, new_run_dir(spark, "archives")))
