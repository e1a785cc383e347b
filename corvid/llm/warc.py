"""Web archives in WARC format, compressed with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record. Spark's text writer lays the files down on any
file system it knows: each row is a frame and the line separator is an empty
skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import scratch_path
from corvid.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
# First bytes of a Zstandard frame; the dictionary may be such a frame itself.
COMPRESSED = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
# Pages the dictionary is fitted on. It only affects the size of the archives.
DICTIONARY_PAGES = 1000
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit repeats the HTTP header of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _frames(batches: Iterator[pa.RecordBatch], dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Compress each page to a frame; the dictionary's frame goes first in every partition's file."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
    head = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
    for batch in batches:
        frames = head
        for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            frames.append(packer.compress(record_bytes(page_id, url, (html or "").encode(), refers_to)))
        head = []
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])


def fit_dictionary(pages: DataFrame, sample: int = DICTIONARY_PAGES, size: int = DICTIONARY_BYTES) -> bytes:
    """A compression dictionary from up to ``sample`` pages; empty when they are too few to train on."""
    texts = [r[0].encode() for r in pages.select(F.substring("html", 1, 20_000)).where("html > ''").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archives under ``path``.

    Of the pages with equal payloads, the one with the smallest id is stored and the
    others refer to it. NULL html is an empty payload. Rows that repeat an id and its
    payload are each stored; a page without an id is stored whole. One archive comes
    from each task.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("_sha1"))
    first = pages.groupBy("_sha1").agg(F.min("page_id").alias("_first"))
    linked = pages.join(first, "_sha1").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("_first"), F.col("_first")).alias("refers_to"))
    frames = linked.mapInArrow(partial(_frames, dictionary=fit_dictionary(pages)), "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def split_frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary of its leading frame."""
    view, at = memoryview(data), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, length = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + length > len(view):
                raise ValueError("truncated skippable frame")
            if magic == DICTIONARY_FRAME and at == 0:
                dictionary = bytes(view[8:8 + length])
                if dictionary[:4] == COMPRESSED:
                    dictionary = reader.decompressobj().decompress(dictionary)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + length
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("truncated frame")
            piece = view[at:at + (1 << 16)]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Fields of one WARC record. Wrong headers, lengths or digests raise ``ValueError``."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("record length differs from its header")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    number = lambda name: int(m[1]) if (m := re.search(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(stated[1]) if stated else len(payload)
    if fields["warc-type"] == "response" and (size != len(payload) or digest != payload_digest(payload)):
        raise ValueError("payload differs from its stated length or digest")
    return {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def _records(batches: Iterator[pa.RecordBatch], payloads: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for data in split_frames(content.as_buffer()):
                row = parse_record(data)
                row["payload"] = row["payload"].decode() if payloads and row["record_type"] == "response" else None
                rows.append(row)
                size += len(data)
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``; a damaged record fails the job.

    ``payload_bytes`` and ``payload_digest`` describe the full payload of revisits
    too. ``payload`` is the text of stored pages, or NULL throughout when
    ``payloads`` is off.
    """
    text = pa.string()
    schema = pa.schema([("page_id", pa.int64()), ("url", text), ("record_type", text), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", text), ("payload", text)])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(partial(_records, payloads=payloads, schema=schema), RECORD)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
