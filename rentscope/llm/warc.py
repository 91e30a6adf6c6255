"""Web archives (WARC) compressed record by record with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary; one frame per
record follows. Pages with a payload seen before are stored as revisit records without it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentscope.llm.files import new_file, open_file, store

#: Marks of the frame that holds a dictionary and of compressed frames.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"

#: A payload of fewer bytes is stored again rather than referred to.
LEAST_REVISIT = 100
DICTIONARY_BYTES = 1 << 15
#: The dictionary is trained on the first records of each archive, up to this many bytes.
TRAINING_BYTES = 1 << 20

RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_PAGE = re.compile(r"<urn:page:(-?\d+|none)>")


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def make_record(page: dict, date: str) -> bytes:
    """One record: response with the payload, or revisit with the payload's headers alone."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_urn(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%:/?#[]@!$&'()*+,;=~-._"),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Refers-To": _page_urn(page["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, records: Iterator[bytes], level: int) -> int:
    """Write the dictionary's frame and one frame per record; return the number of records."""
    first: list[bytes] = []
    size = count = 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    try:
        learned = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=64, d=8)
    except zstandard.ZstdError:  # too few records to learn from: their own bytes serve
        learned = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES].ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    stored = zstandard.ZstdCompressor().compress(learned.as_bytes())
    out.write(DICTIONARY_FRAME + struct.pack("<I", len(stored)) + stored)
    packer = zstandard.ZstdCompressor(level=level, dict_data=learned, write_checksum=True)
    for source in (first, records):
        for record in source:
            out.write(packer.compress(record))
            count += 1
    return count


def read_frames(file: BinaryIO, chunk: int = 1 << 14) -> Iterator[bytes]:
    """The content of each frame, with the dictionary of the leading skippable frame if there is one."""
    data, unpacker = file.read(8), zstandard.ZstdDecompressor()
    if data[:4] == DICTIONARY_FRAME:
        (size,) = struct.unpack("<I", data[4:8])
        stored = file.read(size)
        if len(stored) != size:
            raise ValueError("the archive ends within its dictionary")
        if stored[:4] == ZSTD_FRAME:
            stored = unpacker.decompress(stored)
        unpacker, data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored)), b""
    while data := data or file.read(chunk):
        frame, parts = unpacker.decompressobj(), []
        while data:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = file.read(chunk)
        if not frame.eof:
            raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Check a record's headers, lengths and digest and return its fields."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError("not a WARC record, or a required header is missing")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length does not match its header")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    declared = re.search(rb"\r\nContent-Length: *(\d+)", http, re.IGNORECASE)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (declared and int(declared[1]) != len(payload) or digest != hashlib.sha256(payload).hexdigest()):
        raise ValueError("a payload does not match its length or digest")
    page, refers = (_PAGE.fullmatch(fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    return {
        "page_id": int(page[1]) if page and page[1] != "none" else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": int(refers[1]) if refers and refers[1] != "none" else None,
        "payload_bytes": int(declared[1]) if declared else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write a record per row of (page_id, url, html), one archive per task; return one row per archive.

    Of pages with equal payloads of at least LEAST_REVISIT bytes, the one with the smallest
    page_id holds the payload and the others refer to it. Missing html is an empty payload. A
    page listed twice with the same payload holds it twice. Pages without an id refer to the
    one that has an id; if none has, all hold the payload.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})

    digests = rows.where(F.col("payload_bytes") >= LEAST_REVISIT).select("page_id", "payload_digest")
    first = digests.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    later = digests.join(first.where("copies > 1"), "payload_digest").where("refers_to is not null and not (page_id <=> refers_to)")
    later = later.select(F.col("page_id").alias("later_id"), F.col("payload_digest").alias("later_digest"), "refers_to").distinct()
    same = F.col("page_id").eqNullSafe(F.col("later_id")) & (F.col("payload_digest") == F.col("later_digest"))
    records = rows.join(later, same, "left").drop("later_id", "later_digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (make_record(batch.slice(i, 1).to_pylist()[0], date) for batch in batches for i in range(len(batch)))
        if (record := next(made, None)) is None:
            return
        with new_file(folder, ".warc.zst") as (path, out):
            count = write_archive(out, (r for source in ([record], made) for r in source), level)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return store(records.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, batch_bytes: int = 1 << 22) -> DataFrame:
    """All records of the archives listed in column `path`; revisits have no payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                with open_file(path) as file:
                    for frame in read_frames(file):
                        held.append(parse_record(frame))
                        size += len(frame)
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(held, RECORDS)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, RECORDS)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, from_arrow_schema(RECORDS))
