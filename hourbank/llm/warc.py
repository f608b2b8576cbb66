"""Web archives (WARC) in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames that hold whole records,
followed by a seek table with the sizes of the frames.  Any Zstandard tool can
unpack it.  The index maps each record to its bundle, its frame and its place
in the unpacked frame, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.files import located, new_file
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

# Zstandard's seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, start int, length int"
RECORD = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def bundled_record(page_id, url, payload: bytes | None, payload_bytes: int, sha1: bytes, first, date: str) -> bytes:
    """One WARC record: a response with its payload, or, if ``payload`` is None, a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if payload is None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first}>"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page(urn: str | None) -> int | None:
    number = (urn or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def parsed_record(record: bytes) -> tuple:
    """A record's fields in the order of ``RECORD``.  A response's size and digest come from its payload itself."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id, kind = _page(fields["WARC-Record-ID"]), fields["WARC-Type"]
    if kind == "response":
        return page_id, payload, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), kind, None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page_id, None, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, _page(fields["WARC-Refers-To"])


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: packed and unpacked size of every frame."""
    body = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_places(file) -> list[tuple[int, int]]:
    """Offset and packed size of every frame of an open bundle, from its seek table."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    file.seek(end - 9 - 8 * count)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((at, packed))
        at += packed
    return places


def write_bundles(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 18,
                  frame_records: int = 200, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record into bundles below ``folder``; return the index.

    The payload is the html in UTF-8; null is an empty payload.  Of pages with
    equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    a response and the others revisit it.  Ids should be unique: rows that share
    the smallest id are all responses.  A null id is never the smallest, unless
    all ids are null.  A null url leaves out the target URI.  Extra columns are ignored.

    The index is a table below ``folder``, and only bundles that it names count:
    tasks that ran twice leave others behind.
    """
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.unhex(F.sha1(html)).alias("sha1"))
    # Only payloads that repeat: the table is small beside the pages, and empty where nothing repeats.
    firsts = (rows.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null").drop("n"))
    firsts = materialize(firsts, folder, "repeated")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = rows.join(firsts, "sha1", "left").select(
        "page_id", "url", F.when(~again, F.col("html")).alias("html"), "payload_bytes", "sha1", F.when(again, F.col("first")).alias("first"))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, out, sizes, frame, places = None, None, [], [], []
        packer = zstandard.ZstdCompressor(level=3)

        def close_frame() -> pa.RecordBatch:
            plain = b"".join(frame)
            packed = packer.compress(plain)
            out.write(packed)
            sizes.append((len(packed), len(plain)))
            ids, starts, lengths = zip(*places, strict=True)
            n = len(ids)
            frame.clear()
            places.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([bundle] * n), pa.array([len(sizes) - 1] * n, pa.int32()),
                                               pa.array(starts, pa.int32()), pa.array(lengths, pa.int32())],
                                              ["page_id", "bundle", "frame", "start", "length"])

        filled = 0
        for batch in batches:
            for page_id, url, page, size, sha1, first in zip(*batch.columns, strict=True):
                if out is None:
                    bundle, out = new_file(f"{folder}/bundles", ".warc.zst")
                record = bundled_record(page_id.as_py(), url.as_py(), None if page.as_py() is None else page.as_py().encode(),
                                        size.as_py(), sha1.as_py(), first.as_py(), date)
                places.append((page_id.as_py(), filled, len(record)))
                frame.append(record)
                filled += len(record)
                if filled >= frame_bytes or len(frame) >= frame_records:
                    yield close_frame()
                    filled = 0
        if frame:
            yield close_frame()
        if out is not None:
            out.write(seek_table(sizes))
            out.close()

    return materialize(rows.mapInArrow(bundles, INDEX), folder, "index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names (all of it or any part) from their bundles.

    A response carries its payload.  A revisit has none, but keeps the size and the
    digest of the full payload and the id of the page that holds it.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, plain, opened, file, places = None, b"", None, None, []
        for batch in batches:
            rows, held = [], 0
            for _, bundle, frame, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != opened:
                    store, path = located(bundle)
                    opened, file = bundle, store.open_input_file(path)
                    places = frame_places(file)
                if (bundle, frame) != at:
                    file.seek(places[frame][0])
                    at, plain = (bundle, frame), zstandard.ZstdDecompressor().decompress(file.read(places[frame][1]))
                rows.append(parsed_record(plain[start:start + length]))
                held += length
                if held > 32 << 20:
                    yield _records(rows)
                    rows, held = [], 0
            if rows:
                yield _records(rows)

    return (index.select("page_id", "bundle", "frame", "start", "length").repartition("bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "start").mapInArrow(records, RECORD))


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold for each page."""
    index = write_bundles(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_work_dir(spark, "warc"))
    return read_records(index).drop("payload")
