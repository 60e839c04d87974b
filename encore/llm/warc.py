"""Write and read web archives (WARC files of one gzip member per record).

Archives are read in byte ranges, so that one large file keeps many tasks
busy.  A task looks for the gzip magic in its range, proves a candidate by
decoding its first bytes, and reads every record that starts inside the range, the
last one to its end beyond it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import unused_name
from encore.llm.files import new_name, open_store
from encore.session import share_package, workspace, write_and_read

RANGE_BYTES = 32 << 20
FILE_BYTES = 256 << 20
# Shorter payloads are stored in full each time: a reference would save nothing.
MIN_SHARED_BYTES = 100

_GZIP = b"\x1f\x8b\x08"
_WINDOW = 31  # zlib's code for a gzip wrapper with the largest window
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16
_FRAME_BYTES = 8 << 20

_RECORD = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``pages`` with ``payload_digest`` (SHA-256) and ``refers_to``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the smallest id keeps the
    payload and the others refer to it; all rows that repeat that id keep it.
    Only shared payloads are joined, from a written table, so one payload that
    many rows share is split over tasks.
    """
    origin = unused_name(pages, "origin")
    keyed = pages.withColumn("payload_digest", F.sha2(payload_col, 256))
    shared = write_and_read(
        keyed.where(F.octet_length(payload_col) >= min_bytes).groupBy("payload_digest")
        .agg(F.min(id_col).alias(origin), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    return (keyed.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col(origin) < F.col(id_col), F.col(origin))).drop(origin))


def _record(row, date: str) -> bytes:
    """One record: an HTTP response, or only its header where the payload stands elsewhere."""
    payload = row.payload or b""
    revisit = row.refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{row.record_id}>",
        "WARC-Date": date,
        # Control characters and blanks would end a header line or field.
        "WARC-Target-URI": row.target_uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.target_uri),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "WARC-Refers-To": f"<urn:record:{row.refers_to}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write (record_id, target_uri, payload, payload_digest, refers_to) rows; return (path, size) of the files.

    Records without a ``refers_to`` are responses, the others revisits.  The
    returned table is written too, and lists finished files only.
    """
    share_package(records.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        file, name, size = None, None, 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                if file is None:
                    name, size = new_name(folder, ".warc.gz"), 0
                    file = store.open_output_stream(open_store(name)[1], compression=None)
                deflate = zlib.compressobj(3, zlib.DEFLATED, _WINDOW)
                member = deflate.compress(_record(row, date)) + deflate.flush()
                file.write(member)
                size += len(member)
                if size >= file_bytes:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [name], "size": [size]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [name], "size": [size]})

    texts = [F.col(c).cast("string").alias(c) for c in ("record_id", "refers_to", "target_uri", "payload_digest")]
    return write_and_read(records.select(*texts, "payload").mapInPandas(write, "path string, size long"), "archives")


def _first_member(file, start: int, end: int) -> int | None:
    """Offset of the first record that starts in [start, end)."""
    at = start
    while at < end:
        file.seek(at)
        block = file.read(_CHUNK)
        found = block.find(_GZIP)
        while found >= 0 and at + found < end:
            file.seek(at + found)
            try:
                if zlib.decompressobj(_WINDOW).decompress(file.read(1024), 7).startswith(b"WARC/1."):
                    return at + found
            except zlib.error:
                pass  # The magic stood inside compressed data.
            found = block.find(_GZIP, found + 1)
        if len(block) < _CHUNK:
            return None
        at += len(block) - len(_GZIP) + 1
    return None


def read_members(file, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start in [start, end) of an archive, one at a time."""
    at = _first_member(file, start, end)
    if at is None:
        return
    file.seek(at)
    rest = b""
    while at < end:
        rest = rest or file.read(_CHUNK)
        if not rest:
            return
        inflate, parts = zlib.decompressobj(_WINDOW), []
        while not inflate.eof:
            if not rest:
                raise EOFError(f"the archive ends inside the record at byte {at}")
            parts.append(inflate.decompress(rest))
            rest = b"" if inflate.eof else file.read(_CHUNK)
        rest = inflate.unused_data
        at = file.tell() - len(rest)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    block = block[:int(fields["content-length"])]
    name = lambda key: re.sub(r"^<(urn:record:)?|>$", "", fields[key]) if key in fields else None
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return (name("warc-record-id"), fields.get("warc-type"), name("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            int(size[1]) if size and revisit else len(block), None if revisit else block)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives in ``files(path, size)``.

    Revisits have a null payload and the length that their HTTP header states.  An empty
    file has no records; one that ends inside a record raises an error.
    """
    share_package(files.sparkSession)
    ranges = files.where("size > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in _RECORD.split(", ")]
        for frame in frames:
            for path, start in frame.itertuples(index=False):
                store, name = open_store(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for record in read_members(file, start, start + range_bytes):
                        rows.append(_parse(record))
                        held += len(record)
                        if held >= _FRAME_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    # One task for each range; a given number is not merged by adaptive execution.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInPandas(read, _RECORD)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and return one row per record.

    A null page has an empty payload.  Digest and length are those of the full
    payload: computed from the bytes read, or for revisits as recorded.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = mark_revisits(pages.select("page_id", F.col("url").alias("target_uri"), html.alias("payload")), "page_id", "payload")
    files = write_archives(records.withColumnRenamed("page_id", "record_id"), workspace(pages.sparkSession, "warc"))
    return read_archives(files).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "target_uri")
