"""Web archives (WARC): write records as gzip members, read them back in splits.

Every record is a gzip member of its own, so an archive can be entered at any
member.  Readers get byte ranges: a task looks for the gzip magic from the
start of its range, takes a place for a member only if it decompresses to a
WARC header and another member or the end of the file follows it, and then
goes from member to member.  It owns the records that start in its range,
wherever they end.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.storage import stored
from dimloom.session import new_run_folder

#: Bytes of archive read by one task.
SPLIT_BYTES = 16 << 20
#: Payloads from this size on are stored once; equal ones refer to the first.
REVISIT_BYTES = 100
_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 18

_FILES = "path string, size bigint"
_RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def _record(row: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the payload's length and digest."""
    payload = row["payload"]
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['record_id'] or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(row['target_uri'] or '', safe='%:/?#[]@!$&()*+,;=~')}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
        ]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition; returns the archives' ``path`` and ``size``.

    ``records`` has columns ``record_id``, ``target_uri``, ``payload`` (binary)
    and ``refers_to``, the id of an earlier record with the same payload or
    NULL.  ``folder`` must be reachable from every executor.  Only archives of
    finished tasks are listed, so what a lost task left behind is never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    packer = zlib.compressobj(6, wbits=31)
                    size += out.write(packer.compress(_record(row, date)) + packer.flush())
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    columns = records.select("record_id", "target_uri", "payload", "refers_to")
    return stored(columns.mapInArrow(write, _FILES), "archive-list")


def _starts_record(file: pa.NativeFile, at: int) -> bool:
    """Whether a gzip member with a WARC header starts at an offset."""
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(1024), 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The content of the member at an offset, and the offset after it."""
    file.seek(at)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        data = file.read(_READ)
        if not data:
            raise EOFError(f"the archive ends inside the record at byte {at}")
        parts.append(unpacker.decompress(data))
    return b"".join(parts), file.tell() - len(unpacker.unused_data)


def _first_record(file: pa.NativeFile, start: int, stop: int, size: int) -> int | None:
    """Offset of the first record that starts in a range."""
    at = start
    while at < stop:
        file.seek(at)
        data = file.read(min(_READ, stop - at) + len(_MAGIC) - 1)
        found = data.find(_MAGIC)
        while found >= 0:
            if _starts_record(file, at + found):
                try:
                    end = _member(file, at + found)[1]
                    if end == size or _starts_record(file, end):
                        return at + found
                except (zlib.error, EOFError):
                    pass
            found = data.find(_MAGIC, found + 1)
        at += _READ
    return None


def records_between(file: pa.NativeFile, start: int, stop: int, size: int) -> Iterator[bytes]:
    """The records that start in a byte range of an archive, uncompressed."""
    at = _first_record(file, start, stop, size)
    while at is not None and at < min(stop, size):
        content, at = _member(file, at)
        yield content


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
    own, other = (fields.get(k, "")[len("<urn:page:"):-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": own,
        "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": other,
        "payload_bytes": int(declared["Content-Length"]) if revisit else len(payload),
        "payload_digest": (
            fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
        ),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives listed by ``path`` and ``size``, read in byte ranges.

    Length and digest are those of the payload that was read; a revisit, which
    has none, gives those of the record that it refers to.
    """
    kind = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for record in records_between(file, split["start"], split["start"] + split_bytes, split["size"]):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held > SPLIT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kind)

    starts = F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint"))
    splits = files.select("path", "size", F.explode(starts).alias("start"))
    return splits.repartition(max(1, splits.count())).mapInArrow(read, _RECORDS)


def archive_pages(pages: DataFrame, id_column: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write pages as archives in the shared folder and list them.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes the one
    with the smallest id keeps its payload, and the others refer to it.  A
    NULL payload is empty.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(uri).cast("string").alias("target_uri"), content.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first_id")
    )
    records = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("record_id"), "target_uri", "payload",
        F.when(~F.col("first_id").eqNullSafe(F.col("id")), F.col("first_id")).cast("string").alias("refers_to"),
    )
    return write_archives(records, new_run_folder(pages.sparkSession, "archives"))
