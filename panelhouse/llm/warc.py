"""WARC archives: writing pages as records and listing the records of archive files.

Each record is a gzip member of its own, so that damage to stored bytes touches one record only.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "file string, offset long, length long, record_id string, digest string"
_MEMBER = b"\x1f\x8b\x08"
_LENGTH = re.compile(rb"\r\ncontent-length:\s*(\d+)", re.IGNORECASE)
_ID = re.compile(rb"\r\nwarc-record-id:\s*(\S+)", re.IGNORECASE)
#: Spark adds an id of the write to a file's name, which copies of an archive do not share.
_WRITE_ID = re.compile(r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def pack(data: bytes) -> bytes:
    """One gzip member that ends in a zero byte; records of 16 MiB and more may need an empty member after it."""
    def member(part: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(part) + packer.flush()

    packed = member(data)
    return packed if packed.endswith(b"\0") else packed + member(b"")


def packed_records(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html") -> DataFrame:
    """Each page as one packed WARC resource record, in the column ``packed``.

    A null body is an empty one; a null address or id is left blank.
    """
    @F.arrow_udf("binary")
    def each(records: pa.Array) -> pa.Array:
        return pa.array([pack(r.as_py().encode()) for r in records], pa.binary())

    body = F.coalesce(F.col(body_col), F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
                    F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", ""),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"))
    return pages.select(each(F.concat(head, F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))).alias("packed"))


def write_packed(records: DataFrame, path: str, *, records_per_file: int = 20_000) -> None:
    """Write ``packed`` records one after the other into files below ``path``.

    ``records_per_file`` bounds the files, which are read as a whole.
    """
    # The writer ends each row with a separator, which here is the record's own last byte.
    rows = records.select(F.expr("substring(packed, 1, octet_length(packed) - 1)").cast("string"))
    (rows.write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", records_per_file).text(path))


def write_warc(pages: DataFrame, path: str, *, records_per_file: int = 20_000, **columns: str) -> None:
    """Write each page as one record below ``path``; ``columns`` are those of :func:`packed_records`."""
    write_packed(packed_records(pages, **columns), path, records_per_file=records_per_file)


def records_of(data: bytes) -> Iterator[tuple[int, int, str, str]]:
    """``(offset, length, record_id, digest)`` of each record in an unpacked WARC file.

    Where no record header can be read, the rest up to the next one counts as a record without an id, so that damage
    shows and hides nothing behind it.
    """
    at = 0
    while at < len(data):
        head = data.find(b"\r\n\r\n", at)
        size = _LENGTH.search(data, at, head) if head >= 0 and data.startswith(b"WARC/", at) else None
        end = head + 4 + int(size[1]) + 4 if size else -1
        if not size or end > len(data) or data[end - 4:end] != b"\r\n\r\n":
            size, following = None, data.find(b"\r\n\r\nWARC/", at + 1)
            end = following + 4 if following >= 0 else len(data)
        name = _ID.search(data, at, head) if size else None
        yield (at, end - at, name[1].decode("utf-8", "replace") if name else "",
               hashlib.sha256(memoryview(data)[at:end]).hexdigest())
        at = end


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends; damage raises ``zlib.error``."""
    reader, parts, end = zlib.decompressobj(31), [], at
    while not reader.eof:
        piece = data[end:end + (1 << 14)]
        if not piece:
            raise zlib.error("the member has no end")
        parts.append(reader.decompress(piece))
        end += len(piece)
    return b"".join(parts), end - len(reader.unused_data)


def _next_member(data: bytes, at: int) -> int:
    """Where the next member that starts a record begins, or the end of the data."""
    while (at := data.find(_MEMBER, at)) >= 0:
        try:
            if zlib.decompressobj(31).decompress(data[at:at + 512], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return len(data)


def _damaged_size(data: bytes) -> int:
    """How many bytes a damaged member held: as its end says, unless its content is intact and the end is not."""
    reader = zlib.decompressobj(-15)
    try:
        content = reader.decompress(data[10:])
        if reader.eof and zlib.crc32(content).to_bytes(4, "little") == reader.unused_data[:4]:
            return len(content)
    except zlib.error:
        pass
    return int.from_bytes(data[-4:], "little")


def stored_records(data: bytes) -> Iterator[tuple[int, int, str, str]]:
    """:func:`records_of` a stored file, packed or not; offsets and lengths are those of the unpacked records.

    The digest of a record with a member of its own covers the stored bytes.  A damaged member counts as one record
    without an id, and those behind it keep their places.
    """
    if _MEMBER not in data[:1 << 16] or data.startswith(b"WARC/"):
        yield from records_of(data)
        return
    at = place = 0
    while at < len(data):
        try:
            content, end = _unpack(data, at)
            rows = list(records_of(content))
        except zlib.error:
            end = _next_member(data, at + 1)
            size = _damaged_size(data[at:end])
            rows = [(0, size, "", "")]
        for offset, length, name, digest in rows:
            if len(rows) == 1:
                digest = hashlib.sha256(memoryview(data)[at:end]).hexdigest()
            yield place + offset, length, name, digest
        place += sum(row[1] for row in rows)
        at = end


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name = _WRITE_ID.sub("", path.as_py().rsplit("/", 1)[-1])
            rows = [(name, *r) for r in stored_records(content.as_py())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                  names=["file", "offset", "length", "record_id", "digest"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: file name, place in the unpacked file, id and SHA-256."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_list_records, RECORD)
