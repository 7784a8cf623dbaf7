"""Read and write WARC 1.1 web archives, with one gzip member per record.

An index has one row per record: its ``file``, its zero-based ``position`` in that file, its byte
``offset`` and ``length``, and its ``page_id`` and ``url``.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, substring_index

from clickstrata.llm import storage
from clickstrata.llm.tasks import (
    Columns,
    arrow_schema,
    map_groups,
    ship_package,
    iter_slices,
    staged,
)
from clickstrata.sources import files

INDEX_COLUMNS = (
    "file string, position long, offset long, length long, page_id long, url string"
)

FILE_BYTES = 2**28

# Size of a read split. Records that start in the same split of a file are read together.
READ_SPLIT_BYTES = 2**22

_BUFFER_BYTES = 2**16
_GZIP_WBITS = 31

# Characters that don't need percent-encoding in a URI.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"


class CorruptRecordError(ValueError):
    """Raised when the input isn't exactly one complete record or fails checksum validation."""


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def encode_record(page: dict, captured_at: datetime) -> bytes:
    """Encode a page as a gzip-compressed WARC resource record.

    The ``Page-ID`` and ``Page-URL`` headers preserve the id and the exact URL, and are omitted
    for null values. ``Content-Type`` is omitted when the HTML is null.
    """
    page_id = page["page_id"]
    url = page["url"]
    html = page["html"]
    block = (html or "").encode()
    digest = f"sha1:{_base32(hashlib.sha1(block).digest())}"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page_id} {url} {captured_at} {digest}"
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", _URI_CHARACTERS),
        "WARC-Block-Digest": digest,
        "Page-ID": page_id,
        "Page-URL": url and quote(url, _URI_CHARACTERS.replace("%", "")),
        "Content-Type": None if html is None else "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0
    )


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    block = rest[:-4]
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise CorruptRecordError("the header doesn't describe the record")
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest.rstrip("=") not in (_base32(digest).lower(), digest.hex()):
            raise CorruptRecordError("the content doesn't have the stated digest")
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    is_page = (
        fields.get("warc-type") in ("resource", "response") and "content-type" in fields
    )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": (
            unquote(fields["page-url"]) if "page-url" in fields else _target_uri(fields)
        ),
        "html": block.decode(errors="replace") if is_page else None,
    }


def _target_uri(fields: dict) -> str | None:
    target = fields.get("warc-target-uri", "about:blank").strip("<>")
    return None if target == "about:blank" else target


def decode_record(member: bytes) -> dict:
    """Decode a compressed record into a page, or raise ``CorruptRecordError``."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        record = decompressor.decompress(member)
    except zlib.error as error:
        raise CorruptRecordError(str(error)) from error
    if not decompressor.eof or decompressor.unused_data:
        raise CorruptRecordError("the bytes aren't exactly one gzip member")
    return _parse_record(record)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in an empty folder and return the index.

    Each task rolls over to a new file at about ``file_bytes``, so no shuffle is needed. File names
    include a content hash, so a retried task can't change an indexed file. Nulls, empty and long
    values, and duplicate rows all round-trip unchanged. Empty input produces no files.
    """
    ship_package(pages.sparkSession)
    folder, schema = storage.create_empty_folder(
        pages.sparkSession, folder
    ), arrow_schema(INDEX_COLUMNS)

    def write_file(rows: Iterator[dict], stem: str) -> pa.RecordBatch:
        entries = []
        offset = 0
        content_hash = hashlib.sha256()
        with storage.draft(folder) as file:
            for position, page in enumerate(rows):
                member = encode_record(page, captured_at)
                file.stream.write(member)
                content_hash.update(member)
                location = {
                    "position": position,
                    "offset": offset,
                    "length": len(member),
                }
                entries.append(
                    {"page_id": page["page_id"], "url": page["url"]} | location
                )
                if (offset := offset + len(member)) >= file_bytes:
                    break
            name = f"{stem}-{content_hash.hexdigest()[:16]}.warc.gz"
            file.publish(name)
        return pa.RecordBatch.from_pylist(
            [entry | {"file": name} for entry in entries], schema
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch)
            for row in chunk.to_pylist()
        )
        partition_id = TaskContext.get().partitionId()
        for file_number, first_row in enumerate(rows):
            yield write_file(
                chain([first_row], rows), f"pages-{partition_id:06d}-{file_number:04d}"
            )

    return staged(
        pages.select("page_id", "url", "html").mapInArrow(
            write_partition, INDEX_COLUMNS
        )
    )


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, file.read(_BUFFER_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while buffer and not decompressor.eof:
            chunks.append(decompressor.decompress(buffer))
            buffer = decompressor.unused_data or file.read(_BUFFER_BYTES)
        if not decompressor.eof:
            raise CorruptRecordError(
                f"the file ends inside the record at byte {offset}"
            )
        end = file.tell() - len(buffer)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index a folder's ``.warc.gz`` files, including third-party ones. None may be corrupt."""
    ship_package(spark)
    uri = files.qualify_path(spark, folder)
    schema = arrow_schema(INDEX_COLUMNS)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            entries = []
            with storage.open_file(files.join(uri, name)) as file:
                for position, (offset, length, record) in enumerate(
                    _iter_gzip_members(file)
                ):
                    location = {
                        "file": name,
                        "position": position,
                        "offset": offset,
                        "length": length,
                    }
                    entries.append(_parse_record(record) | location | {"html": None})
            yield pa.RecordBatch.from_pylist(entries, schema)

    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    file_names = reader.load(files.escape_glob(uri)).select(
        substring_index("path", "/", -1).alias("name")
    )
    return file_names.mapInArrow(index_partition, INDEX_COLUMNS)


def with_read_split(ranges: DataFrame) -> DataFrame:
    """Add ``stretch``, the read split id that groups a file's rows for one task to read."""
    return ranges.withColumn("stretch", floor(col("offset") / READ_SPLIT_BYTES))


def read_pages(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records as pages. ``html`` is null for records that aren't pages."""
    uri = files.qualify_path(index.sparkSession, folder)

    def read_split(split: pa.Table) -> Columns:
        entries = split.sort_by("offset").to_pylist()
        with storage.open_file(files.join(uri, entries[0]["file"])) as file:
            pages = [
                decode_record(file.read_at(row["length"], row["offset"]))
                for row in entries
            ]
        return {name: [page[name] for page in pages] for name in pages[0]}

    ranges = with_read_split(index.select("file", "offset", "length"))
    return map_groups(
        ranges, ["file", "stretch"], read_split, "page_id long, url string, html string"
    )
