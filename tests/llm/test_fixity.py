"""Tests for WARC archives and fixity audits, using synthetic pages and injected corruption."""

import gzip
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from clickstrata.llm import fixity, warc
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text

CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (None, None, None),
    (-1, "", ""),
    (
        -2,
        " http://example.com/é %20\r\nContent-Length: 0",
        "WARC/1.1\r\n\r\n\x00😀\r\n\r\n",
    ),
    *[(-3, "http://example.com/twice", "<p>twice</p>")] * 2,
    (-4, "http://example.com/long", "<p>" * 500_000),
    *((n, f"http://example.com/{n}", generate_text(n, 30)) for n in range(300)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = (
        spark.createDataFrame(PAGES, PAGES_SCHEMA)
        .coalesce(1)
        .withColumn("offset", lit("extra"))
    )
    return archive_dir, warc.write_archives(
        pages, str(archive_dir), CAPTURED_AT, file_bytes=30_000
    )


def replicate(archive_dir: Path, parent_dir: Path, *names: str) -> dict[str, str]:
    return {
        name: f"file:{shutil.copytree(archive_dir, parent_dir / name)}"
        for name in names
    }


def overwrite(path: Path, offset: int) -> None:
    content = bytearray(path.read_bytes())
    content[offset] ^= 0x55
    path.write_bytes(content)


def test_pages_round_trip(spark, archive):
    archive_dir, index = archive
    assert len(list(archive_dir.iterdir())) > 3
    assert_rows_equal(warc.read_pages(index, str(archive_dir)), PAGES)
    assert_rows_equal(warc.index_archives(spark, str(archive_dir)), index)


def test_strips_http_headers_from_crawler_responses(spark, tmp_path):
    def make_record(fields: bytes, block: bytes) -> bytes:
        header = b"WARC/1.0\r\n%bContent-Length: %d\r\n\r\n" % (fields, len(block))
        return gzip.compress(header + block + b"\r\n\r\n")

    response_fields = (
        b"WARC-Type: response\r\nWARC-Target-URI: <http://example.com/a%20b>\r\n"
        b"Content-Type: application/http; msgtype=response\r\n"
    )
    records = make_record(b"WARC-Type: warcinfo\r\n", b""), make_record(
        response_fields, b"HTTP/1.1 200\r\n\r\n<p>"
    )
    (tmp_path / "crawl 1.warc.gz").write_bytes(b"".join(records))
    pages = warc.read_pages(warc.index_archives(spark, str(tmp_path)), str(tmp_path))
    assert_rows_equal(
        pages, [(None, None, None), (None, "http://example.com/a%20b", "<p>")]
    )


def test_audit_locates_each_fault_type(archive, tmp_path):
    archive_dir, index = archive
    replicas = replicate(archive_dir, tmp_path, "a", "b", "c")
    records = sorted(index.collect())
    filenames = sorted({record.file for record in records})
    first, second, third = (
        [row for row in records if row.file == name] for name in filenames[:3]
    )
    overwrite(tmp_path / "a" / filenames[0], first[20].offset + 40)
    overwrite(tmp_path / "b" / filenames[0], first[20].offset + 40)
    # Bytes 4 to 7 of a gzip member hold the MTIME field, which no checksum covers.
    overwrite(tmp_path / "c" / filenames[0], first[30].offset + 4)
    overwrite(tmp_path / "a" / filenames[0], first[31].offset + 4)
    overwrite(tmp_path / "b" / filenames[0], first[31].offset + 5)
    original_bytes = (archive_dir / filenames[1]).read_bytes()
    (tmp_path / "b" / filenames[1]).write_bytes(original_bytes[: second[-2].offset + 9])
    (tmp_path / "c" / filenames[1]).write_bytes(original_bytes + b"more")
    (tmp_path / "a" / filenames[2]).unlink()

    expected = [
        *((replica, *first[20][:4], "corrupt") for replica in "ab"),
        ("c", *first[30][:4], "altered"),
        *((replica, *first[31][:4], "disputed") for replica in "abc"),
        *(("b", *record[:4], "truncated") for record in second[-2:]),
        (
            "c",
            filenames[1],
            len(second),
            second[-1].offset + second[-1].length,
            0,
            "surplus",
        ),
        *(("a", *record[:4], "missing") for record in third),
    ]
    dirty_index = index.union(index).union(index.withColumn("offset", lit(None)))
    assert_rows_equal(
        fixity.audit(dirty_index.withColumn("fault", lit(1)), replicas), expected
    )


def test_merkle_traversal_follows_single_branch_to_corrupt_record(archive, tmp_path):
    archive_dir, index = archive
    replicas = replicate(archive_dir, tmp_path, "a", "b")
    record = index.filter("position = 37").first()
    overwrite(tmp_path / "b" / record.file, record.offset + 40)
    levels = fixity.find_mismatched_nodes(
        fixity.build_merkle_trees(index, replicas, fanout=5), fanout=5
    )
    visited_nodes = [
        {(node.file, node.position) for node in level.collect()} for level in levels
    ]
    assert visited_nodes == [{(record.file, position)} for position in (0, 1, 7, 37)]


def test_empty_input(spark, tmp_path):
    index = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert fixity.audit(index, {"a": str(tmp_path), "b": str(tmp_path)}).isEmpty()
