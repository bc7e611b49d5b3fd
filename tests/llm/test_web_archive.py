from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from forumpulse.llm import queries, warc
from forumpulse.llm.web_archive import WebArchive
from tests.llm.support import sort_rows, with_clashing_columns, write_corpus
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (5, "https://example.org/a", "<p>Grüße 語</p>"),
    (3, "https://example.org/b", "<p>Grüße 語</p>"),
    (3, "https://example.org/b", "<p>Grüße 語</p>"),
    (9, None, "<p>Grüße 語</p>"),
    (None, "https://example.org/é", "<p>Grüße 語</p>"),
    (-1, "https://example.org/\r\nWARC-Refers-To: <urn:page:7:>", None),
    (6, "", ""),
    (7, "https://example.org/c", EMBEDDED_WARC_HEADER),
    (8, "https://example.org/d", "long " * 1_000_000),
]


def make_warc_record(kind: bytes, block: bytes) -> bytes:
    header = b"WARC/1.0\r\ncontent-type:  %b\r\nX-Odd: \xff\r\nContent-Length: %d" % (
        kind,
        len(block),
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


EXTERNAL_RECORDS = [
    make_warc_record(b"image/png", bytes(range(256))),
    make_warc_record(
        b"application/http", b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + bytes(range(256))
    ),
    make_warc_record(b"application/http", b"HTTP/1.0 304 Not Modified"),
    make_warc_record(b"text/plain", b""),
]


def make_page_records(spark, **options):
    pages_df = with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", PAGES)
    )
    return warc.build_page_records(
        pages_df, captured_at=datetime(2024, 1, 2, tzinfo=UTC), **options
    )


def create_records_df(spark, records):
    return with_clashing_columns(
        create_df(spark, "record binary", [(record,) for record in records])
    )


def test_pages_are_archived_as_response_and_revisit_records(spark, new_folder):
    corpus_dir = write_corpus(
        new_folder(),
        pages=[dict(zip(["page_id", "url", "html"], page)) for page in PAGES],
    )
    revisit_targets = {5: 3, 9: 3, 6: -1}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), digest, record_type, revisit_targets.get(page_id))
        )
    assert collect_sorted_tuples(
        queries.archived_pages(spark, corpus_dir)
    ) == sort_rows(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    revisits_df = warc.parse_records(
        make_page_records(spark, min_revisit_bytes=1)
    ).filter("record_type = 'revisit'")
    assert collect_sorted_tuples(
        revisits_df.select(warc.extract_page_id("record_id"), "url", "payload")
    ) == [
        (5, "https://example.org/a", b""),
        (9, None, b""),
    ]


def test_archive_round_trips_arbitrary_bytes_and_deduplicates_payloads(
    spark, new_folder
):
    # The malformed records are synthetic.
    crawls = {
        "first": [*EXTERNAL_RECORDS, EXTERNAL_RECORDS[0]],
        "second": [EXTERNAL_RECORDS[1], b"no record at all", b"ab", b"", None],
    }
    archive = WebArchive(spark, str(new_folder()))
    assert archive.records().isEmpty()
    for crawl, records in crawls.items():
        archive.add(create_records_df(spark, records), crawl)
    assert collect_sorted_tuples(archive.records()) == sort_rows(
        (record, crawl) for crawl in crawls for record in crawls[crawl]
    )
    assert collect_sorted_tuples(archive.payloads().select("payload")) == [
        (bytes(range(256)),),
        (b"no record at",),
    ]
    with pytest.raises(FileExistsError):
        archive.add(create_records_df(spark, EXTERNAL_RECORDS), "first")


def test_detects_corrupted_payload(spark, new_folder):
    archive = WebArchive(spark, str(archive_dir := new_folder()))
    archive.add(create_records_df(spark, EXTERNAL_RECORDS), "only")
    corrupted = (
        archive.payloads()
        .toArrow()
        .drop_columns("payload")
        .append_column("payload", pa.array([b"altered"]))
    )
    pq.write_table(
        corrupted, archive_dir / "payloads" / "addition=0" / "altered.parquet"
    )
    with pytest.raises(PySparkException, match="missing or altered payload"):
        archive.records().collect()


def test_warc_files_round_trip(spark, new_folder):
    records_df = make_page_records(spark).union(
        create_records_df(spark, EXTERNAL_RECORDS).select("record")
    )
    warc.write_warc_files(records_df, str(warc_dir := new_folder()))
    assert collect_sorted_tuples(
        warc.read_warc_files(spark, str(warc_dir))
    ) == collect_sorted_tuples(records_df)


def test_reads_multi_member_gzip_and_rejects_truncated_files(spark, new_folder):
    (warc_dir := new_folder()).mkdir()
    (warc_dir / "whole.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (warc_dir / "cut.warc").write_bytes(EXTERNAL_RECORDS[0][:-20])
    assert collect_sorted_tuples(
        warc.read_warc_files(spark, str(warc_dir / "whole.warc.gz"))
    ) == sorted(zip(EXTERNAL_RECORDS))
    with pytest.raises(PySparkException, match="cut off"):
        warc.read_warc_files(spark, str(warc_dir / "cut.warc")).collect()
