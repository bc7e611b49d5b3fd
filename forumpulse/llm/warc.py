"""Builds, parses, reads and writes WARC 1.1 (ISO 28500) records, each a binary value in the ``record`` column."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.joins import lookup_join
from forumpulse.store.scratch import materialize

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 8 << 20


def build_page_records(
    pages: DataFrame, *, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one ``record`` per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a
    response, and the rest become revisits that refer to it and omit the payload. Record ids embed the page id.

    Null HTML becomes an empty payload, and a null URL is omitted. Line breaks in URLs are percent-encoded.
    All rows that share the lowest id become responses, as do rows with a null id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("address"),
    )
    originals_df = (
        captures_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    is_revisit = F.col("page_id") > F.col("first_id")

    def build_record_id(page_id_col: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"),
            F.concat_ws("", page_id_col),
            F.lit(":"),
            "address",
            F.lit(">"),
        )

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    block = F.concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, b"").otherwise(F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1("payload")),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("first_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    return (
        lookup_join(captures_df, originals_df, ["address"], "left")
        .withColumn("block", block)
        .select(
            F.concat(
                _build_header("WARC/1.1", warc_fields), "block", F.lit(RECORD_END)
            ).alias("record")
        )
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id created by ``build_page_records``, or null if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def base32_sha1(payload: Column | str) -> Column:
    """Compute the digest used in WARC headers: SHA-1 encoded as uppercase Base32 (RFC 4648)."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def split_records(records_df: DataFrame) -> DataFrame:
    """Split each record into ``head``, ``payload`` and ``tail``, which concatenate to the original bytes.

    ``head`` contains the WARC header and, for HTTP messages, the HTTP header. Input that is not a WARC
    record is treated as payload, and a null record yields nulls.
    """
    record = F.col("record")
    record_text = F.col("letters")
    warc_header_size = F.col("warc_size")

    def find_header_end(offset: Column) -> Column:
        return (
            F.nullif(F.position(F.lit(_BLANK_LINE), record_text, offset + 1), F.lit(0))
            + len(_BLANK_LINE)
            - 1
        )

    is_http = _extract_header_field(
        F.substr(record_text, F.lit(1), warc_header_size), "Content-Type"
    ).startswith("application/http")
    head_size = F.coalesce(
        F.when(is_http, find_header_end(warc_header_size)), warc_header_size, F.lit(0)
    )
    remaining_size = F.length(record) - F.col("head_size")
    payload_size = F.greatest(remaining_size - len(RECORD_END), F.lit(0))
    return (
        records_df.select(record, F.decode(record, "ISO-8859-1").alias("letters"))
        .withColumn("warc_size", find_header_end(F.lit(0)))
        .withColumn("head_size", head_size)
        .select(
            F.substr(record, F.lit(1), "head_size").alias("head"),
            F.substr(record, F.col("head_size") + 1, payload_size).alias("payload"),
            F.substr(record, F.col("head_size") + payload_size + 1).alias("tail"),
        )
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse records into ``record_id``, ``record_type``, ``url``, ``refers_to`` and ``payload`` (null if missing)."""
    header = F.substring_index(
        F.make_valid_utf8(F.col("head").cast("string")), _BLANK_LINE, 1
    )
    header_names = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "refers_to": "WARC-Refers-To",
    }
    fields = [
        _extract_header_field(header, name).alias(column)
        for column, name in header_names.items()
    ]
    return split_records(records_df).select(*fields, "payload")


def resolve_revisits(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each revisit's ``columns`` with those of the referenced record, or nulls if that record is missing."""
    parsed_df = materialize(parsed_df)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits_df = parsed_df.filter(~is_revisit)
    originals_df = non_revisits_df.select(
        F.col("record_id").alias("refers_to"), *columns
    ).dropDuplicates(["refers_to"])
    return non_revisits_df.unionByName(
        parsed_df.filter(is_revisit)
        .drop(*columns)
        .join(materialize(originals_df), "refers_to", "left")
    )


def write_warc_files(records_df: DataFrame, output_dir: str) -> None:
    """Write the records to a new directory as WARC files, one gzip stream per task. Null records are skipped."""
    record = F.col("record")
    unterminated_record = F.substr(
        record, F.lit(1), F.length(record) - len(RECORD_END)
    ).cast("string")
    records_df.filter(record.isNotNull()).select(unterminated_record).write.text(
        output_dir, compression="gzip", lineSep=_BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files of up to 2 GB each. A truncated record fails the job."""

    def read_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in (
            value.as_py() for batch in file_batches for value in batch["content"]
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            while records := _read_record_batch(stream):
                yield pa.record_batch({"record": records})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(read_partition, "record binary")
    )


def _read_record_batch(stream: BinaryIO) -> list[bytes]:
    records = []
    limit = stream.tell() + _BYTES_PER_BATCH
    while stream.tell() < limit and (header := stream.readline()):
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        expected_size = int(length_match[1]) + len(RECORD_END)
        body = stream.read(expected_size)
        if len(body) < expected_size or not body.endswith(RECORD_END):
            raise ValueError(f"a WARC record is cut off: {header[:200]!r}")
        records.append(header + body)
    return records


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE)
    ).cast("binary")


def _extract_header_field(header: Column, name: str) -> Column:
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0
    )
