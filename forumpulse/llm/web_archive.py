"""A content-addressed store for WARC records that deduplicates payloads and preserves headers verbatim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumpulse.llm.shuffles import short_lived_shuffles
from forumpulse.llm.warc import split_records
from forumpulse.store.files import StoragePath, empty_dataframe

_PAYLOADS_SCHEMA = "address binary, witness long, payload binary"
_HEADERS_SCHEMA = "head binary, address binary, witness long, tail binary"


class WebArchive:
    """An archive backed by two Parquet tables in ``folder``, each with one partition per crawl.

    ``payloads`` stores payload bytes keyed by their SHA-256 hash (``address``). ``headers`` stores the remaining
    bytes of each record with its payload's address. The key also includes an independent hash (``witness``), so
    even a SHA-256 collision would not mix up two payloads. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, folder)

    def add(self, records_df: DataFrame, crawl: str) -> None:
        """Store the ``record`` column as a new crawl named ``crawl``, writing only payloads not yet archived.

        Headers are published last and atomically, so an interrupted job leaves no record without its payload and
        can be retried. Every row is kept: duplicate, null and malformed records all round-trip unchanged.
        """
        headers_path = self._folder / "headers" / f"crawl={crawl}"
        if headers_path.exists():
            raise FileExistsError(f"the archive has a crawl {crawl} already")
        payload_or_null = F.nullif(F.col("payload"), F.lit(b""))
        parts_df = split_records(records_df).withColumns(
            {
                "address": _content_hash(payload_or_null),
                "witness": F.xxhash64(payload_or_null),
            }
        )
        new_payloads_df = (
            parts_df.select("address", "witness", "payload")
            .dropDuplicates(["address", "witness"])
            .join(self.payloads(), ["address", "witness"], "left_anti")
            .filter(F.length("payload") > 0)
        )
        payloads_path = self._folder / "payloads"
        with short_lived_shuffles(self._spark):
            (
                payloads_path / f"addition={payloads_path.count('addition=*')}"
            ).publish_rows(new_payloads_df)
            headers_path.publish_rows(
                parts_df.select("head", "address", "witness", "tail")
            )

    def records(self) -> DataFrame:
        """Every stored ``record``, byte for byte, with its ``crawl``. A missing or altered payload fails the job."""
        address = F.col("address")
        payload = F.col("payload")
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or altered payload "), F.hex(address))
        )
        verified_payload = (
            F.when(address.isNull(), b"")
            .when(_content_hash(payload) == address, payload)
            .otherwise(integrity_error)
        )
        return (
            self._read("headers", f"{_HEADERS_SCHEMA}, crawl string")
            .join(self.payloads(), ["address", "witness"], "left")
            .select(F.concat("head", verified_payload, "tail").alias("record"), "crawl")
        )

    def payloads(self) -> DataFrame:
        """Return the distinct non-empty payloads."""
        return self._read("payloads", _PAYLOADS_SCHEMA).drop("addition")

    def _read(self, table: str, schema: str) -> DataFrame:
        table_path = self._folder / table
        if not table_path.count("*=*"):
            return empty_dataframe(self._spark, StructType.fromDDL(schema))
        return self._spark.read.schema(schema).parquet(table_path.path)


def _content_hash(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))
