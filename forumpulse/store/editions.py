"""Versioning for small lookup tables that are fully replaced on update, such as the lexicon or the forum list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forumpulse.store.files import StoragePath
from forumpulse.store.runs import compute_checksums


class VersionedLookup:
    """A lookup table versioned from 1. Version 0 is the ``seed``: Parquet files or another lookup's latest version."""

    def __init__(
        self,
        folder: StoragePath,
        schema: StructType,
        seed: StoragePath | VersionedLookup,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._seed = seed

    def latest_number(self) -> int:
        return self._folder.count("edition-*")

    def exists(self, version: int | None = None) -> bool:
        return self._files(version).exists()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        return self._folder.spark.read.schema(self._schema).parquet(
            self._files(version).path
        )

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as a new version unless it matches the latest one, and return its version number."""
        df = df.to(self._schema)
        latest_version = self.latest_number()
        if self.exists() and len(set(compute_checksums(df, self.read()))) == 1:
            return latest_version
        self._files(latest_version + 1).publish_rows(df)
        return latest_version + 1

    def _files(self, version: int | None = None) -> StoragePath:
        version = self.latest_number() if version is None else version
        if version:
            return self._folder / f"edition-{version}"
        return (
            self._seed._files()
            if isinstance(self._seed, VersionedLookup)
            else self._seed
        )
