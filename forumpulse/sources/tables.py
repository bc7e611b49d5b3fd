"""Read input tables from a directory with one ``<name>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from forumpulse.operators.words import StopWords
from forumpulse.schemas import INPUT_TABLES
from forumpulse.store.catalog import LOOKUP_TABLES, TABLES, Store
from forumpulse.store.editions import VersionedLookup
from forumpulse.store.files import StoragePath, empty_dataframe
from forumpulse.store.table import KeyedTable

# Below this many bytes per core, a table may have fewer row groups than there are cores.
_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in ``folder`` with their declared schemas.

    If ``folder`` is also a store root, posts, comments and scores are read from the store's current state.
    Lookup tables are read at their latest version in that store, or in the one at ``store_root`` if set.
    """

    spark: SparkSession
    folder: str
    store_root: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name in LOOKUP_TABLES:
            return self._editions(name).read()
        return self._keyed(name).read() if name in TABLES else self._read_files(name)

    def optional_list(self, name: str) -> DataFrame | None:
        """Read a lookup table, or return None if it does not exist."""
        return self[name] if self._editions(name).exists() else None

    def for_text_work(self, name: str) -> DataFrame:
        """Read a table for text processing, repartitioning it if its files are too few and small to use all cores.

        Parsing, cleaning or scoring text costs far more than shuffling it. Large tables are not shuffled.
        """
        df = self[name]
        source = self._keyed(name) if name in TABLES else self._location(name)
        return self._spread(df) if self._leaves_cores_idle(source, df) else df

    def stop_words(self) -> StopWords:
        """Load the stop word list."""
        return StopWords(self["stop_words"])

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        for_text_processing: bool = False,
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
        stream_df = reader.parquet(self._location(f"{{{name}}}").path)
        location = self._location(name)
        if for_text_processing and (
            not location.exists()
            or self._leaves_cores_idle(location, self._read_files(name))
        ):
            return self._spread(stream_df)
        return stream_df

    def deliveries(self, name: str) -> list[str]:
        """Return an ID for each of a table's files. The ID changes when the file is rewritten."""
        paths = map(unquote, self._read_files(name).inputFiles())
        return [f"{StoragePath(self.spark, path).stamp()} {path}" for path in paths]

    def read_deliveries(self, name: str, file_ids: Sequence[str]) -> DataFrame:
        """Read the files identified by ``file_ids``, as returned by ``deliveries``."""
        if not file_ids:
            return empty_dataframe(self.spark, INPUT_TABLES[name])
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            *(file_id.partition(" ")[2] for file_id in file_ids)
        )

    def _leaves_cores_idle(
        self, source: StoragePath | KeyedTable, df: DataFrame
    ) -> bool:
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            source.size_in_bytes() < num_cores * _BYTES_PER_CORE
            and len(df.inputFiles()) < num_cores
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        partition_column = "line_no" if "line_no" in df.columns else "api_timestamp"
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, partition_column
        )

    def _read_files(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self._location(name).path
        )

    def _editions(self, name: str) -> VersionedLookup:
        return Store(
            self.spark, self.store_root or self.folder, seed=self.folder
        ).editions(name)

    def _keyed(self, name: str) -> KeyedTable:
        return Store(self.spark, self.folder).table(
            TABLES[name], seed=self._location(name)
        )

    def _location(self, name: str) -> StoragePath:
        return StoragePath(self.spark, self.folder) / f"{name}.parquet"
