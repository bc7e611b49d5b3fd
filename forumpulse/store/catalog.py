"""Store catalog: one directory holding the application's tables, rejected records, reports and stream checkpoints."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumpulse import schemas
from forumpulse.store.editions import VersionedLookup
from forumpulse.store.files import StoragePath, empty_dataframe
from forumpulse.store.layout import DEFAULT_SLICE_DAYS
from forumpulse.store.runs import RunLog
from forumpulse.store.table import KeyedTable, TableSpec

TABLES = {
    spec.name: spec
    for spec in (
        TableSpec("forum_posts", schemas.POSTS, "api_timestamp"),
        TableSpec("forum_comments", schemas.COMMENTS, "api_timestamp"),
        TableSpec("post_scores", schemas.POST_SCORES, "api_timestamp"),
        TableSpec("comment_scores", schemas.COMMENT_SCORES, "api_timestamp"),
        TableSpec("post_averages", schemas.AVERAGES, "ingest_timestamp"),
        TableSpec("comment_averages", schemas.AVERAGES, "ingest_timestamp"),
    )
}

# Small tables that are fully replaced on each update.
LOOKUP_TABLES = ("tracked_forums", "lexicon", "lexicon_phrases", "stop_words")


class Store:
    """Provides access to all data that jobs persist under ``root``.

    Args:
        seed: Initial data that a table reads from until its first write: another store, or a
            directory that may contain ``<table>.parquet``. Tables without seed data start empty.
        slice_days: Number of days per time partition for newly created tables.
        unseeded: Main tables that start empty regardless of ``seed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | Store | None = None,
        slice_days: int = DEFAULT_SLICE_DAYS,
        unseeded: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._seed = seed
        self._slice_days = slice_days
        self._unseeded = unseeded

    def __getitem__(self, name: str) -> KeyedTable:
        """Return one of the six main tables by name."""
        if name in self._unseeded:
            return self.table(TABLES[name])
        if isinstance(self._seed, Store):
            return self.table(TABLES[name], self._seed[name])
        seed_path = (
            StoragePath(self.spark, self._seed) / f"{name}.parquet"
            if self._seed
            else None
        )
        return self.table(
            TABLES[name], seed_path if seed_path and seed_path.exists() else None
        )

    def table(
        self, spec: TableSpec, seed: StoragePath | KeyedTable | None = None
    ) -> KeyedTable:
        """Return the table for ``spec``. Jobs can use this to define their own tables."""
        return KeyedTable(
            spec, self.root / "tables" / spec.name, seed, self._slice_days
        )

    def editions(self, name: str) -> VersionedLookup:
        """Return one of the versioned ``LOOKUP_TABLES`` by name."""
        if isinstance(self._seed, Store):
            seed = self._seed.editions(name)
        else:
            seed = (
                StoragePath(self.spark, self._seed or self.root.path)
                / f"{name}.parquet"
            )
        return VersionedLookup(
            self.root / "lists" / name, schemas.INPUT_TABLES[name], seed
        )

    def runs(self, job: str) -> RunLog:
        """Return the log of inputs assigned to each run of a job."""
        return RunLog(self.root / "runs" / job)

    def describe(self) -> DataFrame:
        """Return one row per column of the main tables, with its position, data type and the table's row count."""
        return reduce(
            DataFrame.unionByName,
            (_describe_table(name, self[name].read()) for name in TABLES),
        )

    def append(self, folder: str, run_id: str, df: DataFrame) -> DataFrame:
        """Append a run's rows to ``folder`` and read them back. The write is idempotent per ``run_id``."""
        return (self.root / folder / f"run={quote(run_id, safe='')}").publish_rows(df)

    def appended(
        self, folder: str, schema: StructType, run_id_glob: str = "*"
    ) -> DataFrame:
        """Read the rows appended to ``folder`` by runs matching ``run_id_glob``, with the columns in ``schema``."""
        return self._read_runs(
            folder, (self.root / folder).names(f"run={run_id_glob}"), schema
        )

    def quarantine(self, source: str, run_id: str, rejected_df: DataFrame) -> DataFrame:
        """Quarantine the records from ``source`` that a run rejected."""
        return self.append(f"quarantine/{source}", run_id, rejected_df)

    def quarantined(self, source: str, schema: StructType) -> DataFrame:
        """Read the currently quarantined records from ``source``, excluding those already retried."""
        run_dirs = (
            set((self.root / "quarantine" / source).names("run=*"))
            - self.runs(f"retries/{source}").taken()
        )
        return self._read_runs(f"quarantine/{source}", run_dirs, schema)

    @contextmanager
    def retrying(
        self, source: str, run_id: str, schema: StructType
    ) -> Iterator[DataFrame]:
        """Yield quarantined records and release them on exit. The caller must re-quarantine any that still fail."""
        run_log = self.runs(f"retries/{source}")
        run_dirs = (
            []
            if run_log.is_finished(run_id)
            else (self.root / "quarantine" / source).names("run=*")
        )
        yield self._read_runs(
            f"quarantine/{source}", run_log.take(run_id, run_dirs), schema
        )
        run_log.finish(run_id)

    def report(self, name: str, run_id: str, metrics_df: DataFrame) -> DataFrame:
        """Save the metrics reported by a run."""
        return self.append(f"reports/{name}", run_id, metrics_df)

    def _read_runs(
        self, folder: str, run_dirs: Collection[str], schema: StructType
    ) -> DataFrame:
        if not run_dirs:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *((self.root / folder / run_dir).path for run_dir in sorted(run_dirs))
        )


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    column_names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    row_count_df = df.agg(F.count("*").alias("n_rows"))
    return row_count_df.select(
        "n_rows", F.posexplode(column_names).alias("index", "column_name")
    ).select(
        F.lit(name).alias("table_name"),
        "column_name",
        (F.col("index") + 1).alias("column_no"),
        F.get(data_types, "index").alias("data_type"),
        "n_rows",
    )
