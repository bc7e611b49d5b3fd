"""Copy-on-write upserts by key on plain Parquet directories.

A table is partitioned by time slice and forum. An upsert merges its rows with the affected partitions, writes
the result to a new directory, and then commits a small manifest with the location of every partition::

    rows/write=<id>/slice=<n>/forum=<name>/part-*.parquet    sorted newest first
    changes/<id>/part-*.parquet                              change log (the upsert's input)
    versions/<number>.json

Nothing is overwritten or deleted, so an interrupted run leaves the previous version intact. A table supports
only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumpulse.functions.times import DAY, time_bucket
from forumpulse.schemas import STRING, struct
from forumpulse.store import layout
from forumpulse.store.files import StoragePath, empty_dataframe
from forumpulse.store.versions import Step, TableVersion, VersionLog

log = logging.getLogger(__name__)

# The origin of a row in a merge. For each key, the highest value takes precedence.
_STORED, _REMOVED, _NEW = range(3)

# The partition columns, followed by the sort key within a partition.
_LAYOUT_COLUMNS = ("slice", layout.FORUM_PARTITION_COLUMN, "age")
_PARTITION_SCHEMA = struct(
    **dict.fromkeys(("write", "slice", layout.FORUM_PARTITION_COLUMN), STRING)
)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table keyed by ``subreddit``, its ``time`` column and ``other_keys``."""

    name: str
    schema: StructType
    time: str
    other_keys: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        return ["subreddit", self.time, *self.other_keys]


class KeyedTable:
    """A versioned table with one row per key, created on first write.

    Args:
        seed: Parquet files or another table with the initial rows. Reads use the seed until the first write copies it.
        slice_days: Days per time slice. Ignored if the table already exists.
    """

    def __init__(
        self,
        spec: TableSpec,
        root: StoragePath,
        seed: StoragePath | KeyedTable | None,
        slice_days: int,
    ) -> None:
        self.spec = spec
        self.home = root
        self._spark = root.spark
        self._seed = seed
        self._slice_days = slice_days
        self._versions = VersionLog(root / "versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, defaulting to the latest."""
        if number is None:
            number = self._versions.latest_number()
        return (
            self._versions.read(number)
            if number
            else TableVersion(0, self.spec.schema.simpleString(), self._slice_days)
        )

    def version_made_by(self, job: str) -> TableVersion:
        """Return the version committed by the last step of ``job``."""
        _, number = self.version().steps[job]
        return self.version(number)

    def version_before(self, version: TableVersion) -> TableVersion:
        return self.version(version.number - 1)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot at ``version``, defaulting to the latest. Later upserts do not affect the result."""
        version = version or self.version()
        return self._scan(version, version.parts)

    def read_forum(self, forum: str) -> DataFrame:
        """Read the rows of one forum, pruning the partitions of all others."""
        version = self.version()
        return self._scan(version, version.parts, forum).filter(
            F.col("subreddit") == forum
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive, pruning time slices outside that range."""
        version = self.version()
        first_slice, last_slice = (
            bound.timestamp() // (version.slice_days * DAY) for bound in (start, end)
        )
        partitions = [
            path
            for path in version.parts
            if first_slice <= _parse_slice_number(path) <= last_slice
        ]
        return self._scan(version, partitions).filter(
            F.col(self.spec.time).between(start, end)
        )

    def read_near(
        self, keys_df: DataFrame, seconds: int = 0, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a superset of the rows within ``seconds`` of any timestamp in the first column of ``keys_df``.

        If ``keys_df`` also has a ``subreddit`` column, the guarantee covers only rows of the matching forum.
        """
        version = version or self.version()
        if len(version.parts) <= 1:
            return self.read(version)
        unix_time = F.unix_seconds(keys_df.columns[0])
        first, last = (
            F.floor((unix_time + offset) / (version.slice_days * DAY))
            for offset in (-seconds, seconds)
        )
        slices_df = keys_df.withColumn("slice", F.explode(F.sequence(first, last)))
        # This collects at most one row per table partition, regardless of the number of keys.
        partition_col = (
            _partition_path(F.col("slice"))
            if "subreddit" in keys_df.columns
            else "slice"
        )
        selected = {
            row[0] for row in slices_df.select(partition_col).distinct().collect()
        }
        return self._scan(
            version,
            [
                path
                for path in version.parts
                if selected & {path, _parse_slice_number(path)}
            ],
        )

    def written_by(
        self, version: TableVersion, notes: StructType | None = None
    ) -> DataFrame:
        """Read the input rows of the upsert that committed ``version``, including the metadata columns in ``notes``."""
        return self._read_changes(
            [version], StructType([*self.spec.schema, *(notes or [])])
        )

    def written_since(
        self,
        after_number: int,
        end_version: TableVersion,
        notes: StructType | None = None,
    ) -> DataFrame:
        """Read the input rows of all upserts after version ``after_number``, up to and including ``end_version``."""
        versions = [
            self.version(number)
            for number in range(after_number + 1, end_version.number + 1)
        ]
        return self._read_changes(
            versions, StructType([*self.spec.schema, *(notes or [])])
        )

    def size_in_bytes(self, version: TableVersion | None = None) -> int:
        """Return the total size of the data files in ``version``, defaulting to the latest."""
        version = version or self.version()
        return sum(
            folder.size_in_bytes() for folder in self._folders(version, version.parts)
        )

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List partition paths no longer referenced by the last ``keep_versions`` versions, for a retention job to expire."""
        versions = [self.version(number + 1) for number in range(self.version().number)]
        paths_by_version = [
            {folder.path for folder in self._folders(version, version.parts)}
            for version in versions
        ]
        n_retained = max(keep_versions, 1)
        return sorted(
            set()
            .union(*paths_by_version[:-n_retained])
            .difference(*paths_by_version[-n_retained:])
        )

    def create(self) -> None:
        """Create the table with its seed rows if it does not exist."""
        base = self.version()
        if base.number == 0:
            partitions = (
                self._write(
                    self._distribute(self.read(base), base.slice_days, [self._seed])
                )
                if self._seed
                else {}
            )
            self._versions.publish(base.successor(partitions))

    def upsert(
        self,
        updates_df: DataFrame,
        *,
        keep_stored: Collection[str] = (),
        remove: DataFrame | None = None,
        step: Step | None = None,
    ) -> TableVersion:
        """Upsert ``updates_df``, which must have one row per key, and return the new version.

        Columns outside the table schema are treated as metadata and stored only in this upsert's change log.

        Args:
            keep_stored: Columns in which an incoming null preserves the existing value.
            remove: Keys to delete, unless they also appear in ``updates_df``.
            step: Idempotency key. The write is skipped if this is the last step that its job applied.
        """
        base = self.version()
        if base.schema != self.spec.schema.simpleString():
            raise ValueError(
                f"{self.home.path} was created with other columns: {base.schema}"
            )
        if step and base.has_applied(step):
            return self.version_made_by(job=step[0])

        changes_id = uuid4().hex
        changes_dir = self.home / "changes" / changes_id
        changes_df, affected_partitions = self._save_changes(
            updates_df, remove, changes_dir, base.slice_days
        )

        partitions = {
            path: write_id
            for path, write_id in base.parts.items()
            if path not in affected_partitions
        }
        base_dirs = self._folders(base, affected_partitions)
        if affected_partitions or base_dirs:
            union_df = (
                self._scan(base, affected_partitions)
                .withColumn("origin", F.lit(_STORED))
                .unionByName(changes_df)
            )
            partitions |= self._write(
                self._merge(
                    self._distribute(
                        union_df, base.slice_days, [changes_dir, *base_dirs]
                    ),
                    keep_stored,
                )
            )
        return self._versions.publish(base.successor(partitions, changes_id, step))

    def _save_changes(
        self,
        updates_df: DataFrame,
        remove: DataFrame | None,
        changes_dir: StoragePath,
        slice_days: int,
    ) -> tuple[DataFrame, set[str]]:
        """Materialize the upsert's input so it is computed only once. Return it with the affected partitions."""
        casts = {
            field.name: F.col(field.name).cast(field.dataType.simpleString())
            for field in self.spec.schema
        }
        changes_df = updates_df.withColumns({**casts, "origin": F.lit(_NEW)})
        if remove is not None:
            tombstones_df = remove.select(
                *self.spec.key, F.lit(_REMOVED).alias("origin")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        observation = Observation()
        metrics = F.count("*").alias("n_rows"), F.collect_set(
            _partition_path(self._slot(slice_days))
        ).alias("parts")
        changes_df.observe(observation, *metrics).write.parquet(changes_dir.path)
        log.info("%s: upserting %d rows", self.spec.name, observation.get["n_rows"])
        return self._read_flat([changes_dir], _with_origin(self.spec.schema)), set(
            observation.get["parts"]
        )

    def _distribute(
        self,
        df: DataFrame,
        slice_days: int,
        sources: Iterable[StoragePath | KeyedTable],
    ) -> DataFrame:
        """Range-partition by the table's sort order, so that a large forum is spread across many tasks."""
        sort_key = layout.recency_sort_key(self.spec.time)
        layout_cols = dict(
            zip(
                _LAYOUT_COLUMNS,
                (
                    self._slot(slice_days),
                    layout.forum_partition_value(F.col("subreddit")),
                    sort_key,
                ),
            )
        )
        n_tasks = layout.estimate_write_tasks(
            sum(source.size_in_bytes() for source in sources)
        )
        return df.withColumns(layout_cols).repartitionByRange(
            n_tasks, *_LAYOUT_COLUMNS, *self.spec.other_keys
        )

    def _merge(
        self, partitioned_df: DataFrame, keep_stored: Collection[str]
    ) -> DataFrame:
        """Merge to one row per key and apply deletes. Equal keys are already co-located, so no extra shuffle is needed."""

        def resolve_value(column: str) -> Column:
            origin = F.col("origin")
            priority = (
                F.when(F.col(column).isNotNull(), origin)
                if column in keep_stored
                else origin
            )
            return F.max_by(column, priority).alias(column)

        value_cols = [
            resolve_value(column)
            for column in self.spec.schema.names
            if column not in self.spec.key
        ]
        return (
            partitioned_df.groupBy(*_LAYOUT_COLUMNS, *self.spec.key)
            .agg(F.max("origin").alias("origin"), *value_cols)
            .filter(F.col("origin") != _REMOVED)
        )

    def _write(self, partitioned_df: DataFrame) -> dict[str, str]:
        write_id = uuid4().hex
        output_dir = self.home / "rows" / f"write={write_id}"
        sorted_df = partitioned_df.sortWithinPartitions(*_LAYOUT_COLUMNS).select(
            *self.spec.schema.names, *_LAYOUT_COLUMNS[:-1]
        )
        sorted_df.write.partitionBy(*_LAYOUT_COLUMNS[:-1]).parquet(output_dir.path)
        return dict.fromkeys(
            output_dir.names(f"slice=*/{layout.FORUM_PARTITION_COLUMN}=*"), write_id
        )

    def _slot(self, slice_days: int) -> Column:
        return time_bucket(self.spec.time, slice_days * DAY)

    def _folders(
        self, version: TableVersion, partitions: Iterable[str]
    ) -> list[StoragePath | KeyedTable]:
        if version.number == 0:
            return [self._seed] if self._seed else []
        existing_partitions = sorted(version.parts.keys() & partitions)
        return [
            self.home / "rows" / f"write={version.parts[path]}" / path
            for path in existing_partitions
        ]

    def _scan(
        self, version: TableVersion, partitions: Iterable[str], forum: str | None = None
    ) -> DataFrame:
        if version.number == 0 and isinstance(self._seed, KeyedTable):
            return self._seed.read()
        folders = self._folders(version, partitions)
        schema = StructType.fromDDL(version.schema)
        if version.number == 0 or not folders:
            return self._read_flat(folders, schema)
        reader = self._spark.read.schema(StructType([*schema, *_PARTITION_SCHEMA]))
        df = reader.option("basePath", (self.home / "rows").path).parquet(
            *(f.path for f in folders)
        )
        if forum is not None:
            df = df.filter(
                F.col(layout.FORUM_PARTITION_COLUMN)
                == layout.forum_partition_value(F.lit(forum))
            )
        return df.select(schema.names)

    def _read_changes(
        self, versions: Iterable[TableVersion], schema: StructType
    ) -> DataFrame:
        folders = [
            self.home / "changes" / version.changes
            for version in versions
            if version.changes
        ]
        return (
            self._read_flat(folders, _with_origin(schema))
            .filter(F.col("origin") == _NEW)
            .drop("origin")
        )

    def _read_flat(
        self, folders: Sequence[StoragePath], schema: StructType
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .parquet(*(f.path for f in folders))
            .select(schema.names)
        )


def _partition_path(slice_number: Column) -> Column:
    """Build the relative partition path from a slice number and the row's ``subreddit``."""
    forum = layout.forum_partition_value(F.col("subreddit"))
    return F.concat(
        F.lit("slice="),
        slice_number,
        F.lit(f"/{layout.FORUM_PARTITION_COLUMN}="),
        forum,
    )


def _parse_slice_number(partition_path: str) -> int:
    return int(partition_path.partition("/")[0].removeprefix("slice="))


def _with_origin(schema: StructType) -> StructType:
    return StructType([*schema]).add("origin", "integer")
