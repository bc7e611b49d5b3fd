"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class StoragePath:
    """A file or directory on storage shared by all cluster nodes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size_in_bytes(self) -> int:
        """Return the file size, or the total size of all files under the directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of size and modification time, used to detect a replaced file."""
        file_system, path = self._resolve()
        status = file_system.getFileStatus(path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        ]

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._glob(pattern))

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. It must not already exist."""
        staging_path = self._draft()
        file_system, path = staging_path._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path._rename_to(self)

    def first_value(self, default: object) -> object:
        """Return the JSON value in this file, first creating the file with ``default`` if it is missing."""
        if not self.exists():
            self.publish_text(json.dumps(default))
        return json.loads(self.read_text())

    def publish_rows(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet unless this path already exists, then read the directory back.

        The write is atomic, so a restarted job neither repeats it nor leaves partial output.
        """
        if not self.exists():
            staging_path = self._draft()
            df.write.partitionBy(*partition_by).parquet(staging_path.path)
            staging_path._rename_to(self)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def _draft(self) -> StoragePath:
        """Return a unique sibling staging path. The leading underscore hides it from Spark's readers."""
        return StoragePath(
            self.spark,
            posixpath.join(posixpath.dirname(self.path), f"_draft-{uuid4().hex}"),
        )

    def _rename_to(self, target: StoragePath) -> None:
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if not file_system.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame for an unwritten path. Unlike with ``createDataFrame``, the optimizer knows it is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
