"""Export posts or comments as plain Parquet, partitioned by forum and sorted newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.store.files import StoragePath
from forumpulse.store.layout import (
    FORUM_PARTITION_COLUMN,
    recency_sort_key,
    forum_partition_value,
)
from forumpulse.store.runs import compute_checksums


def export_by_forum(items: DataFrame, destination: str) -> DataFrame:
    """Write ``items`` to ``destination``, verify the output by checksum, and return the rows read back.

    The folder is published only once complete. Rerunning just verifies the existing export. If it contains
    different rows, ``FileExistsError`` is raised and nothing is overwritten.
    """
    sort_keys = [FORUM_PARTITION_COLUMN, recency_sort_key("api_timestamp")]
    with_partition_df = items.withColumn(
        FORUM_PARTITION_COLUMN, forum_partition_value(F.col("subreddit"))
    )
    sorted_df = with_partition_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    exported_df = StoragePath(items.sparkSession, destination).publish_rows(
        sorted_df, [FORUM_PARTITION_COLUMN]
    )
    exported_df = exported_df.select(items.columns)
    if len(set(compute_checksums(items, exported_df))) > 1:
        raise FileExistsError(
            f"{destination} holds other rows than those to export; choose a new folder"
        )
    return exported_df


def compute_comment_totals(comments: DataFrame) -> DataFrame:
    """Compute the comment count, non-null body count, total body length and timestamp range per forum."""
    return comments.groupBy("subreddit").agg(
        F.count("*").alias("n_rows"),
        F.count("body").alias("n_bodies"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("body_chars"),
        F.min("api_timestamp").alias("oldest"),
        F.max("api_timestamp").alias("newest"),
    )
