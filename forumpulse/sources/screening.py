"""Validate incoming records and assign a rejection reason to those that cannot be stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class ValidationResult:
    """Validated records, each of which is either accepted or rejected.

    Attributes:
        judged: All input records in their original form, plus a ``reason`` column that is null unless rejected.
        flat_columns: Projection that flattens a record to the store's columns and the increasing ``record_no``.
    """

    judged: DataFrame
    flat_columns: Sequence[Column | str]

    @property
    def accepted(self) -> DataFrame:
        """The valid records, flattened for storage."""
        return self.judged.filter(F.col("reason").isNull()).select(*self.flat_columns)

    @property
    def refused(self) -> DataFrame:
        """The rejected records in their original form, with their ``reason``."""
        return self.judged.filter(F.col("reason").isNotNull())


def validate_records(
    records_df: DataFrame,
    *,
    forum: Column,
    time: Column,
    flat_columns: Sequence[Column | str],
    tracked_forums: DataFrame | None,
) -> ValidationResult:
    """Accept records that have both parts of the store's composite key: forum and timestamp.

    The rejection reason is the first of ``no_forum``, ``untracked_forum`` and ``bad_time`` that
    applies. If ``tracked_forums`` is None, any forum is allowed.
    """
    reason = F.when(forum.isNull() | (forum == ""), "no_forum")
    validated_df = records_df
    if tracked_forums is not None:
        tracked_df = broadcast_if_small(
            tracked_forums.select(F.col("subreddit").alias("tracked_forum"))
        )
        validated_df = records_df.join(
            tracked_df, forum == F.col("tracked_forum"), "left"
        )
        reason = reason.when(F.col("tracked_forum").isNull(), "untracked_forum")
    validated_df = validated_df.select(
        *records_df.columns, reason.when(time.isNull(), "bad_time").alias("reason")
    )
    return ValidationResult(validated_df, flat_columns)
