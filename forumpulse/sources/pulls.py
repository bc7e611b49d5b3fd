"""Flatten and validate the nested records returned by the forum API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.times import from_epoch_seconds
from forumpulse.kinds import ContentKind
from forumpulse.sources.screening import ValidationResult, validate_records


def flat_column(kind: ContentKind, name: str) -> Column:
    """Extract the store column ``name`` from a nested record."""
    source_col = F.col(kind.member(name))
    return from_epoch_seconds(source_col) if name == "api_timestamp" else source_col


def validate_pulls(
    kind: ContentKind,
    pulls_df: DataFrame,
    tracked_forums: DataFrame,
    keep: Sequence[str] = (),
) -> ValidationResult:
    """Accept API records that belong to a tracked forum and have a valid creation timestamp.

    Columns listed in ``keep`` are passed through to the flattened output.
    """
    record_columns = [
        flat_column(kind, field.name).alias(field.name) for field in kind.record_fields
    ]
    return validate_records(
        pulls_df,
        forum=flat_column(kind, "subreddit"),
        time=flat_column(kind, "api_timestamp"),
        flat_columns=["record_no", *record_columns, *keep],
        tracked_forums=tracked_forums,
    )
