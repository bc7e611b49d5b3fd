"""Merges records with the same store key cell by cell, in ``record_no`` order.

Cells are wrapped in structs that start with ``record_no``, so the maximum struct holds the latest value.
The ``max`` aggregate is unaffected by order or duplicates, and supports partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.kinds import KEY_COLUMNS


def version_cells(records: DataFrame, optional_columns: Collection[str]) -> DataFrame:
    """Wrap each record's non-key columns in structs versioned by ``record_no``.

    Each of the ``optional_columns`` gets its own struct, or null if its value is null. The others share one struct.
    """
    required_columns = [
        name
        for name in records.columns
        if name not in ("record_no", *KEY_COLUMNS, *optional_columns)
    ]
    optional = [
        F.when(F.col(name).isNotNull(), F.struct("record_no", name)).alias(name)
        for name in optional_columns
    ]
    return records.select(
        *KEY_COLUMNS,
        F.struct("record_no", *required_columns).alias("always_sent"),
        *optional,
    )


def get_latest_cells(versioned_df: DataFrame) -> DataFrame:
    """Return one row per key with the latest version of each struct."""
    latest = [F.max(name).alias(name) for name in _get_cell_columns(versioned_df)]
    # The aggregation is sort-based. The timestamp goes first because it decides almost every comparison.
    return versioned_df.groupBy("api_timestamp", "subreddit").agg(*latest)


def unpack_cells(versioned_df: DataFrame) -> DataFrame:
    """Flatten the versioned structs and drop ``record_no``."""
    return versioned_df.select(
        *KEY_COLUMNS, *(f"{name}.*" for name in _get_cell_columns(versioned_df))
    ).drop("record_no")


def merge_records(records: DataFrame, optional_columns: Collection[str]) -> DataFrame:
    """Return the latest record per key, with nulls in ``optional_columns`` filled from earlier records."""
    return unpack_cells(get_latest_cells(version_cells(records, optional_columns)))


def _get_cell_columns(versioned_df: DataFrame) -> list[str]:
    return [name for name in versioned_df.columns if name not in KEY_COLUMNS]
