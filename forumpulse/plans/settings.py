"""Default dates and scratch store setup shared by the named queries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from forumpulse.analytics.series import TimeRange
from forumpulse.store.catalog import Store
from forumpulse.store.scratch import new_scratch_path

NOW = datetime(2023, 6, 30, tzinfo=UTC)
DASHBOARD_RANGE = TimeRange.until(NOW)
TRAINING_CUTOFF = datetime(2023, 6, 10, tzinfo=UTC)

# Each query uses an isolated store, so all queries can share one run ID.
RUN_ID = "first"

# Scratch stores receive no later updates, so partitioning by time would only produce smaller files.
_CENTURY_DAYS = 36_500


def create_scratch_store(
    spark: SparkSession, data_dir: str | None = None, unseeded: Collection[str] = ()
) -> Store:
    """Create a scratch store seeded from the current tables in ``data_dir``, or an empty one if it is omitted."""
    seed_store = Store(spark, data_dir, seed=data_dir) if data_dir else None
    return Store(
        spark, new_scratch_path(spark, "store"), seed_store, _CENTURY_DAYS, unseeded
    )
