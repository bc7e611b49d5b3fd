"""Physical table layout: partitioned by time slice and forum, sorted newest first."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

FORUM_PARTITION_COLUMN = "forum"

# An upsert rewrites every (slice, forum) partition it affects. Narrow slices keep that cheap for large tables,
# but only produce tiny files for small ones.
DEFAULT_SLICE_DAYS = 30

_BYTES_PER_TASK = 128 << 20
_MIN_WRITE_TASKS = 8


def forum_partition_value(forum: Column) -> Column:
    """Return a forum's partition value: its name if that is path-safe, otherwise a hash of the name.

    Rows keep their ``subreddit`` column because not every string round-trips as a partition value (an empty
    string would be read back as null).
    """
    return F.when(forum.rlike(r"\A[A-Za-z0-9]\w{0,63}\z"), forum).otherwise(
        F.concat(F.lit("-"), F.md5(forum))
    )


def recency_sort_key(timestamp: Column | str) -> Column:
    """Return a numeric key that puts the newest rows first in an ascending sort."""
    return -F.unix_micros(timestamp)


def estimate_write_tasks(n_bytes: int) -> int:
    """Estimate the task count for writing ``n_bytes`` of Parquet. Even small tables have many partitions to parallelize."""
    return max(math.ceil(n_bytes / _BYTES_PER_TASK), _MIN_WRITE_TASKS)
