"""Finds frequent values in one pass, without shuffling the long tail of rare ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-partition sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 512


def frequent_values(
    df: DataFrame, column: str, *, min_share: float, max_error: float
) -> DataFrame:
    """Return non-null values with an estimated share of at least ``min_share``, with ``n_estimate`` and ``n_total``.

    Each task builds a frequent-items sketch, whose size is independent of the data. An estimate never
    undercounts, and overcounts by at most ``max_error * n_total``. So every value that reaches ``min_share``
    is returned, and none that falls short of it by more than ``max_error``.
    """
    if not 0 < max_error < min_share:
        raise ValueError(
            f"max_error must lie between 0 and min_share, but is {max_error}"
        )
    k = math.ceil(1 / (min_share - max_error))
    # A sketch's error is at most 3.5 / map size, and its maximum load factor is 0.75.
    max_items_tracked = F.lit(max(math.ceil(0.75 * 3.5 / max_error), k))
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(k))
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", column, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        # Spark cannot merge an empty set of sketches. Grouping by a constant makes empty input yield no rows.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(F.inline(top_k).alias(column, "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= min_share * F.col("n_total"))
    )
