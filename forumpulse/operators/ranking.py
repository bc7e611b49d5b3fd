"""Top-N, ranking and sampling operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.operators.joins import lookup_join
from forumpulse.store.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    n: int,
    order: Sequence[Column | str],
    *,
    per: Sequence[str] = (),
    into: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1.

    Intended for small ``n``: up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    if not per:
        df = df.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn(into, row_number).filter(F.col(into) <= n)


def number_rows(
    df: DataFrame,
    *,
    per: str,
    order: Column,
    chunk: Column,
    into: str,
    limit: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by ``order`` and keep the first ``limit``, for groups of any size.

    ``chunk`` splits each group into ranges and must be non-decreasing in ``order``. Each chunk is sorted
    independently and offset by the row count of the preceding chunks. Chunks that start beyond ``limit`` are
    pruned before sorting. ``df`` is scanned twice.
    """
    chunked_df = df.withColumn("chunk", chunk)
    n_before = F.sum("count").over(Window.partitionBy(per).orderBy("chunk")) - F.col(
        "count"
    )
    offsets_df = (
        chunked_df.groupBy("chunk", per)
        .count()
        .select("chunk", per, n_before.alias("n_before"))
    )
    if limit is not None:
        offsets_df = offsets_df.filter(F.col("n_before") < limit)
    row_number = F.col("n_before") + F.row_number().over(
        Window.partitionBy("chunk", per).orderBy(order)
    )
    numbered_df = lookup_join(chunked_df, offsets_df, ["chunk", per]).select(
        *df.columns, row_number.alias(into)
    )
    return numbered_df if limit is None else numbered_df.filter(F.col(into) <= limit)


def with_count_below(counts_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``n_below``, the total count of all smaller values, to a table of distinct values and their ``count``.

    Each task computes a running sum over one range partition, offset by the total of the preceding partitions.
    """
    partitioned_df = materialize(
        counts_df.repartitionByRange(value_col).withColumn(
            "range", F.spark_partition_id()
        )
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .agg(F.sum("count").alias("count"))
        .select(
            "range",
            (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias(
                "start"
            ),
        )
    )
    n_below_in_partition = F.sum("count").over(
        Window.partitionBy("range").orderBy(value_col)
    ) - F.col("count")
    return partitioned_df.join(offsets_df, "range").select(
        *counts_df.columns, (F.col("start") + n_below_in_partition).alias("n_below")
    )


def sample_per_group(
    df: DataFrame, k: int, *, per: str, identity: str, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``k`` rows per group, or all rows of smaller groups, and add the sampling ``weight``.

    The rows with the lowest hash of ``identity`` are selected, so the sample is independent of input order.
    Only hashes below a threshold are sorted (Meng, ICML 2013). The probability that fewer than ``k`` fall
    below it is under 1e-30, in which case the job fails rather than returning an undersized sample.
    """
    expected_candidates = k + 70 + math.sqrt(70 * (70 + 2 * k))
    group_size = F.col("group_size")
    group_sizes_df = df.groupBy(per).agg(F.count("*").alias("group_size"))
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) / 2.0**53
    )
    candidates_df = (
        lookup_join(df, group_sizes_df, [per])
        .filter(normalized_hash < expected_candidates / group_size)
        .withColumn("n_listed", F.count("*").over(Window.partitionBy(per)))
    )
    sample_size = F.least(group_size, F.lit(k))
    sample_size_error = F.raise_error("too few rows drew a low hash; try another seed")
    weight = F.when(
        F.col("n_listed") >= sample_size, group_size / sample_size
    ).otherwise(sample_size_error)
    return top_n_per_group(
        candidates_df, k, [normalized_hash, identity], per=[per]
    ).select(*df.columns, weight.alias("weight"))
