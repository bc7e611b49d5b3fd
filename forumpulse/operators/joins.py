"""Join types that Spark lacks, and helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import HOUR, seconds_between, time_bucket
from forumpulse.store.scratch import materialize, materialize_and_measure

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``table`` has at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow rows.

    Pass ``n_rows`` if an upper bound on the row count is known. Otherwise a short Spark job checks the size.
    """
    is_small = (
        table.select().offset(MAX_BROADCAST_ROWS).isEmpty()
        if n_rows is None
        else n_rows <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(table) if is_small else table


def word_join_condition(left: Column, right: Column) -> Column:
    """Build a join condition that is equivalent to ``left == right``, but several times faster for strings.

    It uses a 64-bit hash as the join key. The strings are compared only when their hashes match.
    """
    return (F.xxhash64(left) == F.xxhash64(right)) & left.between(right, right)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to an aggregate that has one row per key.

    The aggregate is materialized and counted, then broadcast if small. Otherwise, adaptive query execution
    splits the skewed partitions, which it cannot do while that side retains its aggregation's partitioning.
    """
    materialized_lookup, metrics = materialize_and_measure(lookup, n_rows=F.count("*"))
    return rows.join(
        broadcast_if_small(materialized_lookup, metrics["n_rows"]), list(on), how
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_time: str,
    right_time: str,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, or to nulls if none.

    Both sides are unioned and sorted within time buckets, which avoids sorting all of a key's rows at once. Each
    bucket is seeded with the latest preceding right row, found by a window over one summary row per bucket.
    """
    right_columns = [column for column in right.columns if column != key]
    right_struct = F.struct(
        right_time, *(column for column in right_columns if column != right_time)
    )
    left_events = left.select(
        key, F.col(left_time).alias("time"), F.struct("*").alias("asker")
    )
    right_events = right.select(
        key, F.col(right_time).alias("time"), right_struct.alias("partner")
    )
    timeline = materialize(
        left_events.unionByName(right_events, allowMissingColumns=True)
    )
    timeline = timeline.withColumn("slot", time_bucket("time", slot_seconds))

    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        timeline.groupBy("slot", key)
        .agg(F.max("partner").alias("partner"))
        .withColumn("partner", F.max("partner").over(preceding_buckets))
    )
    is_left_row = F.col("asker").isNotNull()
    forward_fill_window = (
        Window.partitionBy("slot", key)
        .orderBy(F.asc_nulls_first("time"), is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "partner", F.last("partner", ignorenulls=True).over(forward_fill_window)
        )
        .filter(is_left_row)
        .select("asker.*", *(f"partner.{column}" for column in right_columns))
    )


def follow_up_join(
    earlier: DataFrame,
    later: DataFrame,
    *,
    on: Sequence[str],
    start: str,
    time: str,
    seconds: int,
) -> DataFrame:
    """Range-join rows with equal ``on`` keys where ``time`` is 0 to ``seconds`` after ``start``, inclusive.

    The join key includes a time bucket, which spreads a hot key across partitions and avoids comparing rows
    that are far apart in time.
    """
    start_bucket = time_bucket(start, seconds)
    bucketed_earlier = earlier.withColumn(
        "slot", F.explode(F.array(start_bucket, start_bucket + 1))
    )
    return (
        bucketed_earlier.join(
            later.withColumn("slot", time_bucket(time, seconds)), ["slot", *on]
        )
        .filter(seconds_between(start, time).between(0, seconds))
        .drop("slot")
    )
