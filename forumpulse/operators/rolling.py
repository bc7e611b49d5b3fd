"""Rolling means over a trailing time window, in linear time and without sending each key to a single task.

Spark's sliding range frame sorts all rows of a key in one task and recomputes every frame from scratch. Here,
rows are pre-aggregated per second, and the seconds are bucketed into frame-sized blocks. Each frame is then a
prefix of one block plus a suffix of the previous block: two running sums over at most two blocks of seconds,
regardless of the key's row count. Nothing is subtracted, so floating-point error does not carry across frames.

Frame bounds are inclusive whole epoch seconds, so rows in the same second share a frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_rolling_means(
    rows: DataFrame,
    *,
    key: str,
    time: str,
    value: str,
    seconds: int,
    flag: Column | None = None,
) -> DataFrame:
    """Return one row of rolling aggregates per ``key`` and epoch ``second`` present in the input.

    ``frame_mean`` is the mean of the non-null values from ``second - seconds`` through ``second``, and
    ``n_flagged`` counts the rows in that frame where ``flag`` is true. ``n_rows``, ``first_time`` and
    ``last_time`` cover only the rows in the second itself.
    """
    per_second_df = rows.groupBy(F.unix_seconds(time).alias("second"), key).agg(
        F.sum(value).alias("total"),
        F.count(value).alias("n_values"),
        F.count_if(F.lit(False) if flag is None else flag).alias("n_flagged"),
        F.count("*").alias("n_rows"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    )

    block_size = seconds + 1
    is_previous_block = F.col("blocks_ahead") == 1
    blocks_df = per_second_df.withColumn(
        "blocks_ahead", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "block": F.floor(F.col("second") / block_size) + F.col("blocks_ahead"),
            "offset": F.pmod("second", F.lit(block_size)),
        }
    )
    # At equal offsets, the row from the previous block is just outside the frame, so it sorts last.
    running_window = Window.partitionBy("block", key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = running_window.orderBy("offset", is_previous_block)
    suffix_window = running_window.orderBy(F.desc("offset"), is_previous_block)

    def sum_over_frame(name: str) -> Column:
        prefix_sum = F.sum(F.when(~is_previous_block, F.col(name))).over(prefix_window)
        suffix_sum = F.sum(F.when(is_previous_block, F.col(name))).over(suffix_window)
        return F.coalesce(suffix_sum, F.lit(0)) + F.coalesce(prefix_sum, F.lit(0))

    frame_sums_df = blocks_df.withColumns(
        {name: sum_over_frame(name) for name in ("total", "n_values", "n_flagged")}
    )
    mean = F.try_divide("total", "n_values").alias("frame_mean")
    return frame_sums_df.filter(~is_previous_block).select(
        key, "second", mean, "n_flagged", "n_rows", "first_time", "last_time"
    )


def with_rolling_mean(
    rows: DataFrame,
    *,
    key: str,
    time: str,
    value: str,
    seconds: int,
    flag: Column | None = None,
) -> DataFrame:
    """Add ``frame_mean`` to every row, and ``n_flagged`` if ``flag`` is given.

    ``key`` and ``time`` must be non-null. ``rows`` is scanned twice, so it should be read directly from files.
    """
    frames_df = compute_rolling_means(
        rows, key=key, time=time, value=value, seconds=seconds, flag=flag
    )
    new_columns = ["frame_mean"] if flag is None else ["frame_mean", "n_flagged"]
    joined_df = rows.withColumn("second", F.unix_seconds(time)).join(
        frames_df, ["second", key]
    )
    return joined_df.select(*rows.columns, *new_columns)
