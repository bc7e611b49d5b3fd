"""Group consecutive rows into runs of equal state (gaps and islands) or sessions split by inactivity gaps."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import seconds_between, time_bucket

# Maps each column to its aggregate function. The function is reapplied to partial results, so it must
# support re-aggregation, as sum, min and max do.
Measures = Mapping[str, Callable[[str], Column]]


def merge_state_runs(
    spans_df: DataFrame,
    *,
    key: str,
    state: Sequence[str],
    chunk: Column,
    measures: Measures,
) -> DataFrame:
    """Merge each key's consecutive spans with the same ``state``, using null-safe equality.

    A span extends from ``first`` to ``last``, which may be of any orderable type, and a key's spans must not
    overlap. The result has one row per run, with ``next_first``, the start of the key's next run.

    ``chunk`` splits a key's spans into ranges and must be non-decreasing in ``first``. Runs are first merged
    within each chunk. Only a chunk's first and last runs can cross its boundaries, so only those are merged
    again in a single task per key.
    """
    boundary_defaults = {
        "next_first": F.lit(None).cast(spans_df.schema["first"].dataType),
        "start_is_known": F.lit(False),
    }
    chunk_runs_df = _merge_adjacent_spans(
        spans_df.withColumns({"chunk": chunk, **boundary_defaults}),
        key,
        state,
        measures,
    )
    is_complete = F.col("start_is_known") & F.col("next_first").isNotNull()
    rechunked_df = chunk_runs_df.withColumn(
        "chunk", F.when(is_complete, F.col("chunk"))
    )
    runs_df = _merge_adjacent_spans(rechunked_df, key, state, measures)
    return runs_df.select(key, *state, "first", "last", "next_first", *measures)


def _merge_adjacent_spans(
    spans_df: DataFrame, key: str, state: Sequence[str], measures: Measures
) -> DataFrame:
    """Within each chunk, merge every span that has no known successor with the next span if their states match."""
    window = Window.partitionBy(key, "chunk").orderBy("first")
    same_state = F.struct(*state).eqNullSafe(F.lag(F.struct(*state)).over(window))
    linked_df = spans_df.withColumns(
        {
            "continues": same_state & F.lag("next_first").over(window).isNull(),
            "next_first": F.coalesce("next_first", F.lead("first").over(window)),
            "start_is_known": F.col("start_is_known")
            | F.lag("first").over(window).isNotNull(),
        }
    )
    return (
        linked_df.withColumn("run", F.count_if(~F.col("continues")).over(window))
        .groupBy(key, "chunk", "run", *state)
        .agg(
            F.max_by("next_first", "first").alias("next_first"),
            F.min("start_is_known").alias("start_is_known"),
            *_build_aggregates(measures),
        )
    )


def sessionize(
    spans_df: DataFrame, *, keys: Sequence[str], max_pause: int, measures: Measures
) -> DataFrame:
    """Merge each key's time spans (``first`` to ``last``) that are at most ``max_pause`` seconds apart.

    Spans may overlap, so existing sessions can be merged again with late-arriving rows. Spans that start in
    the same bucket of ``max_pause`` seconds always share a session. They are pre-aggregated before the
    shuffle, which reduces even a hot key to one row per bucket.
    """
    per_bucket_df = spans_df.groupBy(*keys, time_bucket("first", max_pause)).agg(
        *_build_aggregates(measures)
    )
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_bucket_df.withColumn("pause", seconds_between(max_previous_end, "first"))
        .withColumn("session", F.count_if(F.col("pause") > max_pause).over(window))
        .groupBy(*keys, "session")
        .agg(*_build_aggregates(measures))
        .drop("session")
    )


def _build_aggregates(measures: Measures) -> list[Column]:
    all_measures = {"first": F.min, "last": F.max, **measures}
    return [agg_func(name).alias(name) for name, agg_func in all_measures.items()]
