"""Tests for rolling means, temporal joins, state runs and sessionization against brute-force references."""

from __future__ import annotations

import math
import random
from itertools import groupby
from statistics import mean

import pytest
from pyspark.sql import functions as F

from forumpulse.operators.joins import as_of_join, follow_up_join
from forumpulse.operators.rolling import with_rolling_mean
from forumpulse.operators.runs import merge_state_runs, sessionize
from tests.support import BASE_TIMESTAMP, timestamp_at, create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def generate_skewed_events(
    seed: int, n_samples: int, span_seconds: int
) -> list[tuple[str, float]]:
    """Return sorted, distinct (key, second) pairs with one hot key and many events within the same second."""
    rng = random.Random(seed)
    return sorted(
        {
            (
                rng.choice("hhhhab"),
                rng.randrange(span_seconds) + rng.choice([0, 0.25, 0.75]),
            )
            for _ in range(n_samples)
        }
    )


@pytest.mark.parametrize("seconds", [0, 1, 7, 1_000])
def test_rolling_mean_uses_inclusive_whole_second_bounds(spark, seconds):
    rng = random.Random(seconds)
    pre_epoch_offset = -BASE_TIMESTAMP.timestamp() - 30
    rows = [
        (key, second, rng.choice([None, None, 0.0, 0.5, -1.0]))
        for key, second in generate_skewed_events(1, 150, 60)
    ]
    events_df = create_df(
        spark,
        "key string, time timestamp, value double",
        [(k, timestamp_at(pre_epoch_offset + s), v) for k, s, v in rows],
    )

    result_df = with_rolling_mean(
        events_df,
        key="key",
        time="time",
        value="value",
        seconds=seconds,
        flag=F.isnull("value"),
    )

    for (key, second, _), (*_, frame_mean, n_flagged) in zip(
        rows, collect_sorted_tuples(result_df), strict=True
    ):
        frame_values = [
            v
            for k, s, v in rows
            if k == key and 0 <= math.floor(second) - math.floor(s) <= seconds
        ]
        non_null_values = [value for value in frame_values if value is not None]
        assert frame_mean == (
            pytest.approx(mean(non_null_values)) if non_null_values else None
        )
        assert n_flagged == frame_values.count(None)


def test_as_of_join_finds_latest_row_across_empty_time_buckets(spark):
    left_events, right_events = [
        *generate_skewed_events(2, 120, 100),
        ("alone", 5),
    ], generate_skewed_events(3, 25, 100)
    left_events += right_events[:5]
    left_df = create_df(
        spark,
        "key string, asked timestamp",
        [(key, timestamp_at(second)) for key, second in left_events],
    )
    right_df = create_df(
        spark,
        "key string, offered timestamp, second double",
        [(k, timestamp_at(s), s) for k, s in right_events],
    )

    joined_df = as_of_join(
        left_df,
        right_df,
        key="key",
        left_time="asked",
        right_time="offered",
        slot_seconds=3,
    )

    expected = [
        (
            key,
            timestamp_at(second),
            max((s for k, s in right_events if k == key and s <= second), default=None),
        )
        for key, second in sorted(left_events)
    ]
    assert collect_sorted_tuples(joined_df.drop("offered")) == expected


def test_follow_up_join_emits_each_pair_once_with_inclusive_bounds(spark):
    starts = generate_skewed_events(4, 30, 40)
    replies = generate_skewed_events(5, 80, 40)
    starts_df = create_df(
        spark,
        "key string, start timestamp",
        [(key, timestamp_at(second)) for key, second in starts],
    )
    replies_df = create_df(
        spark,
        "key string, time timestamp",
        [(key, timestamp_at(second)) for key, second in replies],
    )

    pairs_df = follow_up_join(
        starts_df, replies_df, on=["key"], start="start", time="time", seconds=5
    )

    assert collect_sorted_tuples(pairs_df) == [
        (k, timestamp_at(s), timestamp_at(t))
        for k, s in starts
        for key, t in replies
        if k == key and 0 <= t - s <= 5
    ]


@pytest.mark.parametrize("chunk_size", [1, 7, 1_000])
def test_state_runs_are_independent_of_chunk_boundaries(spark, chunk_size):
    rng = random.Random(6)
    states = [
        state
        for _ in range(30)
        for state in [rng.choice([None, "x", "y"])] * rng.choice([1, 1, 2, 20])
    ]
    spans = [
        (key, state, pos, pos, 1) for key in "ab" for pos, state in enumerate(states)
    ]
    spans_df = create_df(
        spark, "key string, state string, first int, last int, n int", spans
    )

    chunk_id = F.floor(F.col("first") / chunk_size)
    runs_df = merge_state_runs(
        spans_df, key="key", state=["state"], chunk=chunk_id, measures={"n": F.sum}
    )

    run_positions = [
        list(run) for _, run in groupby(range(len(states)), states.__getitem__)
    ]
    next_starts = [run[0] for run in run_positions[1:]] + [None]
    expected = [
        (key, run[0], run[-1], next_start, len(run))
        for key in "ab"
        for run, next_start in zip(run_positions, next_starts)
    ]
    assert collect_sorted_tuples(runs_df.drop("state")) == expected


def test_sessions_split_only_when_gap_exceeds_limit(spark):
    spans = [
        (0, 0),
        (10, 10),
        (20.001, 20.001),
        (25, 90),
        (40, 41),
        (100, 100),
        (111, 111),
    ]
    spans_df = create_df(
        spark,
        "key int, first timestamp, last timestamp, n int",
        [(1, timestamp_at(start), timestamp_at(end), 1) for start, end in spans],
    )

    sessions_df = sessionize(
        spans_df, keys=["key"], max_pause=10, measures={"n": F.sum}
    )

    assert collect_sorted_tuples(sessions_df) == [
        (1, timestamp_at(0), timestamp_at(10), 2),
        (1, timestamp_at(20.001), timestamp_at(100), 4),
        (1, timestamp_at(111), timestamp_at(111), 1),
    ]
