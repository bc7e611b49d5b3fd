"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forumpulse.functions.times import DAY, HOUR
from forumpulse.jobs.sentiment import scores_with_averages
from forumpulse.kinds import COMMENT
from forumpulse.plans import ingest_sql, sentiment_sql, streams_sql
from forumpulse.plans.streams import stream_landed_lines
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import Store
from forumpulse.streaming import counters, ingest, sentiment, threads
from forumpulse.streaming.named import STREAMS
from forumpulse.streaming.runner import start_stream
from tests.odd_tables import LEXICON, generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    timestamp_at,
    collect_sorted_tuples,
    write_inputs,
    write_table,
)

pytestmark = pytest.mark.side_by_side

# Stream name -> (whether the store is seeded with existing tables, result reader, reference SQL).
CASES = {
    "ingest-posts": (
        True,
        lambda store: store["forum_posts"].read().drop("uuid"),
        ingest_sql.POSTS_AFTER_INGEST,
    ),
    "score-comments": (
        True,
        lambda store: store["comment_scores"].read(),
        sentiment_sql.UPDATED_COMMENT_SCORES,
    ),
    "average-posts": (
        False,
        lambda store: store["post_averages"].read().drop("uuid"),
        sentiment_sql.POST_AVERAGES,
    ),
    "live-comments": (
        False,
        partial(scores_with_averages, kind=COMMENT),
        streams_sql.PULLED_SCORES_WITH_AVERAGES,
    ),
    "landing": (False, ingest.landing_outcomes, streams_sql.LANDING_OUTCOMES),
    "early-replies": (False, threads.early_replies, streams_sql.EARLY_REPLIES),
    "thread-bursts": (False, threads.bursts, streams_sql.THREAD_BURSTS),
    "sliding-sentiment": (
        False,
        sentiment.sliding_sentiment,
        streams_sql.SLIDING_WINDOWS,
    ),
    "hourly-activity": (False, counters.hourly_activity, streams_sql.HOURLY_ACTIVITY),
    "word-counts": (False, counters.title_words, streams_sql.TITLE_WORDS_PER_FORUM),
}

# For streams with several writes per micro-batch: the output path before which a failure is injected.
INTERMEDIATE_PATHS = {
    "ingest-posts": "tables/forum_posts",
    "average-posts": "tables/post_averages",
    "live-comments": "tables/comment_scores",
    "landing": "quarantine/landed_posts",
    "early-replies": "early_replies",
    "hourly-activity": "tables/hourly_activity",
}


@pytest.fixture(scope="module")
def stop_after():
    """Yield a function that makes a store's next micro-batch fail after all writes but before Spark commits it."""
    stores_to_fail = set()

    def start_with_fault_injection(store, name, stream_df, write_batch, every):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if store in stores_to_fail:
                stores_to_fail.discard(store)
                raise Stopped(name)

        return start_stream(store, name, stream_df, write_then_fail, every)

    with pytest.MonkeyPatch.context() as patch:
        for module in (counters, ingest, sentiment, threads):
            patch.setattr(module, "start_stream", start_with_fault_injection)
        yield stores_to_fail.add


@pytest.mark.parametrize("name", CASES)
def test_result_is_unaffected_by_out_of_order_rows_and_restarts(
    spark, odd_dir, new_folder, new_store, stop_before, stop_after, name
):
    is_seeded, read_result, reference_sql = CASES[name]
    stream = STREAMS[name]
    tables = generate_edge_case_tables()
    input_dir = new_folder()
    store = new_store(odd_dir if is_seeded else None)
    inputs = InputTables(spark, str(input_dir))
    for table in stream.lists:
        write_table(input_dir / f"{table}.parquet", table, tables[table])

    def write_input_batch(batch_index: int) -> None:
        for table in stream.sources:
            shuffled = random.Random(1).sample(tables[table], len(tables[table]))
            write_table(
                input_dir / f"{table}.parquet" / f"{batch_index}.parquet",
                table,
                shuffled[batch_index::3],
            )

    def run_stream() -> None:
        stream.start(store, inputs, files_per_batch=1).awaitTermination()

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    if name in INTERMEDIATE_PATHS:
        stop_before(store.root / INTERMEDIATE_PATHS[name])
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    stop_after(store)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    write_input_batch(2)
    run_stream()

    assert_matches_sql(read_result(store), reference_sql, odd_dir)


def test_late_comment_merges_two_bursts_in_running_stream(spark, new_store, new_folder):
    input_dir = new_folder()

    def write_comments(*seconds: int) -> None:
        base_row = {"subreddit": "main", "submission_id": "p1", "body": "good"}
        rows = [
            base_row | {"uuid": str(second), "api_timestamp": timestamp_at(second)}
            for second in seconds
        ]
        write_table(
            input_dir / "forum_comments.parquet" / f"{seconds[0]}.parquet",
            "forum_comments",
            rows,
        )

    store = new_store()
    write_table(input_dir / "lexicon.parquet", "lexicon", LEXICON)
    write_comments(-1_800, 1_800)
    query = STREAMS["thread-bursts"].start(
        store, InputTables(spark, str(input_dir)), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert threads.bursts(store).count() == 2
        write_comments(0)
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_tuples(threads.bursts(store)) == [
        (
            "main",
            "p1",
            timestamp_at(-1_800),
            timestamp_at(1_800),
            3,
            pytest.approx(0.4404),
        )
    ]


def test_lines_of_unknown_kind_are_quarantined_as_invalid(spark, new_folder):
    payload = (
        '{"id": "a", "subreddit": {"display_name": "main"}, "created_utc": 1686787200}'
    )
    lines = [
        {"line_no": n, "kind": kind, "payload": payload}
        for n, kind in enumerate(["post", "Post", "", None])
    ]
    input_dir = write_inputs(
        new_folder(), landed_lines=lines, tracked_forums=[{"subreddit": "main"}]
    )

    assert collect_sorted_tuples(stream_landed_lines(spark, input_dir)) == [
        (0, "post", "accepted", "a", "main", timestamp_at(0)),
        *(
            (line["line_no"], line["kind"], "invalid", None, None, None)
            for line in lines[1:]
        ),
    ]


@pytest.mark.parametrize("slice_days", [1, 30, 36_500])
def test_uuid_scored_at_another_timestamp_is_skipped_for_any_partition_width(
    spark, new_folder, slice_days
):
    comments = [
        {
            "uuid": uuid,
            "subreddit": "main",
            "api_timestamp": timestamp_at(n),
            "body": "",
        }
        for n, uuid in enumerate("uv")
    ]
    timestamps = {"u": timestamp_at(90 * DAY), "w": timestamp_at(180 * DAY)}
    scores = [
        {"comment_uid": uid, "subreddit": "main", "api_timestamp": ts}
        for uid, ts in timestamps.items()
    ]
    input_dir = write_inputs(
        new_folder(), forum_comments=comments, comment_scores=scores, lexicon=LEXICON
    )
    store = Store(spark, str(new_folder()), input_dir, slice_days)
    store[COMMENT.scores].create()

    STREAMS["score-comments"].start(
        store, InputTables(spark, input_dir)
    ).awaitTermination()

    assert collect_sorted_tuples(
        store[COMMENT.scores].read().select("comment_uid")
    ) == [("u",), ("v",), ("w",)]


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [("word-counts", 2), ("hourly-activity", 20), ("thread-bursts", 6)],
)
def test_single_late_row_has_bounded_write_amplification(
    spark, new_store, new_folder, name, most_rows
):
    """Send one thread a comment with a new word every six hours for 30 days, then a late comment for the first day."""
    stream = STREAMS[name]
    input_dir = new_folder()
    store = new_store()
    for table in stream.lists:
        write_table(
            input_dir / f"{table}.parquet", table, generate_edge_case_tables()[table]
        )

    def ingest_and_count_written_rows(seconds: range) -> int:
        (source,), files_before = stream.sources, set(
            Path(store.root.path).rglob("*.parquet")
        )
        forum = {"display_name": "main"} if source == COMMENT.pulls else "main"
        rows = [
            {
                "subreddit": forum,
                "submission_id": "p1",
                "api_timestamp": timestamp_at(second),
                "record_no": second,
            }
            | {
                "id": str(second),
                "created_utc": timestamp_at(second).timestamp(),
                "title": "good " + "z" * (second // HOUR + 1),
            }
            for second in seconds
        ]
        write_table(
            input_dir / f"{source}.parquet" / f"{len(rows)}.parquet", source, rows
        )
        stream.start(store, InputTables(spark, str(input_dir))).awaitTermination()
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(store.root.path).rglob("*.parquet")) - files_before
        )

    assert ingest_and_count_written_rows(range(0, 30 * DAY, 6 * HOUR)) >= 120
    assert ingest_and_count_written_rows(range(60, 61)) <= most_rows
