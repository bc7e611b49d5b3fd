"""Streaming jobs that track early replies and comment bursts per thread.

Without a watermark, Spark's stream-stream joins and session windows would keep every row in executor
state indefinitely, with each thread handled by a single task. These jobs persist their state in store
tables instead, and each micro-batch reads only the time slices near its own event times.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse.analytics.community import THREAD_KEY
from forumpulse.functions.times import HOUR, MAX_EPOCH_SECONDS, MINUTE, seconds_between
from forumpulse.kinds import KEY_COLUMNS
from forumpulse.operators.joins import broadcast_if_small, follow_up_join
from forumpulse.operators.runs import sessionize
from forumpulse.operators.scoring import score_raw_text
from forumpulse.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, struct
from forumpulse.store.catalog import Store
from forumpulse.store.scratch import cached
from forumpulse.store.table import TableSpec
from forumpulse.streaming.runner import batch_run_id, start_stream

EARLY_REPLY_SECONDS = 5 * HOUR
BURST_GAP_SECONDS = 30 * MINUTE

EARLY_REPLIES = struct(
    post_uuid=STRING, comment_uuid=STRING, subreddit=STRING, delay_seconds=DOUBLE
)

_THREAD_EVENTS = TableSpec(
    "thread_events",
    struct(
        subreddit=STRING,
        api_timestamp=TIMESTAMP,
        is_post=BOOLEAN,
        uuid=STRING,
        submission_id=STRING,
    ),
    time="api_timestamp",
    other_keys=("is_post", "uuid"),
)

# Partition bursts by end time, because a new comment cannot extend a burst that ended long before it.
_BURSTS = TableSpec(
    "thread_bursts",
    struct(
        subreddit=STRING,
        submission_id=STRING,
        first=TIMESTAMP,
        last=TIMESTAMP,
        n_comments=BIGINT,
        n_scored=BIGINT,
        score_total=DOUBLE,
    ),
    time="last",
    other_keys=("submission_id",),
)
_BURST_AGGREGATES = dict.fromkeys(("n_comments", "n_scored", "score_total"), F.sum)


def start_early_replies(
    store: Store, posts: DataFrame, comments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that joins each post to the comments from its first five hours, in any arrival order.

    Each pair is appended to ``early_replies`` by the micro-batch in which its second record arrives.
    """
    query_name = "early_replies"
    table = store.table(_THREAD_EVENTS)
    post_events = posts.select(
        *KEY_COLUMNS,
        F.lit(True).alias("is_post"),
        "uuid",
        F.col("id").alias("submission_id"),
    )
    comment_events = comments.select(
        *KEY_COLUMNS, F.lit(False).alias("is_post"), "uuid", "submission_id"
    )
    events = post_events.unionByName(comment_events).filter(
        F.col("submission_id").isNotNull()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.upsert(batch_df, step=(query_name, batch_id))
        upserted_df = table.written_by(version)
        lookup_keys = upserted_df.select("api_timestamp", "subreddit")
        prior_df = table.read_near(
            lookup_keys, EARLY_REPLY_SECONDS, table.version_before(version)
        )
        new_df = upserted_df.join(prior_df, table.spec.key, "left_anti")
        pairs = _join_early_replies(new_df, new_df.unionByName(prior_df)).unionByName(
            _join_early_replies(prior_df, new_df)
        )
        store.append(query_name, batch_run_id(query_name, batch_id), pairs)

    return start_stream(store, query_name, events, write_batch, every)


def early_replies(store: Store) -> DataFrame:
    """Return all post-comment pairs the stream has written so far."""
    return store.appended("early_replies", EARLY_REPLIES)


def start_bursts(
    store: Store, comments: DataFrame, lexicon: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes each thread's comments into bursts, split at gaps of over 30 minutes.

    Each micro-batch's bursts are merged with the stored bursts within 30 minutes of them and replace those
    in a single upsert. A late-arriving comment can therefore merge two bursts into one.
    """
    table = store.table(_BURSTS)
    start_seconds = F.unix_seconds("first")
    end_seconds = F.unix_seconds("last")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_merge_bursts(_build_comment_spans(batch_df, lexicon))) as new_df:
            min_start, max_end, n_bursts = new_df.agg(
                F.min(start_seconds), F.max(end_seconds), F.count("*")
            ).first()
            if not n_bursts:
                return
            since, until, max_timestamp = (
                datetime.fromtimestamp(min(seconds, MAX_EPOCH_SECONDS), UTC)
                for seconds in (
                    min_start - BURST_GAP_SECONDS,
                    max_end + BURST_GAP_SECONDS + 1,
                    MAX_EPOCH_SECONDS,
                )
            )
            stored_df = table.read_between(since, max_timestamp).filter(
                F.col("first") <= until
            )
            adjacent_df = _find_adjacent_bursts(
                stored_df, broadcast_if_small(new_df, n_bursts)
            )
            table.upsert(
                _merge_bursts(adjacent_df.unionByName(new_df)),
                remove=adjacent_df,
                step=(table.spec.name, batch_id),
            )

    thread_comments = comments.filter(F.col("submission_id").isNotNull()).select(
        *KEY_COLUMNS, "submission_id", "body"
    )
    return start_stream(store, table.spec.name, thread_comments, write_batch, every)


def bursts(store: Store) -> DataFrame:
    """Return the current bursts with the mean sentiment score of their comments."""
    return (
        store.table(_BURSTS)
        .read()
        .select(
            *THREAD_KEY,
            F.col("first").alias("started_at"),
            F.col("last").alias("ended_at"),
            "n_comments",
            F.try_divide("score_total", "n_scored").alias("mean_sentiment"),
        )
    )


def _join_early_replies(post_events: DataFrame, comment_events: DataFrame) -> DataFrame:
    columns = [*THREAD_KEY, "uuid", "api_timestamp"]
    posts = (
        post_events.filter(F.col("is_post"))
        .select(columns)
        .toDF(*THREAD_KEY, "post_uuid", "posted")
    )
    comments = (
        comment_events.filter(~F.col("is_post"))
        .select(columns)
        .toDF(*THREAD_KEY, "comment_uuid", "replied")
    )
    pairs = follow_up_join(
        posts,
        comments,
        on=THREAD_KEY,
        start="posted",
        time="replied",
        seconds=EARLY_REPLY_SECONDS,
    )
    return pairs.withColumn(
        "delay_seconds", seconds_between("posted", "replied")
    ).select(EARLY_REPLIES.names)


def _build_comment_spans(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    score = F.col("sentiment_score")
    event_time = F.col("api_timestamp")
    measures = {
        "n_comments": F.lit(1),
        "n_scored": score.isNotNull().cast("int"),
        "score_total": score,
    }
    return score_raw_text(comments, "body", lexicon).withColumns(
        {"first": event_time, "last": event_time, **measures}
    )


def _find_adjacent_bursts(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return stored bursts within the session gap of a new burst. A thread has at most 48 bursts per day."""
    same_thread = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in THREAD_KEY]
    gaps = seconds_between("old.last", "new.first"), seconds_between(
        "new.last", "old.first"
    )
    join_conditions = [*same_thread, *(gap <= BURST_GAP_SECONDS for gap in gaps)]
    return stored_df.alias("old").join(
        new_df.alias("new"), join_conditions, "left_semi"
    )


def _merge_bursts(spans: DataFrame) -> DataFrame:
    return sessionize(
        spans, keys=THREAD_KEY, max_pause=BURST_GAP_SECONDS, measures=_BURST_AGGREGATES
    )
