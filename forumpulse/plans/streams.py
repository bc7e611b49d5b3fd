"""Queries that run a stream over the input table files to completion and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.jobs.sentiment import scores_with_averages
from forumpulse.kinds import COMMENT, POST
from forumpulse.plans.settings import create_scratch_store
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import Store
from forumpulse.streaming import counters, ingest, sentiment, threads
from forumpulse.streaming.named import STREAMS


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of API records and return the resulting posts table."""
    return _run_to_completion(
        "ingest-posts", create_scratch_store(spark, data_dir), data_dir
    )[POST.items].read()


def stream_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each landed JSON line: parsed as a post or comment, or quarantined."""
    return ingest.landing_outcomes(
        _run_to_completion("landing", create_scratch_store(spark), data_dir)
    )


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of comments and return the resulting comment scores table."""
    return _run_to_completion(
        "score-comments", create_scratch_store(spark, data_dir), data_dir
    )[COMMENT.scores].read()


def stream_rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-hour rolling averages over a stream of post scores, updating them for late-arriving data."""
    return (
        _run_to_completion("average-posts", create_scratch_store(spark), data_dir)[
            POST.averages
        ]
        .read()
        .drop("uuid")
    )


def stream_pulls_to_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API comment records into an empty store and return their scores and rolling averages."""
    return scores_with_averages(
        _run_to_completion("live-comments", create_scratch_store(spark), data_dir),
        COMMENT,
    )


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average comment score per forum over five-hour windows that slide every hour."""
    return sentiment.sliding_sentiment(
        _run_to_completion("sliding-sentiment", create_scratch_store(spark), data_dir)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct records and comments per forum and hour in a stream of API comment records."""
    return counters.hourly_activity(
        _run_to_completion("hourly-activity", create_scratch_store(spark), data_dir)
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title words per forum in a stream of posts."""
    return counters.title_words(
        _run_to_completion("word-counts", create_scratch_store(spark), data_dir)
    )


def stream_early_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each post to the comments from its first five hours using a stream-stream join."""
    return threads.early_replies(
        _run_to_completion("early-replies", create_scratch_store(spark), data_dir)
    )


def stream_thread_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of comments into activity bursts per thread, with their average sentiment."""
    return threads.bursts(
        _run_to_completion("thread-bursts", create_scratch_store(spark), data_dir)
    )


def _run_to_completion(stream: str, store: Store, data_dir: str) -> Store:
    STREAMS[stream].start(store, InputTables(store.spark, data_dir)).awaitTermination()
    return store
