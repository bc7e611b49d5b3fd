"""Queries on threads and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.analytics import community
from forumpulse.kinds import KINDS
from forumpulse.sources.tables import InputTables


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's title sentiment, reply sentiment and time to first reply."""
    inputs = InputTables(spark, data_dir)
    posts, comments = (inputs.for_text_work(kind.items) for kind in KINDS)
    return community.compute_thread_sentiment(posts, comments, inputs["lexicon"])


def sentiment_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each forum's comment sentiment by contributing lexicon word."""
    inputs = InputTables(spark, data_dir)
    return community.compute_sentiment_by_word(
        inputs.for_text_work("forum_comments"), inputs["lexicon"]
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, most active forum and mean sentiment across posts and comments."""
    inputs = InputTables(spark, data_dir)
    posts, comments = (inputs.for_text_work(kind.items) for kind in KINDS)
    return community.build_author_profiles(posts, comments, inputs["lexicon"])


def forum_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors shared by each pair of forums."""
    inputs = InputTables(spark, data_dir)
    return community.compute_audience_overlap(
        inputs["forum_posts"], inputs["forum_comments"]
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank on the reply graph, so replies from influential authors carry more weight."""
    inputs = InputTables(spark, data_dir)
    return community.compute_author_pagerank(
        inputs["forum_posts"], inputs["forum_comments"]
    )


def reply_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each forum's authors into connected components of the reply graph."""
    inputs = InputTables(spark, data_dir)
    return community.find_reply_components(
        inputs["forum_posts"], inputs["forum_comments"]
    )
