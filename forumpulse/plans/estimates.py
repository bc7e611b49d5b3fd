"""Approximate queries that trade a small, documented error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.analytics import estimates
from forumpulse.sources.tables import InputTables


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forum's distinct author count, per month and overall."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_active_authors(
        inputs["forum_posts"], inputs["forum_comments"]
    )


def approx_post_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of post score, comment count and text length for each forum."""
    return estimates.estimate_post_percentiles(
        InputTables(spark, data_dir)["forum_posts"]
    )


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that account for at least 0.05% of all comment bigrams, with estimated counts."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_frequent_bigrams(
        inputs.for_text_work("forum_comments"), inputs.stop_words()
    )


def approx_sentiment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forum's comment sentiment density, which shows whether opinion is moderate or polarized."""
    return estimates.estimate_sentiment_density(
        InputTables(spark, data_dir)["comment_scores"]
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 200 posts per forum for the score vs. comment count scatter plot."""
    return estimates.sample_scatter_points(InputTables(spark, data_dir)["forum_posts"])
