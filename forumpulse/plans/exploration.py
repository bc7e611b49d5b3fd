"""Exploratory queries over the stored posts and the CSV archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.analytics import activity, incoming, titles
from forumpulse.jobs.report import write_report
from forumpulse.kinds import union_kinds
from forumpulse.operators.cleaning import clean_fields
from forumpulse.sources.tables import InputTables
from forumpulse.store.scratch import new_scratch_path


def explore_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datasets for all exploratory charts and return the bar chart data."""
    inputs = InputTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "report")
    report_tables = write_report(
        inputs.for_text_work("forum_posts"),
        inputs.stop_words(),
        inputs["lexicon"],
        output_dir,
    )
    return report_tables["bar_charts"]


def posts_per_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per forum, sorted by count descending."""
    return activity.count_posts_per_forum(InputTables(spark, data_dir)["forum_posts"])


def posts_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by year, month, day of month, weekday and hour."""
    return activity.count_posts_per_period(InputTables(spark, data_dir)["forum_posts"])


def post_measure_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of post scores and comment counts."""
    return activity.estimate_metric_density(InputTables(spark, data_dir)["forum_posts"])


def post_engagement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per (score, comment count) pair for an unsampled scatter plot."""
    return activity.engagement_pairs(InputTables(spark, data_dir)["forum_posts"])


def sentiment_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate title sentiment with vote score and comment count per forum."""
    inputs = InputTables(spark, data_dir)
    return activity.compute_sentiment_correlation(
        inputs["forum_posts"], inputs["post_scores"]
    )


def newest_per_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 posts and 10,000 comments per forum, matching the limits of one API pull."""
    inputs = InputTables(spark, data_dir)
    return union_kinds(
        lambda kind: activity.get_latest_listing(kind, inputs[kind.items])
    )


def title_sentiment_ranking(
    spark: SparkSession, data_dir: str, column: str = "title"
) -> DataFrame:
    """Score all titles after stop word removal and rank them from most negative to most positive."""
    return titles.rank_titles(_score_post_text(InputTables(spark, data_dir), column))


def most_positive_titles(
    spark: SparkSession, data_dir: str, column: str = "title"
) -> DataFrame:
    """Return the five most positive titles."""
    return titles.get_most_positive_titles(
        _score_post_text(InputTables(spark, data_dir), column)
    )


def forum_mean_sentiment(
    spark: SparkSession, data_dir: str, column: str = "title"
) -> DataFrame:
    """Compute the mean title sentiment per forum."""
    return titles.compute_forum_means(
        _score_post_text(InputTables(spark, data_dir), column, keep=())
    )


def title_text_agreement(
    spark: SparkSession, data_dir: str, title: str = "title", text: str = "selftext"
) -> DataFrame:
    """Count posts by forum, title polarity and body polarity."""
    inputs = InputTables(spark, data_dir)
    return titles.count_polarity_pairs(
        inputs.for_text_work("forum_posts"),
        title,
        text,
        inputs.stop_words(),
        inputs["lexicon"],
    )


def archive_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile scores in the CSV archive: count, mean, standard deviation, min, max and exact quartiles."""
    return incoming.archive_number_profile(
        InputTables(spark, data_dir)["post_archive"], "score"
    )


def archive_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile post text in the CSV archive: non-empty count, distinct count and most frequent value."""
    return incoming.archive_text_profile(
        InputTables(spark, data_dir)["post_archive"], "post"
    )


def _score_post_text(
    inputs: InputTables, column: str, keep: tuple[str, ...] = ("clean_text",)
) -> DataFrame:
    cleaned_df = clean_fields(inputs.for_text_work("forum_posts"), [column])
    return titles.score_titles(cleaned_df, inputs.stop_words(), inputs["lexicon"], keep)
