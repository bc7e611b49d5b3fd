"""Text analytics queries for posts and comments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.analytics import vocabulary
from forumpulse.analytics.series import DASHBOARD_SPAN
from forumpulse.operators.cleaning import clean_text_column, clean_fields
from forumpulse.operators.words import remove_stop_words
from forumpulse.plans.settings import NOW
from forumpulse.sources.tables import InputTables


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize post titles and bodies to ASCII; strip bracketed text, URLs, tags, punctuation and words with digits."""
    return clean_fields(InputTables(spark, data_dir).for_text_work("forum_posts"))


def strip_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each cleaned comment body and count how many were removed."""
    inputs = InputTables(spark, data_dir)
    cleaned_df = clean_text_column(
        inputs.for_text_work("forum_comments")
        .select("uuid", "body")
        .dropna(subset="body"),
        "body",
    )
    return remove_stop_words(cleaned_df, inputs.stop_words()).drop("clean_text")


def text_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute length histograms for cleaned post titles and bodies."""
    return vocabulary.compute_length_histogram(clean_post_text(spark, data_dir), bins)


def top_title_tokens(
    spark: SparkSession, data_dir: str, column: str = "title"
) -> DataFrame:
    """Return the ten most frequent tokens in cleaned titles, including stop words."""
    return vocabulary.get_top_tokens(
        clean_fields(
            InputTables(spark, data_dir).for_text_work("forum_posts"), [column]
        )
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words separately for post titles and bodies, most frequent first, excluding stop words."""
    counts_df = vocabulary.count_words(
        clean_post_text(spark, data_dir), InputTables(spark, data_dir).stop_words()
    )
    return counts_df.orderBy("field", F.desc("n_occurrences"), "word")


def ngram_frequencies(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Count n-grams separately for post titles and bodies, most frequent first."""
    counts_df = vocabulary.count_ngrams(
        clean_post_text(spark, data_dir), InputTables(spark, data_dir).stop_words(), n
    )
    return counts_df.orderBy("field", F.desc("n_occurrences"), "ngram")


def forum_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most distinctive words in each forum's posts, ranked by TF-IDF."""
    return vocabulary.get_top_tfidf_words(
        clean_post_text(spark, data_dir), InputTables(spark, data_dir).stop_words()
    )


def trending_words(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the 15 words per forum whose usage in comments grew most between consecutive 20-day periods."""
    inputs = InputTables(spark, data_dir)
    return vocabulary.find_trending_words(
        inputs.for_text_work("forum_comments"), inputs.stop_words(), now, DASHBOARD_SPAN
    )


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams in posts with their pointwise mutual information (PMI)."""
    return vocabulary.find_collocations(
        clean_post_text(spark, data_dir), InputTables(spark, data_dir).stop_words()
    )
