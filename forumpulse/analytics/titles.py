"""Exploratory sentiment analysis of post titles, scored after stop word removal.

Negators and "but" are usually stop words, so these scores differ from the stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.text import normalize_whitespace
from forumpulse.kinds import KEY_COLUMNS
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.ranking import top_n_per_group
from forumpulse.operators.scoring import score_text
from forumpulse.operators.words import StopWords, remove_stop_words
from forumpulse.store.scratch import materialize


def score_titles(
    clean_titles: DataFrame,
    stop_words: StopWords,
    lexicon: DataFrame,
    keep: Sequence[str] = ("clean_text",),
) -> DataFrame:
    """Compute each post's ``sentiment_score`` after stop word removal, retaining the key and ``keep`` columns."""
    without_stop_words = remove_stop_words(clean_titles, stop_words).select(
        *KEY_COLUMNS, *keep, "kept_text"
    )
    return score_text(without_stop_words, "kept_text", lexicon)


def rank_titles(scored_titles: DataFrame) -> DataFrame:
    """Sort titles from most negative to most positive and add ``score_rank``, with ties sharing a rank.

    Scores have four decimal places, so there are at most 20,001 distinct values to rank and broadcast.
    """
    scored_titles = materialize(scored_titles)
    n_lower = F.sum("count").over(Window.orderBy("sentiment_score")) - F.col("count")
    ranks = (
        scored_titles.groupBy("sentiment_score")
        .count()
        .select("sentiment_score", (n_lower + 1).alias("score_rank"))
    )
    ranked = scored_titles.join(F.broadcast(ranks), "sentiment_score")
    return ranked.select(*scored_titles.columns, "score_rank").orderBy(
        "sentiment_score", "api_timestamp", "subreddit"
    )


def get_most_positive_titles(scored_titles: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` titles by sentiment score, breaking ties by latest timestamp."""
    sort_order = [F.desc("sentiment_score"), F.desc("api_timestamp"), "subreddit"]
    return top_n_per_group(scored_titles, n, sort_order).select(
        "place", *scored_titles.columns
    )


def compute_forum_means(scored_titles: DataFrame) -> DataFrame:
    """Compute the title count and mean sentiment score per forum."""
    return scored_titles.groupBy("subreddit").agg(
        F.count("*").alias("n_titles"),
        F.avg("sentiment_score").alias("sentiment_score_avg"),
    )


def count_polarity_pairs(
    posts: DataFrame,
    title_col: str,
    text_col: str,
    stop_words: StopWords,
    lexicon: DataFrame,
) -> DataFrame:
    """Count posts per forum by title and text polarity, with the mean score of each column.

    Polarity is ``positive``, ``negative`` or ``neutral``, or ``none`` if no text remains after cleaning.
    """
    fields = {"title": title_col, "text": text_col}
    texts = posts.select(
        *KEY_COLUMNS, *(F.col(column).alias(field) for field, column in fields.items())
    )
    cleaned = clean_text_column(
        texts.unpivot(KEY_COLUMNS, list(fields), "side", "value"), "value"
    )
    has_words = F.trim(normalize_whitespace("clean_text")) != ""
    scored = score_titles(
        cleaned.withColumn("has_words", has_words),
        stop_words,
        lexicon,
        keep=["side", "has_words"],
    )

    def aggregate_score(field: str) -> Column:
        return F.max(
            F.when(
                (F.col("side") == field) & F.col("has_words"), F.col("sentiment_score")
            )
        ).alias(field)

    def classify_polarity(field: str) -> Column:
        score = F.col(field)
        polarity = (
            F.when(score > 0, "positive")
            .when(score < 0, "negative")
            .when(score == 0, "neutral")
        )
        return polarity.otherwise("none").alias(f"{field}_tone")

    return (
        scored.groupBy(KEY_COLUMNS)
        .agg(*map(aggregate_score, fields))
        .groupBy("subreddit", *map(classify_polarity, fields))
        .agg(
            F.count("*").alias("n_posts"),
            *(F.avg(field).alias(f"{field}_mean") for field in fields),
        )
    )
