"""Word and n-gram frequency analysis. ``cleaned_df`` is the output of ``clean_fields``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.text import split_on_spaces
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.distributions import histogram
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.operators.ranking import top_n_per_group
from forumpulse.operators.words import StopWords, ngrams, words
from forumpulse.store.scratch import materialize, materialize_and_measure


def compute_length_histogram(cleaned_df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of cleaned text lengths per field, using ``bins`` equal-width bins."""
    lengths = cleaned_df.select("field", F.length("clean_text").alias("length"))
    return histogram(lengths, per="field", value="length", bins=bins).withColumnRenamed(
        "count", "n_texts"
    )


def get_top_tokens(cleaned_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent space-delimited tokens, including stop words and the empty token."""
    tokens = cleaned_df.select(F.explode(split_on_spaces("clean_text")).alias("word"))
    counts = tokens.groupBy("word").agg(F.count("*").alias("n_occurrences"))
    return top_n_per_group(
        counts, n, [F.desc("n_occurrences"), "word"], into="word_rank"
    )


def count_words(cleaned_df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count the occurrences of each word per field."""
    return (
        words(cleaned_df, stop_words)
        .groupBy("field", "word")
        .agg(F.count("*").alias("n_occurrences"))
    )


def count_ngrams(cleaned_df: DataFrame, stop_words: StopWords, n: int = 2) -> DataFrame:
    """Count the occurrences of each n-gram per field."""
    return (
        ngrams(cleaned_df, stop_words, n)
        .groupBy("field", "ngram")
        .agg(F.count("*").alias("n_occurrences"))
    )


def get_top_tfidf_words(
    cleaned_df: DataFrame, stop_words: StopWords, n: int = 15
) -> DataFrame:
    """Return the top ``n`` words per forum by TF-IDF weight, treating each forum as one document."""
    counts = materialize(
        words(cleaned_df, stop_words)
        .groupBy("subreddit", "word")
        .agg(F.count("*").alias("n_occurrences"))
    )
    total_forums = counts.select("subreddit").distinct().count()
    weighted = (
        counts.withColumn("n_forums", F.count("*").over(Window.partitionBy("word")))
        .filter(F.col("n_forums") < total_forums)
        .withColumn(
            "weight", F.col("n_occurrences") * F.log(total_forums / F.col("n_forums"))
        )
    )
    # Treat weights that differ only by floating-point error as ties.
    return top_n_per_group(
        weighted, n, [F.round("weight", 6).desc(), "word"], per=["subreddit"]
    )


def find_trending_words(
    comments: DataFrame,
    stop_words: StopWords,
    now: datetime,
    period: timedelta,
    n: int = 15,
) -> DataFrame:
    """Return the top ``n`` words per forum by growth in the period ending at ``now`` over the previous period.

    Each word is counted once per comment, and the growth ratio uses add-one smoothing.
    """
    timestamp = F.col("api_timestamp")
    recent_count = F.col("n_recent")
    earlier_count = F.col("n_earlier")
    in_periods = comments.filter((timestamp >= now - 2 * period) & (timestamp < now))
    bodies = clean_text_column(
        in_periods.select(
            "subreddit", (timestamp >= now - period).alias("is_recent"), "body"
        ),
        "body",
    )
    trending = (
        words(bodies, stop_words, once_per_text=True)
        .groupBy("subreddit", "word")
        .agg(
            F.count_if("is_recent").alias("n_recent"),
            F.count_if(~F.col("is_recent")).alias("n_earlier"),
        )
        .filter(recent_count > earlier_count)
        .withColumn("growth", (recent_count + 1) / (earlier_count + 1))
    )
    return top_n_per_group(trending, n, [F.desc("growth"), "word"], per=["subreddit"])


def find_collocations(
    cleaned_df: DataFrame, stop_words: StopWords, min_count: int = 5
) -> DataFrame:
    """Compute pointwise mutual information (PMI), in bits, for bigrams with at least ``min_count`` occurrences."""
    count = F.col("n_occurrences")
    bigram_words = split_on_spaces("ngram")
    bigram_counts = (
        ngrams(cleaned_df, stop_words)
        .groupBy("ngram")
        .agg(F.count("*").alias("n_occurrences"))
    )
    bigrams, totals = materialize_and_measure(
        bigram_counts.select(
            bigram_words[0].alias("first_word"),
            bigram_words[1].alias("second_word"),
            count,
        ),
        n=F.sum(count),
    )
    unpivoted = bigrams.unpivot(
        "n_occurrences", ["first_word", "second_word"], "side", "word"
    )
    marginals, marginal_metrics = materialize_and_measure(
        unpivoted.groupBy("side", "word").agg(F.sum(count)), n=F.count("*")
    )
    frequent_bigrams = bigrams.filter(count >= min_count)
    for side in ("first_word", "second_word"):
        marginal = (
            marginals.filter(F.col("side") == side).drop("side").toDF(side, f"n_{side}")
        )
        frequent_bigrams = frequent_bigrams.join(
            broadcast_if_small(marginal, marginal_metrics["n"]), side
        )
    pmi = F.log2(
        count / F.col("n_first_word") * F.lit(totals["n"]) / F.col("n_second_word")
    )
    return frequent_bigrams.select("first_word", "second_word", count, pmi.alias("pmi"))
