"""Approximate statistics with documented error, for tables where exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.analytics.activity import METRIC_COLUMNS
from forumpulse.analytics.series import SCORE_COLUMN
from forumpulse.functions.times import format_month, utc_date
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.distributions import Grid, kernel_density
from forumpulse.operators.heavy_hitters import frequent_values
from forumpulse.operators.ranking import sample_per_group
from forumpulse.operators.words import StopWords, ngrams

SENTIMENT_GRID = Grid(start=-1, per_unit=100, n_points=201)


def estimate_active_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate distinct authors per forum, by UTC month and over all time, with a standard error of 0.8%.

    Builds one HyperLogLog sketch with 2^14 registers per month and unions them for the all-time estimate.
    """
    columns = ["subreddit", "api_timestamp", "author"]
    author_activity = (
        posts.select(columns)
        .unionByName(comments.select(columns))
        .filter(F.col("author").isNotNull())
    )
    # Hash the author name because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), 14)
    return (
        author_activity.groupBy(
            "subreddit", F.trunc(utc_date("api_timestamp"), "month").alias("month")
        )
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumn("period", F.explode(F.array(format_month("month"), F.lit("all"))))
        .groupBy("subreddit", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_authors"),
        )
    )


def estimate_post_percentiles(
    posts: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate per-forum percentiles of score, comment count and text length, with at most 0.1% rank error."""
    unpivoted = posts.withColumn("selftext_length", F.length("selftext")).unpivot(
        "subreddit", [*METRIC_COLUMNS, "selftext_length"], "measure", "value"
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 1_000
    )
    return (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy("subreddit", "measure")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .select(
            "subreddit",
            "measure",
            "percent",
            "n_values",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def estimate_frequent_bigrams(
    comments: DataFrame, stop_words: StopWords, min_share: float = 0.0005
) -> DataFrame:
    """Find bigrams with relative frequency of at least ``min_share``, overestimating by at most ``min_share / 10``."""
    bigrams = ngrams(
        clean_text_column(comments.select("body"), "body"), stop_words
    ).toDF("bigram")
    return frequent_values(
        bigrams, "bigram", min_share=min_share, max_error=min_share / 10
    )


def estimate_sentiment_density(scores: DataFrame, bandwidth: float = 0.05) -> DataFrame:
    """Compute a kernel density estimate of each forum's scores, accurate to about 0.5% of the peak.

    Scores are quantized to 1/100 of the bandwidth to bound their cardinality.
    """
    step = bandwidth / 100
    quantized = scores.select(
        "subreddit", (F.rint(F.col(SCORE_COLUMN) / step) * step).alias("score")
    )
    densities = kernel_density(
        quantized,
        per="subreddit",
        value="score",
        grid=SENTIMENT_GRID,
        bandwidth=bandwidth,
    )
    return densities.withColumnRenamed("n_values", "n_scores")


def sample_scatter_points(
    posts: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Reproducibly sample ``sample_size`` posts with non-null metrics per forum, with sampling weights."""
    valid_posts = posts.select("uuid", "subreddit", *METRIC_COLUMNS).dropna(
        subset=METRIC_COLUMNS
    )
    return sample_per_group(
        valid_posts, sample_size, per="subreddit", identity="uuid", seed=seed
    )
