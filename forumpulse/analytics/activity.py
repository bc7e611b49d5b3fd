"""Post volume by forum and time period, and engagement metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.numbers import clip
from forumpulse.functions.times import (
    HOUR,
    truncate_to_hour,
    time_bucket,
    utc_date,
    utc_hour,
)
from forumpulse.kinds import ContentKind
from forumpulse.operators.distributions import Grid, kernel_density
from forumpulse.operators.ranking import number_rows

METRIC_COLUMNS = ("score", "num_comments")

# Density chart settings: a 1,020-point grid from -2 to 99.9, and the kernel bandwidth.
DENSITY_GRID = Grid(start=-2, per_unit=10, n_points=1020)
DENSITY_BANDWIDTH = 0.4


def count_posts_per_forum(posts: DataFrame) -> DataFrame:
    """Count posts per forum, sorted by descending count."""
    return (
        posts.groupBy("subreddit")
        .agg(F.count("*").alias("n_posts"))
        .orderBy(F.desc("n_posts"), "subreddit")
    )


def count_posts_per_period(posts: DataFrame) -> DataFrame:
    """Count posts by UTC year, month, day of month, day of week (1 is Sunday) and hour."""
    date = utc_date("hour_start")
    periods = {
        "year": F.year(date),
        "month": F.month(date),
        "day_month": F.dayofmonth(date),
        "day_week": F.dayofweek(date),
        "hour": utc_hour("hour_start"),
    }
    return (
        posts.groupBy(truncate_to_hour("api_timestamp").alias("hour_start"))
        .count()
        .withColumns(periods)
        .unpivot("count", list(periods), "period", "period_value")
        .groupBy("period", "period_value")
        .agg(F.sum("count").alias("n_posts"))
    )


def estimate_metric_density(
    items: DataFrame,
    metric_cols: Sequence[str] = METRIC_COLUMNS,
    grid: Grid = DENSITY_GRID,
    bandwidth: float = DENSITY_BANDWIDTH,
) -> DataFrame:
    """Compute a kernel density estimate for each numeric column in ``metric_cols``."""
    unpivoted = items.unpivot([], list(metric_cols), "measure", "value")
    return kernel_density(
        unpivoted, per="measure", value="value", grid=grid, bandwidth=bandwidth
    ).drop("n_values")


def engagement_pairs(
    posts: DataFrame, x_col: str = "score", y_col: str = "num_comments"
) -> DataFrame:
    """Count posts per distinct pair of values in two columns, for a scatter plot without sampling."""
    return (
        posts.dropna(subset=[x_col, y_col])
        .groupBy(x_col, y_col)
        .agg(F.count("*").alias("n_posts"))
    )


def compute_sentiment_correlation(
    posts: DataFrame, post_scores: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of title sentiment with vote score and comment count, per forum.

    The correlation is null if either variable is constant.
    """
    scores = post_scores.select(
        F.col("post_uid").alias("uuid"),
        F.col("sentiment_score_title").alias("sentiment"),
    )
    pairs = posts.join(scores, "uuid").unpivot(
        ["subreddit", "sentiment"], list(METRIC_COLUMNS), "measure", "value"
    )
    has_variance = (F.min("sentiment") < F.max("sentiment")) & (
        F.min("value") < F.max("value")
    )
    pearson = F.try_divide(
        F.covar_pop("sentiment", "value"),
        F.stddev_pop("sentiment") * F.stddev_pop("value"),
    )
    return (
        pairs.dropna(subset=["sentiment", "value"])
        .groupBy("subreddit", "measure")
        .agg(
            F.count("*").alias("n_posts"),
            F.when(has_variance, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )


def get_latest_listing(kind: ContentKind, items: DataFrame) -> DataFrame:
    """Return the latest ``kind.listing_size`` rows per forum, with a 1-based rank in ``place``."""
    latest_items = number_rows(
        items.select("subreddit", "uuid", "id", "api_timestamp"),
        per="subreddit",
        order=F.desc("api_timestamp"),
        chunk=-time_bucket("api_timestamp", HOUR),
        into="place",
        limit=kind.listing_size,
    )
    return latest_items.select(
        "subreddit", F.col("place").cast("int"), "uuid", "id", "api_timestamp"
    )
