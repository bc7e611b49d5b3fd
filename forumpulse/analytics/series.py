"""Sentiment time series computed from a score table."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import (
    DAY,
    HOUR,
    truncate_to_hour,
    format_month,
    time_bucket,
    utc_date,
)
from forumpulse.operators.joins import as_of_join, lookup_join
from forumpulse.operators.rolling import compute_rolling_means, with_rolling_mean
from forumpulse.operators.runs import merge_state_runs

SCORE_COLUMN = "sentiment_score_title"
ROLLING_WINDOW_SECONDS = 5 * HOUR
DASHBOARD_SPAN = timedelta(days=20)

_SCORE_SERIES = {"key": "subreddit", "time": "api_timestamp", "value": SCORE_COLUMN}


class TimeRange(NamedTuple):
    """A time range with exclusive bounds, both of which should be timezone-aware."""

    start: datetime
    end: datetime

    @classmethod
    def until(cls, now: datetime, span: timedelta = DASHBOARD_SPAN) -> TimeRange:
        return cls(now - span, now)


def with_rolling_sentiment(
    scores: DataFrame,
    window_seconds: int = ROLLING_WINDOW_SECONDS,
    flag: Column | None = None,
) -> DataFrame:
    """Add ``frame_mean``, the forum's mean score over the trailing ``window_seconds`` at each row."""
    return with_rolling_mean(scores, **_SCORE_SERIES, seconds=window_seconds, flag=flag)


def compute_affected_averages(new_keys: DataFrame, scores: DataFrame) -> DataFrame:
    """Return scores whose five-hour window contains any of ``new_keys``, with their ``frame_mean``.

    ``n_flagged`` counts the new keys in the window. Only scores near a new key in the same forum are averaged.
    """
    bucket = time_bucket("api_timestamp", ROLLING_WINDOW_SECONDS)
    candidate_buckets = new_keys.select(
        "subreddit", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("slot")
    ).distinct()
    candidates = lookup_join(
        scores.withColumn("slot", bucket),
        candidate_buckets,
        ["subreddit", "slot"],
        "left_semi",
    ).drop("slot")
    # Union the new keys in as marker rows with null scores, so windows count them without affecting the mean.
    markers = new_keys.distinct().withColumn("is_marker", F.lit(True))
    windowed = with_rolling_sentiment(
        candidates.unionByName(markers, allowMissingColumns=True),
        flag=F.col("is_marker"),
    )
    return windowed.filter(F.isnull("is_marker") & (F.col("n_flagged") > 0)).drop(
        "is_marker"
    )


def compute_rolling_averages(scores: DataFrame) -> DataFrame:
    """Compute the five-hour rolling mean at each score, in the averages table schema without the uuid."""
    return with_rolling_sentiment(scores).select(
        "subreddit",
        F.col("api_timestamp").alias("ingest_timestamp"),
        F.col("frame_mean").cast("float").alias("sentiment_score_avg"),
    )


def compute_averages_in_range(scores: DataFrame, time_range: TimeRange) -> DataFrame:
    """Compute rolling averages within ``time_range``, reading only the scores their windows can include."""
    # Window frames have one-second granularity, so pad both bounds by a second.
    lower_bound = time_range.start - timedelta(seconds=ROLLING_WINDOW_SECONDS + 1)
    upper_bound = time_range.end + timedelta(seconds=1)
    return compute_rolling_averages(
        scores.filter(F.col("api_timestamp").between(lower_bound, upper_bound))
    ).filter(_is_in_time_range(time_range))


def build_panel_series(averages: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the data points for a dashboard panel, sorted by forum and timestamp."""
    value = F.col("sentiment_score_avg").cast("double")
    points = averages.filter(_is_in_time_range(time_range)).select(
        "subreddit", value, "ingest_timestamp"
    )
    return points.orderBy("subreddit", "ingest_timestamp")


def resample_hourly(
    averages: DataFrame, forums: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Downsample a panel to one row per listed forum and hour, with the count, min, max and last value.

    Hours with no data are included with null values so that charts show the gaps.
    """
    value = F.col("sentiment_score_avg").cast("double")
    hourly_stats = (
        averages.filter(_is_in_time_range(time_range) & value.isNotNull())
        .groupBy("subreddit", truncate_to_hour("ingest_timestamp").alias("hour_start"))
        .agg(
            F.count("*").alias("n_points"),
            F.min(value).alias("min_avg"),
            F.max(value).alias("max_avg"),
            F.max_by(value, "ingest_timestamp").alias("last_avg"),
        )
    )
    hour_buckets = F.sequence(
        time_bucket(F.lit(time_range.start), HOUR),
        time_bucket(F.lit(time_range.end), HOUR),
    )
    time_spine = (
        forums.select("subreddit", F.explode(hour_buckets).alias("hour"))
        .select(
            "subreddit", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
        )
        .filter(F.col("hour_start") < time_range.end)
    )
    return time_spine.join(hourly_stats, ["subreddit", "hour_start"], "left").fillna(
        0, ["n_points"]
    )


def align_series_asof(
    post_averages: DataFrame, comment_averages: DataFrame
) -> DataFrame:
    """As-of join each post average to its forum's latest non-null comment average, with no lookback limit."""
    average = F.col("sentiment_score_avg")
    posts = post_averages.select(
        "subreddit", "ingest_timestamp", average.alias("post_avg")
    )
    comments = comment_averages.filter(average.isNotNull()).select(
        "subreddit",
        F.col("ingest_timestamp").alias("comment_timestamp"),
        average.alias("comment_avg"),
    )
    return as_of_join(
        posts,
        comments,
        key="subreddit",
        left_time="ingest_timestamp",
        right_time="comment_timestamp",
    )


def find_negative_episodes(scores: DataFrame) -> DataFrame:
    """Find contiguous periods in which a forum's rolling average was negative, with their recovery times.

    Scores within the same second have the same average, so runs are detected on per-second aggregates.
    """
    average = F.col("frame_mean").cast("float")
    per_second_means = compute_rolling_means(
        scores, **_SCORE_SERIES, seconds=ROLLING_WINDOW_SECONDS
    ).filter(average.isNotNull())
    spans = per_second_means.select(
        "subreddit",
        (average < 0).alias("is_negative"),
        F.col("first_time").alias("first"),
        F.col("last_time").alias("last"),
        F.col("n_rows").alias("n_points"),
        average.alias("lowest_avg"),
    )
    runs = merge_state_runs(
        spans,
        key="subreddit",
        state=["is_negative"],
        chunk=time_bucket("first", DAY),
        measures={"n_points": F.sum, "lowest_avg": F.min},
    )
    return runs.filter("is_negative").select(
        "subreddit",
        F.col("first").alias("started_at"),
        F.col("last").alias("ended_at"),
        "n_points",
        "lowest_avg",
        F.col("next_first").alias("recovered_at"),
    )


def compute_calendar_rollup(scores: DataFrame) -> DataFrame:
    """Roll up counts and mean score by UTC day, month, year and all time, per forum and overall (null forum)."""
    day = F.col("day")
    periods = F.array(
        day.cast("string"), format_month(day), F.date_format(day, "yyyy"), F.lit("all")
    )
    return (
        _compute_daily_totals(scores)
        .withColumn("period", F.explode(periods))
        .groupingSets([["subreddit", "period"], ["period"]], "subreddit", "period")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_scores", "n_positive", "n_negative")
            ),
            (F.sum("total") / F.sum("n_scores")).alias("mean_score"),
        )
    )


def compute_daily_z_scores(
    scores: DataFrame, baseline_days: int = 20, min_stddev: float = 1e-6
) -> DataFrame:
    """Compute the z-score of each forum's daily mean against the preceding ``baseline_days`` calendar days.

    The z-score is null if the baseline has fewer than two daily means or a standard deviation below ``min_stddev``.
    """
    baseline_window = (
        Window.partitionBy("subreddit")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_means = _compute_daily_totals(scores).select(
        "subreddit",
        "day",
        "n_scores",
        (F.col("total") / F.col("n_scores")).alias("day_mean"),
    )
    with_baseline = daily_means.withColumns(
        {
            "n_baseline": F.count("*").over(baseline_window).cast("int"),
            "baseline_mean": F.avg("day_mean").over(baseline_window),
            "deviation": F.stddev_samp("day_mean").over(baseline_window),
        }
    )
    stddev = F.col("deviation")
    z_score = F.when(
        stddev >= min_stddev, (F.col("day_mean") - F.col("baseline_mean")) / stddev
    )
    return with_baseline.withColumn("z_score", z_score).drop("deviation")


def _compute_daily_totals(scores: DataFrame) -> DataFrame:
    score = F.col(SCORE_COLUMN)
    return (
        scores.filter(score.isNotNull())
        .groupBy("subreddit", utc_date("api_timestamp").alias("day"))
        .agg(
            F.count("*").alias("n_scores"),
            F.count_if(score > 0).alias("n_positive"),
            F.count_if(score < 0).alias("n_negative"),
            F.sum(score).alias("total"),
        )
    )


def _is_in_time_range(time_range: TimeRange) -> Column:
    return (F.col("ingest_timestamp") > time_range.start) & (
        F.col("ingest_timestamp") < time_range.end
    )
