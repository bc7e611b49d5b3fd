"""Time series queries over the stored sentiment scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumpulse.analytics import series
from forumpulse.analytics.series import TimeRange
from forumpulse.functions.times import MINUTE
from forumpulse.plans.settings import DASHBOARD_RANGE
from forumpulse.sources.tables import InputTables


def dashboard_post_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_RANGE.start,
    end: datetime = DASHBOARD_RANGE.end,
) -> DataFrame:
    """Build the dashboard's post panel: rolling sentiment per forum between ``start`` and ``end``."""
    return _build_panel(
        InputTables(spark, data_dir)["post_scores"], TimeRange(start, end)
    )


def dashboard_comment_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_RANGE.start,
    end: datetime = DASHBOARD_RANGE.end,
) -> DataFrame:
    """Build the dashboard's comment panel: rolling sentiment per forum between ``start`` and ``end``."""
    return _build_panel(
        InputTables(spark, data_dir)["comment_scores"], TimeRange(start, end)
    )


def dashboard_hourly_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_RANGE.start,
    end: datetime = DASHBOARD_RANGE.end,
) -> DataFrame:
    """Resample the comment panel to one point per tracked forum and hour."""
    inputs = InputTables(spark, data_dir)
    time_range = TimeRange(start, end)
    averages_df = series.compute_averages_in_range(inputs["comment_scores"], time_range)
    return series.resample_hourly(averages_df, inputs["tracked_forums"], time_range)


def post_sentiment_rolling_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post score with its forum's mean over a trailing ten-minute window."""
    rolling_df = series.with_rolling_sentiment(
        InputTables(spark, data_dir)["post_scores"], 10 * MINUTE
    )
    return rolling_df.withColumnRenamed("frame_mean", "score_rolling_average")


def align_post_and_comment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each post average to its forum's latest comment average at or before that timestamp."""
    inputs = InputTables(spark, data_dir)
    post_averages_df, comment_averages_df = (
        series.compute_rolling_averages(inputs[name])
        for name in ("post_scores", "comment_scores")
    )
    return series.align_series_asof(post_averages_df, comment_averages_df)


def sentiment_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up comment sentiment by day, month, year and all time, per forum and across forums."""
    return series.compute_calendar_rollup(
        InputTables(spark, data_dir)["comment_scores"]
    )


def negative_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a forum's rolling comment sentiment stayed below zero."""
    return series.find_negative_episodes(InputTables(spark, data_dir)["comment_scores"])


def unusual_sentiment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each forum's daily comment sentiment against its previous 20 days."""
    return series.compute_daily_z_scores(InputTables(spark, data_dir)["comment_scores"])


def _build_panel(scores: DataFrame, time_range: TimeRange) -> DataFrame:
    return series.build_panel_series(
        series.compute_averages_in_range(scores, time_range), time_range
    )
