"""DuckDB reference SQL for the sentiment time series queries."""

from __future__ import annotations

from forumpulse.plans.sentiment_sql import COMMENT_AVERAGES, POST_AVERAGES
from forumpulse.plans.sql_parts import IN_DASHBOARD_RANGE, rolling_window

POST_PANEL, COMMENT_PANEL = (
    f"""SELECT subreddit, sentiment_score_avg::DOUBLE AS sentiment_score_avg, ingest_timestamp
    FROM ({averages_sql}) WHERE {IN_DASHBOARD_RANGE}"""
    for averages_sql in (POST_AVERAGES, COMMENT_AVERAGES)
)

HOURLY_COMMENT_PANEL = f"""
    SELECT subreddit, hour_start, count(value) AS n_points, min(value) AS min_avg, max(value) AS max_avg,
        max_by(value, ingest_timestamp) AS last_avg
    FROM (
        SELECT subreddit, TIMESTAMPTZ '2023-06-10 00:00:00+00' + to_hours(unnest(range(480))) AS hour_start
        FROM tracked_forums
    ) LEFT JOIN (
        SELECT *, sentiment_score_avg AS value, date_trunc('hour', ingest_timestamp) AS hour_start
        FROM ({COMMENT_PANEL}) WHERE sentiment_score_avg IS NOT NULL
    ) USING (subreddit, hour_start)
    GROUP BY subreddit, hour_start"""

TEN_MINUTE_MEANS = f"SELECT *, avg(sentiment_score_title) OVER {rolling_window(600)} AS score_rolling_average FROM post_scores"

ALIGNED_SERIES = f"""
    SELECT p.subreddit, p.ingest_timestamp, p.sentiment_score_avg AS post_avg,
        c.ingest_timestamp AS comment_timestamp, c.sentiment_score_avg AS comment_avg
    FROM ({POST_AVERAGES}) p
    ASOF LEFT JOIN (SELECT * FROM ({COMMENT_AVERAGES}) WHERE sentiment_score_avg IS NOT NULL) c
        ON p.subreddit = c.subreddit AND p.ingest_timestamp >= c.ingest_timestamp"""

CALENDAR_TOTALS = """
    SELECT subreddit, period, count(*) AS n_scores, count(*) FILTER (score > 0) AS n_positive,
        count(*) FILTER (score < 0) AS n_negative, avg(score) AS mean_score
    FROM (
        SELECT subreddit, score, unnest([day, day[:7], day[:4], 'all']) AS period
        FROM (
            SELECT subreddit, sentiment_score_title AS score, strftime(api_timestamp, '%Y-%m-%d') AS day
            FROM comment_scores WHERE sentiment_score_title IS NOT NULL))
    GROUP BY GROUPING SETS ((subreddit, period), (period))"""

NEGATIVE_EPISODES = f"""
    SELECT subreddit, min(ingest_timestamp) AS started_at, max(ingest_timestamp) AS ended_at, count(*) AS n_points,
        min(sentiment_score_avg) AS lowest_avg, last(next_time ORDER BY ingest_timestamp) AS recovered_at
    FROM (
        SELECT *, count(*) FILTER (sentiment_score_avg >= 0) OVER forum AS episode,
            lead(ingest_timestamp) OVER forum AS next_time
        FROM ({COMMENT_AVERAGES}) WHERE sentiment_score_avg IS NOT NULL
        WINDOW forum AS (PARTITION BY subreddit ORDER BY ingest_timestamp))
    WHERE sentiment_score_avg < 0
    GROUP BY subreddit, episode"""

DAILY_Z_SCORES = """
    SELECT *, (count(*) OVER baseline)::INT AS n_baseline, avg(day_mean) OVER baseline AS baseline_mean,
        CASE WHEN stddev_samp(day_mean) OVER baseline >= 1e-6
            THEN (day_mean - avg(day_mean) OVER baseline) / stddev_samp(day_mean) OVER baseline END AS z_score
    FROM (
        SELECT subreddit, api_timestamp::DATE AS day, count(*) AS n_scores, avg(sentiment_score_title) AS day_mean
        FROM comment_scores WHERE sentiment_score_title IS NOT NULL GROUP BY ALL)
    WINDOW baseline AS (
        PARTITION BY subreddit ORDER BY day RANGE BETWEEN INTERVAL 20 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
