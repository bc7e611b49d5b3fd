"""DuckDB reference queries for the final output of streams that have no batch equivalent."""

from __future__ import annotations

from forumpulse.plans.ingest_sql import LANDED_COMMENTS, LANDED_POSTS
from forumpulse.plans.sql_parts import (
    accepted,
    with_rolling_average,
    clean_items,
    pulled,
    scored,
    words,
)

LANDING_OUTCOMES = f"""
    SELECT line_no, kind,
        CASE WHEN NOT is_valid THEN 'invalid' WHEN coalesce(subreddit, '') = '' THEN 'no_forum'
            WHEN subreddit NOT IN (SELECT subreddit FROM tracked_forums) THEN 'untracked_forum'
            WHEN api_timestamp IS NULL THEN 'bad_time' ELSE 'accepted' END AS outcome,
        id, subreddit, api_timestamp
    FROM (({LANDED_POSTS}) UNION ALL BY NAME ({LANDED_COMMENTS})) JOIN landed_lines USING (line_no)"""

_FINAL_BODIES = f"""
    SELECT max(record_no) AS uuid, subreddit, api_timestamp, max_by(body, record_no) AS body
    FROM ({accepted(pulled("comment"))}) WHERE body IS NOT NULL GROUP BY subreddit, api_timestamp"""

PULLED_SCORES_WITH_AVERAGES = with_rolling_average(
    f"""(SELECT subreddit, api_timestamp, sentiment_score AS sentiment_score_title
    FROM ({scored(clean_items("comment", _FINAL_BODIES))}))"""
)

SLIDING_WINDOWS = """
    SELECT subreddit, window_start, window_start + INTERVAL 5 HOUR AS window_end, count(*) AS n_scores,
        avg(sentiment_score_title) AS mean_score
    FROM (
        SELECT *, date_trunc('hour', api_timestamp) - to_hours(unnest(range(5))) AS window_start
        FROM comment_scores WHERE sentiment_score_title IS NOT NULL)
    GROUP BY subreddit, window_start"""

HOURLY_ACTIVITY = f"""
    SELECT subreddit, date_trunc('hour', api_timestamp) AS hour_start, count(*) AS n_records,
        count(DISTINCT id) AS n_comments
    FROM ({accepted(pulled("comment"))}) GROUP BY ALL"""

TITLE_WORDS_PER_FORUM = f"""
    SELECT subreddit, word, count(*) AS n_occurrences, min(api_timestamp) AS first_seen,
        max(api_timestamp) AS last_seen
    FROM ({words(clean_items("post"))}) GROUP BY ALL"""

EARLY_REPLIES = """
    SELECT p.uuid AS post_uuid, c.uuid AS comment_uuid, p.subreddit,
        (epoch_us(c.api_timestamp) - epoch_us(p.api_timestamp)) / 1e6 AS delay_seconds
    FROM forum_posts p JOIN forum_comments c ON c.subreddit = p.subreddit AND c.submission_id = p.id
    WHERE delay_seconds BETWEEN 0 AND 18000"""

THREAD_BURSTS = f"""
    SELECT subreddit, submission_id, min(api_timestamp) AS started_at, max(api_timestamp) AS ended_at,
        count(*) AS n_comments, avg(sentiment_score) AS mean_sentiment
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY subreddit, submission_id ORDER BY api_timestamp) AS burst
        FROM (
            SELECT *, api_timestamp - lag(api_timestamp)
                OVER (PARTITION BY subreddit, submission_id ORDER BY api_timestamp) AS pause
            FROM forum_comments WHERE submission_id IS NOT NULL)
    ) LEFT JOIN (SELECT uuid, sentiment_score FROM ({scored(clean_items("comment"))})) USING (uuid)
    GROUP BY subreddit, submission_id, burst"""
