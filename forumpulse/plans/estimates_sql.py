"""DuckDB reference SQL for the exact values used to validate the approximate queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import bigrams, clean_items

ACTIVE_AUTHORS = """
    SELECT subreddit, period, count(*) AS n_rows, count(DISTINCT author) AS n_authors
    FROM (
        SELECT subreddit, author, unnest([strftime(api_timestamp, '%Y-%m'), 'all']) AS period
        FROM (SELECT * FROM forum_posts UNION ALL BY NAME SELECT * FROM forum_comments))
    WHERE author IS NOT NULL GROUP BY ALL"""

MEASURE_VALUES = """
    SELECT subreddit, measure, unnest([25, 50, 75]) AS percent, list(value) AS all_values
    FROM (
        UNPIVOT (SELECT subreddit, score, num_comments, length(selftext) AS selftext_length FROM forum_posts)
        ON score, num_comments, selftext_length INTO NAME measure VALUE value)
    GROUP BY subreddit, measure"""

_CLEAN_BODIES = f"SELECT uuid, clean_text FROM ({clean_items('comment')})"

COMMENT_BIGRAM_COUNTS = f"""
    SELECT first_word || ' ' || second_word AS bigram, count(*) AS n FROM ({bigrams(_CLEAN_BODIES)}) GROUP BY ALL"""

SCORES_PER_FORUM = """
    SELECT subreddit, list(sentiment_score_title) AS scores
    FROM comment_scores WHERE sentiment_score_title IS NOT NULL GROUP BY ALL"""

DRAWABLE_POSTS = """
    SELECT uuid, subreddit, score, num_comments FROM forum_posts WHERE score IS NOT NULL AND num_comments IS NOT NULL"""
