"""DuckDB reference SQL for the thread and author queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import union_kinds, clean_items, contributions, scored


def _with_scores(kind: str) -> str:
    scores_sql = f"SELECT uuid, sentiment_score FROM ({scored(clean_items(kind))})"
    return f"(SELECT * FROM forum_{kind}s LEFT JOIN ({scores_sql}) USING (uuid))"


_OPENING_POSTS = """(SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY api_timestamp) = 1)"""

_MEMBERS = """(SELECT subreddit, author FROM forum_posts WHERE author IS NOT NULL
    UNION SELECT subreddit, author FROM forum_comments WHERE author IS NOT NULL)"""

REPLIES = f"""
    SELECT c.subreddit, c.author AS source, p.author AS target
    FROM forum_comments c JOIN {_OPENING_POSTS} p ON c.subreddit = p.subreddit AND c.submission_id = p.id
    WHERE c.author <> p.author"""

THREAD_SENTIMENT = f"""
    SELECT p.subreddit, p.api_timestamp, p.sentiment_score AS title_score, count(c.uuid) AS n_comments,
        avg(c.sentiment_score) AS comment_mean, count(*) FILTER (c.sentiment_score < 0) AS n_negative,
        (epoch_us(min(c.api_timestamp)) - epoch_us(p.api_timestamp)) / 1e6 AS first_reply_seconds
    FROM {_with_scores("post")} p
    LEFT JOIN {_OPENING_POSTS} o ON o.uuid = p.uuid
    LEFT JOIN {_with_scores("comment")} c ON c.subreddit = o.subreddit AND c.submission_id = o.id
    GROUP BY p.subreddit, p.api_timestamp, p.sentiment_score"""

SENTIMENT_BY_WORD = f"""
    SELECT subreddit, word, count(*) AS n_uses, count(DISTINCT uuid) AS n_comments,
        count(*) FILTER (negated) AS n_negated, sum(contribution) AS total_contribution
    FROM ({contributions(f"({clean_items('comment')})")}) JOIN forum_comments USING (uuid)
    GROUP BY subreddit, word"""

_AUTHORED = union_kinds(
    lambda kind: f"""SELECT author, subreddit, api_timestamp, sentiment_score
    FROM {_with_scores(kind)} WHERE author IS NOT NULL"""
)

AUTHOR_PROFILES = f"""
    SELECT author, count(*) FILTER (kind = 'post') AS n_posts, count(*) FILTER (kind = 'comment') AS n_comments,
        count(DISTINCT subreddit) AS n_forums, first(subreddit ORDER BY n_in_forum DESC, subreddit) AS home_forum,
        min(api_timestamp) AS first_seen, max(api_timestamp) AS last_seen, avg(sentiment_score) AS mean_sentiment
    FROM (SELECT *, count(*) OVER (PARTITION BY author, subreddit) AS n_in_forum FROM ({_AUTHORED}))
    GROUP BY author"""

AUDIENCE_OVERLAP = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY subreddit) AS n FROM {_MEMBERS})
    SELECT a.subreddit AS forum_a, b.subreddit AS forum_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
    GROUP BY a.subreddit, b.subreddit, a.n, b.n"""

REPLY_CIRCLES = f"""
    WITH RECURSIVE links AS (({REPLIES}) UNION SELECT subreddit, target, source FROM ({REPLIES})),
    reached AS (
        SELECT subreddit, author, author AS origin FROM {_MEMBERS}
        UNION
        SELECT r.subreddit, target, origin
        FROM reached r JOIN links l ON r.subreddit = l.subreddit AND author = source
        WHERE origin < target)
    SELECT subreddit, author, min(origin) AS circle,
        count(*) OVER (PARTITION BY subreddit, min(origin)) AS circle_size
    FROM reached GROUP BY subreddit, author"""
