"""DuckDB reference SQL for the exploratory queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import (
    STOP_LIST,
    union_kinds,
    clean_items,
    cleaned,
    text_without_stop_words,
    number,
    scored,
)
from forumpulse.plans.text_sql import BIGRAM_COUNTS, TOP_TITLE_TOKENS, WORD_COUNTS

POSTS_PER_FORUM = (
    "SELECT subreddit, count(*) AS n_posts FROM forum_posts GROUP BY subreddit"
)

POSTS_PER_PERIOD = """
    SELECT period, period_value::INT AS period_value, count(*) AS n_posts
    FROM (
        SELECT unnest(['year', 'month', 'day_month', 'day_week', 'hour']) AS period,
            unnest([year(t), month(t), day(t), dayofweek(t) + 1, hour(t)]) AS period_value
        FROM (SELECT api_timestamp AS t FROM forum_posts))
    GROUP BY ALL"""

MEASURE_DENSITIES = """
    SELECT measure, point_no::INT AS point_no, x,
        avg(exp(-pow((x - value) / 0.4, 2) / 2)) / (0.4 * sqrt(2 * pi())) AS density
    FROM (UNPIVOT (SELECT score, num_comments FROM forum_posts) ON score, num_comments INTO NAME measure VALUE value),
        (SELECT range AS point_no, (range - 20) / 10 AS x FROM range(1020))
    GROUP BY ALL"""

ENGAGEMENT_PAIRS = """
    SELECT score, num_comments, count(*) AS n_posts FROM forum_posts
    WHERE score IS NOT NULL AND num_comments IS NOT NULL GROUP BY ALL"""

SENTIMENT_CORRELATIONS = """
    SELECT subreddit, measure, count(*) AS n_posts,
        if(count(DISTINCT sentiment) > 1 AND count(DISTINCT value) > 1, corr(sentiment, value), NULL) AS correlation
    FROM (
        SELECT p.subreddit, sentiment_score_title AS sentiment, unnest(['score', 'num_comments']) AS measure,
            unnest([score, num_comments]) AS value
        FROM forum_posts p JOIN post_scores ON uuid = post_uid)
    WHERE sentiment IS NOT NULL AND value IS NOT NULL
    GROUP BY subreddit, measure"""

NEWEST_ROWS = union_kinds(lambda kind: f"""
    SELECT subreddit, (row_number() OVER (PARTITION BY subreddit ORDER BY api_timestamp DESC))::INT AS place,
        uuid, id, api_timestamp
    FROM forum_{kind}s QUALIFY place <= {2000 if kind == "post" else 10000}""")

_SCORED_TITLES = scored(
    f"""SELECT uuid, subreddit, api_timestamp, t.clean_text AS whole, {text_without_stop_words("t.clean_text")} AS clean_text
    FROM ({clean_items("post")}) t, {STOP_LIST}"""
)

TITLE_RANKING = f"""
    SELECT subreddit, api_timestamp, whole AS clean_text, sentiment_score,
        rank() OVER (ORDER BY sentiment_score) AS score_rank
    FROM ({_SCORED_TITLES})"""

MOST_POSITIVE_TITLES = f"""
    SELECT (row_number() OVER (ORDER BY sentiment_score DESC, api_timestamp DESC, subreddit))::INT AS place,
        subreddit, api_timestamp, whole AS clean_text, sentiment_score
    FROM ({_SCORED_TITLES}) QUALIFY place <= 5"""

FORUM_MEANS = f"""
    SELECT subreddit, count(*) AS n_titles, avg(sentiment_score) AS sentiment_score_avg
    FROM ({_SCORED_TITLES}) GROUP BY subreddit"""

ARCHIVE_SCORE_PROFILE = f"""
    SELECT count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
        max(v) AS max_value
    FROM (SELECT {number("score")} AS v FROM post_archive)"""

ARCHIVE_TEXT_PROFILE = """
    SELECT coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
        first(post ORDER BY n DESC, post) AS top_value, max(n) AS top_count
    FROM (SELECT post, count(*) AS n FROM post_archive WHERE post <> '' GROUP BY post)"""

BAR_CHARTS = f"""
    SELECT 'forum' AS section, subreddit AS label, n_posts::DOUBLE AS value FROM ({POSTS_PER_FORUM})
    UNION ALL SELECT period, period_value::VARCHAR, n_posts FROM ({POSTS_PER_PERIOD})
    UNION ALL SELECT 'title_tokens', word, n_occurrences FROM ({TOP_TITLE_TOKENS})
    UNION ALL SELECT field || '_words', word, n_occurrences FROM ({WORD_COUNTS})
        QUALIFY row_number() OVER (PARTITION BY field ORDER BY n_occurrences DESC, word) <= 15
    UNION ALL SELECT field || '_bigrams', ngram, n_occurrences FROM ({BIGRAM_COUNTS})
        QUALIFY row_number() OVER (PARTITION BY field ORDER BY n_occurrences DESC, ngram) <= 15
    UNION ALL SELECT 'forum_sentiment', subreddit, sentiment_score_avg FROM ({FORUM_MEANS})"""


def _sentiment_labels_sql(column: str) -> str:
    texts_sql = rf"""
        SELECT uuid, {text_without_stop_words("whole")} AS clean_text
        FROM (SELECT uuid, {cleaned(column)} AS whole FROM forum_posts WHERE {column} IS NOT NULL), {STOP_LIST}
        WHERE regexp_matches(whole, '[^\x09-\x0D\x1C-\x20]')"""
    polarity_expr = "['negative', 'neutral', 'positive'][sign(sentiment_score) + 2]"
    return f"(SELECT uuid, sentiment_score AS score, {polarity_expr} AS tone FROM ({scored(texts_sql)}))"


TONE_PAIRS = f"""
    SELECT subreddit, coalesce(titles.tone, 'none') AS title_tone, coalesce(bodies.tone, 'none') AS text_tone,
        count(*) AS n_posts, avg(titles.score) AS title_mean, avg(bodies.score) AS text_mean
    FROM forum_posts LEFT JOIN {_sentiment_labels_sql("title")} titles USING (uuid) LEFT JOIN {_sentiment_labels_sql("selftext")} bodies USING (uuid)
    GROUP BY ALL"""
