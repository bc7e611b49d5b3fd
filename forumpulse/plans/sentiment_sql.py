"""DuckDB reference SQL for the sentiment scoring and rolling average queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import (
    IN_DASHBOARD_RANGE,
    accepted,
    with_rolling_average,
    union_kinds,
    clean_items,
    rolling_window,
    pulled,
    scored,
    upserted,
)


def _updated_scores(kind: str, items_sql: str | None = None) -> str:
    unscored_sql = f"SELECT * FROM {items_sql or f'forum_{kind}s'} WHERE uuid NOT IN (SELECT {kind}_uid FROM {kind}_scores)"
    return f"""(
        SELECT * FROM (
            SELECT *, false AS is_new FROM {kind}_scores
            UNION ALL
            SELECT uuid, subreddit, api_timestamp, sentiment_score, true FROM ({scored(clean_items(kind, unscored_sql))}))
        QUALIFY row_number() OVER (PARTITION BY subreddit, api_timestamp ORDER BY is_new DESC) = 1)"""


def _ingested(kind: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(uuid, concat('new ', subreddit, ' ', api_timestamp)) AS uuid)
        FROM ({upserted(kind, accepted(pulled(kind)))}))"""


COMMENT_SENTIMENT = (
    f"SELECT uuid, sentiment_score FROM ({scored(clean_items('comment'))})"
)

UPDATED_POST_SCORES = f"SELECT * EXCLUDE (is_new) FROM {_updated_scores('post')}"
UPDATED_COMMENT_SCORES = f"SELECT * EXCLUDE (is_new) FROM {_updated_scores('comment')}"

POST_AVERAGES = (
    f"SELECT * EXCLUDE (sentiment_score) FROM ({with_rolling_average('post_scores')})"
)
COMMENT_AVERAGES = f"SELECT * EXCLUDE (sentiment_score) FROM ({with_rolling_average('comment_scores')})"

UPDATED_SCORES_WITH_AVERAGES = union_kinds(
    lambda kind: with_rolling_average(_updated_scores(kind))
)

REFRESHED_AVERAGES = f"""
    SELECT subreddit, ingest_timestamp, n_new, sentiment_score_avg AS old_avg, new_avg
    FROM (
        SELECT subreddit, api_timestamp AS ingest_timestamp, count(*) FILTER (is_new) OVER hours AS n_new,
            (avg(sentiment_score_title) OVER hours)::FLOAT AS new_avg
        FROM {_updated_scores("comment")} WINDOW hours AS {rolling_window()}
    ) LEFT JOIN ({COMMENT_AVERAGES}) USING (subreddit, ingest_timestamp)
    WHERE n_new > 0"""

RESCORING_CHANGES = f"""
    SELECT subreddit, count(*) AS n_scored, avg(new) AS new_mean, count(old) AS n_compared,
        avg(abs(new - old)) AS mean_abs_change, count(*) FILTER (sign(new) * sign(old) < 0) AS n_flipped
    FROM (
        SELECT subreddit, sentiment_score::DOUBLE AS new, sentiment_score_title::DOUBLE AS old
        FROM ({scored(clean_items("post"))}) LEFT JOIN post_scores USING (subreddit, api_timestamp))
    GROUP BY subreddit"""

PANELS_AFTER_PULLS = union_kinds(lambda kind: f"""
    SELECT subreddit, ingest_timestamp, sentiment_score_avg::DOUBLE AS sentiment_score_avg
    FROM ({with_rolling_average(_updated_scores(kind, _ingested(kind)))})
    WHERE {IN_DASHBOARD_RANGE}""")

REPAIRED_ROWS = union_kinds(lambda kind: f"""
    WITH kept AS (
        SELECT * FROM forum_{kind}s
        QUALIFY id IS NULL OR api_timestamp = min(api_timestamp) OVER (PARTITION BY subreddit, id)
    ), states AS (
        SELECT uuid, kept.subreddit, kept.api_timestamp,
            CASE WHEN {kind}_uid IS NOT NULL THEN 'kept' WHEN new IS NOT NULL THEN 'new' ELSE 'none' END AS score_state,
            if({kind}_uid IS NULL, new, sentiment_score_title) AS sentiment_score
        FROM kept
        LEFT JOIN (SELECT uuid, sentiment_score AS new FROM ({scored(clean_items(kind))})) USING (uuid)
        LEFT JOIN {kind}_scores old
            ON {kind}_uid = uuid AND old.subreddit = kept.subreddit AND old.api_timestamp = kept.api_timestamp)
    SELECT *, if(score_state = 'none', NULL, avg(sentiment_score) OVER {rolling_window()})::FLOAT AS sentiment_score_avg
    FROM states""")
