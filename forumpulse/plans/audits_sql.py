"""DuckDB reference SQL for the audit queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import (
    TEXT_COLUMNS,
    accepted,
    union_kinds,
    clean_items,
    cleaned,
    rolling_window,
    epoch_to_timestamp,
    pulled,
    scored,
)

SCORING_BACKLOG = union_kinds(lambda kind: f"""
    SELECT subreddit, count(*) AS n_rows, count(*) FILTER (state = 'scored') AS n_scored,
        count(*) FILTER (state = 'no text') AS n_without_text, count(*) FILTER (state = 'pending') AS n_pending,
        min(api_timestamp) FILTER (state = 'pending') AS oldest_pending
    FROM (
        SELECT *, CASE WHEN uuid IN (SELECT {kind}_uid FROM {kind}_scores) THEN 'scored'
            WHEN {TEXT_COLUMNS[kind]} IS NULL THEN 'no text' ELSE 'pending' END AS state
        FROM forum_{kind}s)
    GROUP BY subreddit""")

STALE_SCORES = union_kinds(lambda kind: f"""
    SELECT subreddit, api_timestamp, {kind}_uid AS stale_uid, if(uuid IS NULL, 'orphan', 'rewritten') AS status,
        uuid AS current_uuid
    FROM {kind}_scores LEFT JOIN forum_{kind}s USING (subreddit, api_timestamp)
    WHERE {kind}_uid NOT IN (SELECT uuid FROM forum_{kind}s)""")

LEXICON_COVERAGE = union_kinds(lambda kind: rf"""
    SELECT subreddit, count(*) AS n_texts, count(*) FILTER (n_rated = 0) AS n_unrated_texts,
        sum(len(tokens))::BIGINT AS n_tokens, sum(n_rated) / nullif(n_tokens, 0) AS rated_share
    FROM (
        SELECT subreddit, regexp_extract_all(clean_text, '[^\x09-\x0D\x1C-\x20]{{2,}}') AS tokens,
            (SELECT count(valence) FROM unnest(tokens) AS used(word) JOIN lexicon USING (word)) AS n_rated
        FROM ({clean_items(kind)}))
    GROUP BY subreddit""")

LISTING_HEADROOM = union_kinds(lambda kind: f"""
    SELECT subreddit, max(n) AS peak_rows,
        first(api_timestamp ORDER BY n DESC, date_trunc('second', api_timestamp), api_timestamp DESC) AS peak_at,
        max(n) / {2000 if kind == "post" else 10000} AS listing_share
    FROM (SELECT *, count(*) OVER {rolling_window(6 * 3600)} AS n FROM forum_{kind}s)
    GROUP BY subreddit""")

KEY_COLLISIONS = union_kinds(lambda kind: f"""
    SELECT subreddit, api_timestamp, count(DISTINCT id) AS n_ids, max(id) FILTER (uuid IS NOT NULL) AS stored_id,
        last(id ORDER BY record_no NULLS FIRST) AS surviving_id
    FROM (SELECT * FROM forum_{kind}s UNION ALL BY NAME ({accepted(pulled(kind))}))
    GROUP BY subreddit, api_timestamp HAVING n_ids > 1""")

COMMENT_COVERAGE = """
    SELECT subreddit, post_id, n_reported, coalesce(n, 0) AS n_stored,
        CASE WHEN has_post IS NULL THEN 'no_post' WHEN n_reported IS NULL THEN 'unknown'
            WHEN n_stored < n_reported THEN 'short' ELSE 'complete' END AS status
    FROM (
        SELECT subreddit, id AS post_id, true AS has_post, first(num_comments ORDER BY api_timestamp) AS n_reported
        FROM forum_posts WHERE id IS NOT NULL GROUP BY subreddit, id
    ) FULL JOIN (
        SELECT subreddit, submission_id AS post_id, count(DISTINCT id) AS n
        FROM forum_comments WHERE submission_id IS NOT NULL GROUP BY ALL
    ) USING (subreddit, post_id)"""

POST_LOOKUPS = " UNION ALL ".join(
    f"""SELECT '{column}' AS lookup_by, lookup_value, count(uuid) OVER (PARTITION BY lookup_value) AS n_matches,
        subreddit, api_timestamp, title
    FROM (SELECT DISTINCT {source_column} AS lookup_value FROM {source_table} WHERE {source_column} IS NOT NULL)
    LEFT JOIN forum_posts ON lookup_value = {column}
    QUALIFY row_number() OVER (PARTITION BY lookup_value ORDER BY api_timestamp DESC, subreddit) = 1"""
    for column, source_table, source_column in (
        ("id", "post_pulls", "id"),
        ("uuid", "post_scores", "post_uid"),
    )
)

VOTE_ESTIMATES = """
    SELECT DISTINCT record_no, id, p.subreddit.display_name AS subreddit, p.author.name AS author, score AS upvotes,
        CASE WHEN upvote_ratio <> 0 AND NOT isnan(upvote_ratio) THEN score / upvote_ratio - score END AS downvotes
    FROM post_pulls p"""

POST_VERSIONS = """
    SELECT id, version_no::INT AS version_no, score, num_comments, title, selftext,
        min_by(pulled_at, record_no) AS valid_from,
        lead(min_by(pulled_at, record_no)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
        count(*) AS n_records
    FROM (
        SELECT *, count(*) FILTER (differs) OVER (PARTITION BY id ORDER BY record_no) AS version_no
        FROM (
            SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY record_no) AS differs
            FROM (
                SELECT DISTINCT record_no, pulled_at, id, score, num_comments, title, selftext,
                    struct_pack(score, num_comments, title, selftext) AS state
                FROM post_pulls WHERE id IS NOT NULL)))
    GROUP BY id, version_no, score, num_comments, title, selftext"""

PULL_DELAYS = union_kinds(lambda kind: f"""
    SELECT subreddit, count(*) AS n_items, count(*) FILTER (delay > 18000) AS n_late,
        avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
    FROM (
        SELECT subreddit, (epoch_us(min(pulled_at)) - epoch_us(created)) / 1e6 AS delay
        FROM (
            SELECT p.subreddit.display_name AS subreddit, {epoch_to_timestamp("created_utc")} AS created, pulled_at
            FROM {kind}_pulls p)
        WHERE subreddit <> '' AND subreddit IN (SELECT subreddit FROM tracked_forums) AND created IS NOT NULL
        GROUP BY subreddit, created)
    GROUP BY subreddit""")

_PULLED_BODIES = f"""
    SELECT DISTINCT record_no AS uuid, id, body, {cleaned("body")} AS clean_text
    FROM comment_pulls WHERE id IS NOT NULL AND body IS NOT NULL"""

EDIT_SHIFTS = f"""
    SELECT id, first(sentiment_score ORDER BY uuid) AS first_score, last(sentiment_score ORDER BY uuid) AS last_score
    FROM ({scored(_PULLED_BODIES)})
    GROUP BY id HAVING first(body ORDER BY uuid) <> last(body ORDER BY uuid)"""
