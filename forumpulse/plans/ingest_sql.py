"""DuckDB reference SQL for the ingestion queries."""

from __future__ import annotations

from forumpulse.plans.sql_parts import (
    ARCHIVE_ROWS,
    COLUMNS,
    accepted,
    union_kinds,
    epoch_to_timestamp,
    pulled,
    upserted,
    without_uuid,
)

_EMPTY_AVERAGES = """(SELECT '' AS uuid, '' AS subreddit, now() AS ingest_timestamp, 0::FLOAT AS sentiment_score_avg
    WHERE false)"""

STORE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, column_name, (row_number() OVER ())::INT AS column_no,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
        (SELECT count(*) FROM {relation}) AS n_rows
    FROM (DESCRIBE SELECT * FROM {relation})"""
    for kind in ("post", "comment")
    for table_name, relation in (
        (f"forum_{kind}s",) * 2,
        (f"{kind}_scores",) * 2,
        (f"{kind}_averages", _EMPTY_AVERAGES),
    )
)

POSTS_AFTER_INGEST = without_uuid(upserted("post", accepted(pulled("post"))))
COMMENTS_AFTER_INGEST = without_uuid(upserted("comment", accepted(pulled("comment"))))

INGEST_SUMMARY = union_kinds(lambda kind: f"""
    SELECT subreddit, coalesce(sum(n_records), 0)::BIGINT AS n_records,
        count(*) FILTER (n_records > 0 AND n_stored = 0) AS n_inserted,
        count(*) FILTER (n_records > 0 AND n_stored > 0) AS n_updated,
        count(api_timestamp) AS n_rows, max(api_timestamp) AS newest
    FROM tracked_forums LEFT JOIN (
        SELECT subreddit, api_timestamp, count(record_no) AS n_records, count(uuid) AS n_stored
        FROM (SELECT * FROM forum_{kind}s UNION ALL BY NAME ({accepted(pulled(kind))}))
        GROUP BY ALL
    ) USING (subreddit)
    GROUP BY subreddit""")

REJECTED_RECORDS = f"""
    SELECT * FROM (
        SELECT source, record_no,
            CASE WHEN coalesce(subreddit, '') = '' THEN 'no_forum'
                WHEN source <> 'post_archive' AND subreddit NOT IN (SELECT subreddit FROM tracked_forums)
                    THEN 'untracked_forum'
                WHEN api_timestamp IS NULL THEN 'bad_time' END AS reason,
            id, subreddit
        FROM (
            SELECT 'post_pulls' AS source, * FROM ({pulled("post")})
            UNION ALL BY NAME SELECT 'comment_pulls' AS source, * FROM ({pulled("comment")})
            UNION ALL BY NAME SELECT 'post_archive' AS source, r.* REPLACE (a.id AS id)
                FROM ({ARCHIVE_ROWS}) r JOIN post_archive a ON line_no = record_no))
    WHERE reason IS NOT NULL"""

UNSEEN_COMMENTS = f"""
    SELECT record_no, {", ".join(COLUMNS["comment"])}
    FROM ({accepted(pulled("comment"))}) ANTI JOIN forum_comments USING (id)
    WHERE id IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY id)"""


def _parse_landed_sql(kind: str) -> str:
    json_paths = {
        "author": "author.name",
        "subreddit": "subreddit.display_name",
        "submission_id": "submission.id",
        "upvotes": "ups",
        "downvotes": "downs",
    }

    def extract_json_field(path: str, json_types: str, data_type: str) -> str:
        type_check = f"regexp_matches(json_type(record, '$.{path}'), '{json_types}')"
        return f"(CASE WHEN {type_check} THEN try_cast(json_extract_string(record, '$.{path}') AS {data_type}) END)"

    def build_column_expr(column: str) -> str:
        path = json_paths.get(column, column)
        if column == "api_timestamp":
            return epoch_to_timestamp(
                extract_json_field("created_utc", "BIGINT|DOUBLE", "DOUBLE")
            )
        if column in ("num_comments", "score", "upvotes", "downvotes"):
            return extract_json_field(path, "BIGINT", "INT")
        return (
            extract_json_field(path, "BOOLEAN", "BOOLEAN")
            if column == "over_18"
            else extract_json_field(path, "VARCHAR", "VARCHAR")
        )

    return f"""
        SELECT line_no, record IS NOT NULL AS is_valid, {", ".join(f"{build_column_expr(c)} AS {c}" for c in COLUMNS[kind])}
        FROM (
            SELECT line_no, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS record
            FROM landed_lines WHERE kind = '{kind}')"""


LANDED_POSTS = _parse_landed_sql("post")
LANDED_COMMENTS = _parse_landed_sql("comment")

POSTS_AFTER_LANDED_INGEST = without_uuid(
    upserted("post", accepted(f"SELECT line_no AS record_no, * FROM ({LANDED_POSTS})"))
)
COMMENTS_AFTER_LANDED_INGEST = without_uuid(
    upserted(
        "comment", accepted(f"SELECT line_no AS record_no, * FROM ({LANDED_COMMENTS})")
    )
)

COMMENT_TOTALS = """
    SELECT subreddit, count(*) AS n_rows, count(body) AS n_bodies,
        coalesce(sum(length(body)), 0)::BIGINT AS body_chars, min(api_timestamp) AS oldest,
        max(api_timestamp) AS newest
    FROM forum_comments GROUP BY subreddit"""
