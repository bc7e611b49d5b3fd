"""Shared DuckDB SQL fragments. Each input table is available as a view of the same name.

The queries use none of the library's code or constants, so they can verify it independently. They assume
the session time zone is UTC.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Collection

TEXT_COLUMNS = {"post": "title", "comment": "body"}

COLUMNS = {
    "post": "id num_comments name author title selftext subreddit score over_18 url api_timestamp".split(),
    "comment": "id name author body subreddit upvotes downvotes over_18 permalink api_timestamp submission_id".split(),
}
OPTIONAL_COLUMNS = (
    "name",
    "author",
    "title",
    "selftext",
    "url",
    "body",
    "permalink",
    "submission_id",
)

IN_DASHBOARD_RANGE = (
    "ingest_timestamp > TIMESTAMPTZ '2023-06-10 00:00:00+00' "
    "AND ingest_timestamp < TIMESTAMPTZ '2023-06-30 00:00:00+00'"
)

# DuckDB has no NFKD normalization, so precompute the ASCII form of every character that has one.
_ASCII_FOLDING_MAP = {
    char: folded
    for char in map(chr, range(0x80, 0x20000))
    if (
        folded := "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", char.lower()))
        )
    )
}

# (pattern, replacement) pairs, applied in order after ASCII folding.
_CLEANING_RULES = (
    (r"\[[^\]\n]*\]", " "),
    (r"(https?://|www\.)[^\x09-\x0D\x1C-\x20]+", ""),
    (r"<[^>\n]*>+", ""),
    (r"[[:punct:]\r]", ""),
    (r"\n", " "),
    (r"[[:alnum:]]*[0-9][[:alnum:]]*", ""),
)


def union_kinds(build_query: Callable[[str], str]) -> str:
    """Union the post and comment versions of a query, with a leading ``kind`` column."""
    return " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, * FROM ({build_query(kind)})"
        for kind in TEXT_COLUMNS
    )


def cleaned(text_expr: str) -> str:
    """Apply ASCII folding and the cleaning rules to a non-null text expression."""
    source_chars = "".join(_ASCII_FOLDING_MAP)
    folded_chars = "\t".join(_ASCII_FOLDING_MAP.values()).replace("'", "''")
    sql = rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text_expr}, '[\x00-\x7F]+|[^\x00-\x7F]'),
        lambda piece: CASE WHEN unicode(piece) < 128 THEN lower(piece)
            ELSE string_split('{folded_chars}', chr(9))[instr('{source_chars}', piece)] END), ''), '')"""
    for pattern, replacement in _CLEANING_RULES:
        sql = f"regexp_replace({sql}, '{pattern}', '{replacement}', 'g')"
    return sql


def tokens_without_stop_words(text_expr: str) -> str:
    """Split cleaned text on spaces and filter out stop words. Requires ``STOP_LIST``."""
    return f"list_filter(string_split({text_expr}, ' '), lambda piece: NOT list_contains(stop_list, piece))"


def text_without_stop_words(text_expr: str) -> str:
    """Remove stop words from cleaned text. Requires ``STOP_LIST``."""
    return f"coalesce(array_to_string({tokens_without_stop_words(text_expr)}, ' '), '')"


STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"


def words(query: str) -> str:
    """Explode a query's ``clean_text`` into one row per ``word``, excluding stop words."""
    return f"""
        SELECT * FROM (SELECT * EXCLUDE (clean_text), unnest(string_split(clean_text, ' ')) AS word FROM ({query}))
        WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)"""


def bigrams(query: str) -> str:
    """Explode a query's ``clean_text`` into (``first_word``, ``second_word``) pairs after removing stop words."""
    return rf"""
        SELECT * EXCLUDE (tokens), unnest(tokens[:-2]) AS first_word, unnest(tokens[2:]) AS second_word
        FROM (
            SELECT * EXCLUDE (clean_text, stop_list),
                regexp_extract_all({text_without_stop_words("clean_text")}, '[^\x09-\x0D\x1C-\x20]+') AS tokens
            FROM ({query}), {STOP_LIST})
        WHERE len(tokens) > 1"""


def contributions(table: str) -> str:
    """Compute each sentiment word's score contribution for a table with ``uuid`` and ``clean_text``."""
    boosts = " + ".join(
        f"direction * coalesce(lag(pure_boost, {distance}) OVER text, 0) * {weight}::DOUBLE"
        for distance, weight in ((1, 1), (2, 0.95), (3, 0.9))
    )
    return rf"""
        SELECT uuid, word, negated,
            boosted * if(negated, -0.74, 1)
                * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END AS contribution
        FROM (
            SELECT uuid, word, place, valence + {boosts} AS boosted,
                coalesce(bool_or(negates) OVER (text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false) AS negated,
                min(place) FILTER (word = 'but') OVER (PARTITION BY uuid) AS first_but
            FROM (
                SELECT uuid, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
                FROM (SELECT uuid, regexp_extract_all(clean_text, '[^\x09-\x0D\x1C-\x20]{{2,}}') AS tokens FROM {table})
            ) LEFT JOIN (
                SELECT *, if(valence IS NULL, boost, NULL) AS pure_boost, if(valence < 0, -1, 1) AS direction
                FROM lexicon
            ) USING (word)
            WINDOW text AS (PARTITION BY uuid ORDER BY place))
        WHERE boosted IS NOT NULL"""


def scored(query: str) -> str:
    """Add ``sentiment_score`` to a query that returns ``uuid`` and ``clean_text``."""
    return f"""
        WITH texts AS MATERIALIZED ({query})
        SELECT texts.*, (coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0)::FLOAT AS sentiment_score
        FROM texts LEFT JOIN (SELECT uuid, sum(contribution) AS s FROM ({contributions("texts")}) GROUP BY uuid)
        USING (uuid)"""


def clean_items(kind: str, query: str | None = None) -> str:
    """Select posts with a title or comments with a body, adding ``clean_text``. Defaults to the stored table."""
    source = f"({query})" if query else f"forum_{kind}s"
    return f"SELECT *, {cleaned(TEXT_COLUMNS[kind])} AS clean_text FROM {source} WHERE {TEXT_COLUMNS[kind]} IS NOT NULL"


CLEAN_POST_FIELDS = f"""
    SELECT subreddit, api_timestamp, field, {cleaned("text")} AS clean_text
    FROM (
        SELECT subreddit, api_timestamp, 'title' AS field, title AS text FROM forum_posts
        UNION ALL SELECT subreddit, api_timestamp, 'selftext', selftext FROM forum_posts)
    WHERE text IS NOT NULL"""


def rolling_window(seconds: int = 18000) -> str:
    """Return a trailing range window per forum, with timestamps truncated to whole seconds."""
    return f"""(PARTITION BY subreddit ORDER BY epoch(date_trunc('second', api_timestamp))::BIGINT
        RANGE BETWEEN {seconds} PRECEDING AND CURRENT ROW)"""


def with_rolling_average(scores_table: str) -> str:
    """Select each score as ``sentiment_score``, along with its five-hour rolling average."""
    return f"""
        SELECT subreddit, api_timestamp AS ingest_timestamp, sentiment_score_title AS sentiment_score,
            (avg(sentiment_score_title) OVER {rolling_window()})::FLOAT AS sentiment_score_avg
        FROM {scores_table}"""


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a timestamp rounded to the nearest millisecond, or null if out of range."""
    micros = f"floor({seconds} * 1000 + 0.5)::BIGINT * 1000"
    return f"CASE WHEN {seconds} BETWEEN 0 AND 253402300799 THEN make_timestamptz({micros}) END"


def number(column: str, data_type: str = "DOUBLE") -> str:
    """Parse a string column of the CSV archive as a number, or null if it is not numeric."""
    is_number = rf"regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
    return f"(CASE WHEN {is_number} THEN try_cast(trim({column}) AS {data_type}) END)"


ARCHIVE_ROWS = f"""
    SELECT line_no AS record_no, nullif(id, '') AS id, try_cast(trunc({number("num_comments")}) AS INT) AS num_comments,
        NULL::VARCHAR AS name, nullif(author, '') AS author, nullif(title, '') AS title,
        nullif(post, '') AS selftext, subreddit, try_cast(trunc({number("score")}) AS INT) AS score,
        false AS over_18, nullif(full_link, '') AS url,
        {epoch_to_timestamp(number("created_timestamp", "DECIMAL(32, 20)"))} AS api_timestamp
    FROM post_archive"""


def pulled(kind: str) -> str:
    """Flatten the API records of one content kind to the store's columns and deduplicate them."""
    columns_by_kind = {
        "post": "num_comments, title, selftext, score, url",
        "comment": "body, ups AS upvotes, downs AS downvotes, permalink, p.submission.id AS submission_id",
    }
    return f"""
        SELECT DISTINCT record_no, id, name, p.author.name AS author, p.subreddit.display_name AS subreddit,
            over_18, {epoch_to_timestamp("created_utc")} AS api_timestamp, {columns_by_kind[kind]}
        FROM {kind}_pulls p"""


def accepted(query: str) -> str:
    """Filter flattened records to those with a tracked forum and a non-null timestamp."""
    return f"""
        SELECT * FROM ({query})
        WHERE subreddit <> '' AND subreddit IN (SELECT subreddit FROM tracked_forums) AND api_timestamp IS NOT NULL"""


def upserted(
    kind: str, updates_query: str, optional_columns: Collection[str] = OPTIONAL_COLUMNS
) -> str:
    """Select the stored rows after upserting flattened records. Newly generated uuids are represented as null."""

    def merge_expr(column: str) -> str:
        if column in ("subreddit", "api_timestamp"):
            return column
        filter_clause = (
            f"FILTER ({column} IS NOT NULL)" if column in optional_columns else ""
        )
        return (
            f"last({column} ORDER BY record_no NULLS FIRST) {filter_clause} AS {column}"
        )

    return f"""
        SELECT {", ".join(map(merge_expr, ["uuid", *COLUMNS[kind]]))}
        FROM (SELECT * FROM forum_{kind}s UNION ALL BY NAME ({updates_query}))
        GROUP BY subreddit, api_timestamp"""


def without_uuid(query: str) -> str:
    """Drop the generated ``uuid`` column, which a reference query cannot reproduce."""
    return f"SELECT * EXCLUDE (uuid) FROM ({query})"
