"""Explicit schemas for all tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a struct of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POSTS = struct(
    uuid=STRING,
    id=STRING,
    num_comments=INT,
    name=STRING,
    author=STRING,
    title=STRING,
    selftext=STRING,
    subreddit=STRING,
    score=INT,
    over_18=BOOLEAN,
    url=STRING,
    api_timestamp=TIMESTAMP,
)

COMMENTS = struct(
    uuid=STRING,
    id=STRING,
    name=STRING,
    author=STRING,
    body=STRING,
    subreddit=STRING,
    upvotes=INT,
    downvotes=INT,
    over_18=BOOLEAN,
    permalink=STRING,
    api_timestamp=TIMESTAMP,
    submission_id=STRING,
)

# Both score tables name the score column sentiment_score_title, although comments are scored on their body.
POST_SCORES = struct(
    post_uid=STRING,
    subreddit=STRING,
    api_timestamp=TIMESTAMP,
    sentiment_score_title=FLOAT,
)
COMMENT_SCORES = struct(
    comment_uid=STRING,
    subreddit=STRING,
    api_timestamp=TIMESTAMP,
    sentiment_score_title=FLOAT,
)

# ingest_timestamp is the creation time (event time) of the scored row, not its ingestion time.
AVERAGES = struct(
    uuid=STRING, subreddit=STRING, ingest_timestamp=TIMESTAMP, sentiment_score_avg=FLOAT
)

POST_PULLS = struct(
    record_no=BIGINT,
    pulled_at=TIMESTAMP,
    id=STRING,
    num_comments=INT,
    name=STRING,
    author=struct(name=STRING),
    title=STRING,
    selftext=STRING,
    subreddit=struct(display_name=STRING),
    score=INT,
    upvote_ratio=DOUBLE,
    over_18=BOOLEAN,
    created_utc=DOUBLE,
    url=STRING,
)

COMMENT_PULLS = struct(
    record_no=BIGINT,
    pulled_at=TIMESTAMP,
    id=STRING,
    name=STRING,
    author=struct(name=STRING),
    body=STRING,
    subreddit=struct(display_name=STRING),
    submission=struct(id=STRING),
    ups=INT,
    downs=INT,
    over_18=BOOLEAN,
    created_utc=DOUBLE,
    permalink=STRING,
)

# CSV archive fields remain strings until they are validated.
ARCHIVE_CELLS = struct(
    id=STRING,
    num_comments=STRING,
    author=STRING,
    title=STRING,
    post=STRING,
    subreddit=STRING,
    score=STRING,
    created_timestamp=STRING,
    full_link=STRING,
)

LEXICON = struct(word=STRING, valence=DOUBLE, boost=DOUBLE, negates=BOOLEAN)
PHRASES = struct(phrase=STRING, role=STRING, value=DOUBLE)

INPUT_TABLES = {
    "forum_posts": POSTS,
    "forum_comments": COMMENTS,
    "post_scores": POST_SCORES,
    "comment_scores": COMMENT_SCORES,
    "post_pulls": POST_PULLS,
    "comment_pulls": COMMENT_PULLS,
    "post_archive": StructType([StructField("line_no", BIGINT), *ARCHIVE_CELLS]),
    "landed_lines": struct(line_no=BIGINT, kind=STRING, payload=STRING),
    "tracked_forums": struct(subreddit=STRING),
    "lexicon": LEXICON,
    "lexicon_phrases": PHRASES,
    "stop_words": struct(word=STRING),
}
