"""Per-kind configuration for posts and comments, so each job has a single implementation for both."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forumpulse import schemas

# Primary key of the post, comment and score tables.
KEY_COLUMNS = ["subreddit", "api_timestamp"]


@dataclass(frozen=True, eq=False)
class ContentKind:
    """Table and column configuration for one kind of content.

    Attributes:
        name: Label used in reports.
        schema: Schema of the stored rows.
        items, pulls, scores, averages: Table names.
        text: Name of the text column to score.
        uid: Score table column that references the uuid of the scored row.
        members: Mapping from stored column to API field path, for columns where the two differ.
        optional_cells: Columns where an incoming null means "not provided" and the existing value is kept.
        listing_size: Number of most recent rows requested from a forum per pull.
    """

    name: str
    schema: StructType
    items: str
    pulls: str
    scores: str
    averages: str
    text: str
    uid: str
    members: Mapping[str, str]
    optional_cells: tuple[str, ...]
    listing_size: int

    def __str__(self) -> str:
        return self.name

    @property
    def record_fields(self) -> list[StructField]:
        """Schema fields populated from an API record (all except ``uuid``)."""
        return [field for field in self.schema if field.name != "uuid"]

    def member(self, column: str) -> str:
        """Return the dotted API field path for a stored column."""
        return self.members.get(column, column)


_COMMON_FIELD_PATHS = {
    "author": "author.name",
    "subreddit": "subreddit.display_name",
    "api_timestamp": "created_utc",
}

POST = ContentKind(
    name="post",
    schema=schemas.POSTS,
    items="forum_posts",
    pulls="post_pulls",
    scores="post_scores",
    averages="post_averages",
    text="title",
    uid="post_uid",
    members=_COMMON_FIELD_PATHS,
    optional_cells=("name", "author", "title", "selftext", "url"),
    listing_size=2_000,
)

COMMENT = ContentKind(
    name="comment",
    schema=schemas.COMMENTS,
    items="forum_comments",
    pulls="comment_pulls",
    scores="comment_scores",
    averages="comment_averages",
    text="body",
    uid="comment_uid",
    members={
        **_COMMON_FIELD_PATHS,
        "upvotes": "ups",
        "downvotes": "downs",
        "submission_id": "submission.id",
    },
    optional_cells=("name", "author", "body", "permalink", "submission_id"),
    listing_size=10_000,
)

KINDS = (POST, COMMENT)


def union_kinds(build_df: Callable[[ContentKind], DataFrame]) -> DataFrame:
    """Union ``build_df(kind)`` for posts and comments, adding ``kind`` as the first column."""
    labelled_dfs = (
        build_df(kind).select(F.lit(kind.name).alias("kind"), "*") for kind in KINDS
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
