"""Data quality queries for the store and incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.analytics import audits, incoming
from forumpulse.kinds import COMMENT, KEY_COLUMNS, ContentKind, union_kinds
from forumpulse.sources.pulls import validate_pulls
from forumpulse.sources.tables import InputTables


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and comments in each forum that are pending scoring."""
    inputs = InputTables(spark, data_dir)
    return union_kinds(
        lambda kind: audits.summarize_scoring_backlog(
            kind, inputs[kind.items], inputs[kind.scores]
        )
    )


def stale_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores that still count toward the averages although their source row was overwritten or deleted."""
    inputs = InputTables(spark, data_dir)
    return union_kinds(
        lambda kind: audits.find_stale_scores(
            kind, inputs[kind.items], inputs[kind.scores]
        )
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles and comments per forum that score 0 only because the lexicon covers none of their words."""
    inputs = InputTables(spark, data_dir)
    return union_kinds(
        lambda kind: audits.compute_lexicon_coverage(
            kind, inputs.for_text_work(kind.items), inputs["lexicon"]
        )
    )


def listing_headroom(
    spark: SparkSession, data_dir: str, hours_between_pulls: int = 6
) -> DataFrame:
    """Compare each forum's peak post and comment volume between pulls with the listing limit of a single pull."""
    inputs = InputTables(spark, data_dir)
    return union_kinds(
        lambda kind: audits.compute_listing_headroom(
            kind, inputs[kind.items], hours_between_pulls
        )
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys for which ingestion would merge distinct posts or comments into one row."""
    inputs = InputTables(spark, data_dir)

    def find_collisions(kind: ContentKind) -> DataFrame:
        accepted_df = validate_pulls(
            kind, inputs[kind.pulls], inputs["tracked_forums"]
        ).accepted
        return audits.find_key_collisions(inputs[kind.items], accepted_df)

    return union_kinds(find_collisions)


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each thread's stored and reported comment counts, and flag threads whose post is missing."""
    inputs = InputTables(spark, data_dir)
    return audits.compute_comment_coverage(
        inputs["forum_posts"], inputs["forum_comments"]
    )


def lookup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every pulled post id and every scored uuid in the stored posts."""
    inputs = InputTables(spark, data_dir)

    def look_up_by(column: str, values_df: DataFrame) -> DataFrame:
        results_df = audits.look_up(inputs["forum_posts"], column, values_df)
        return results_df.select(
            F.lit(column).alias("lookup_by"),
            "lookup_value",
            "n_matches",
            *KEY_COLUMNS,
            "title",
        )

    by_id_df = look_up_by("id", inputs["post_pulls"].select("id"))
    return by_id_df.unionByName(
        look_up_by("uuid", inputs["post_scores"].select("post_uid"))
    )


def post_vote_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the downvotes of each pulled post record from its score and upvote ratio."""
    return incoming.estimate_votes(InputTables(spark, data_dir)["post_pulls"])


def post_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each pulled post's votes and edits, with a validity interval per version."""
    return incoming.build_change_history(InputTables(spark, data_dir)["post_pulls"])


def pull_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pull latency of posts and comments per tracked forum, which shows how late averages stabilize."""
    inputs = InputTables(spark, data_dir)
    return union_kinds(
        lambda kind: incoming.compute_pull_latency(
            kind, inputs[kind.pulls], inputs["tracked_forums"]
        )
    )


def comment_edit_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments edited or deleted between pulls, with their sentiment before and after."""
    inputs = InputTables(spark, data_dir)
    return incoming.compute_edit_sentiment_changes(
        COMMENT, inputs["comment_pulls"], inputs["lexicon"]
    )
