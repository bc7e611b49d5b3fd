"""Profiling and analysis of raw pulled records and the CSV archive before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.analytics.series import ROLLING_WINDOW_SECONDS
from forumpulse.functions.numbers import parse_number
from forumpulse.functions.times import seconds_between
from forumpulse.kinds import KEY_COLUMNS, POST, ContentKind
from forumpulse.operators.distributions import numeric_profile, text_profile
from forumpulse.operators.ranking import number_rows
from forumpulse.operators.runs import merge_state_runs
from forumpulse.operators.scoring import score_raw_text
from forumpulse.sources.archive import text_cell
from forumpulse.sources.pulls import flat_column, validate_pulls
from forumpulse.store.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
CHANGE_TRACKING_COLUMNS = ("score", "num_comments", "title", "selftext")


def archive_number_profile(lines: DataFrame, cell: str) -> DataFrame:
    """Profile a numeric archive column: count, mean, standard deviation, min, max and exact quartiles."""
    return numeric_profile(
        lines.select(parse_number(cell).alias("value")), "value", QUARTILES
    )


def archive_text_profile(lines: DataFrame, cell: str) -> DataFrame:
    """Profile a text archive column: non-null count, distinct count and most frequent value."""
    return text_profile(lines.select(text_cell(cell).alias("value")), "value")


def estimate_votes(post_pulls: DataFrame) -> DataFrame:
    """Return deduplicated pulled records with downvotes estimated from the score and upvote ratio."""
    score = F.col("score")
    ratio = F.col("upvote_ratio")
    return post_pulls.select(
        "record_no",
        "id",
        flat_column(POST, "subreddit").alias("subreddit"),
        flat_column(POST, "author").alias("author"),
        score.alias("upvotes"),
        F.when(~F.isnan(ratio), F.try_divide(score, ratio) - score).alias("downvotes"),
    ).distinct()


def build_change_history(
    post_pulls: DataFrame, records_per_chunk: int = 100_000
) -> DataFrame:
    """Build an SCD Type 2 history of posts, with a new version whenever metrics or text change between pulls."""
    sort_key = F.struct("record_no", "pulled_at")
    spans = (
        post_pulls.filter(F.col("id").isNotNull())
        .select("record_no", "pulled_at", "id", *CHANGE_TRACKING_COLUMNS)
        .distinct()
        .withColumns({"first": sort_key, "last": sort_key, "n_records": F.lit(1)})
    )
    first_record_no = F.col("first.record_no")
    chunk = F.floor(first_record_no / records_per_chunk)
    runs = merge_state_runs(
        spans,
        key="id",
        state=CHANGE_TRACKING_COLUMNS,
        chunk=chunk,
        measures={"n_records": F.sum},
    )
    return number_rows(
        materialize(runs),
        per="id",
        order=first_record_no,
        chunk=chunk,
        into="version_no",
    ).select(
        "id",
        F.col("version_no").cast("int"),
        *CHANGE_TRACKING_COLUMNS,
        F.col("first.pulled_at").alias("valid_from"),
        F.col("next_first.pulled_at").alias("valid_to"),
        "n_records",
    )


def compute_pull_latency(
    kind: ContentKind, pulls: DataFrame, tracked_forums: DataFrame
) -> DataFrame:
    """Compute per-forum latency from creation to first pull for items that pass ingest validation.

    This is how long late-arriving data can still change a rolling mean. ``n_late`` counts delays over five hours.
    """
    delay = seconds_between("api_timestamp", "first_pulled_at")
    return (
        validate_pulls(kind, pulls, tracked_forums, keep=["pulled_at"])
        .accepted.groupBy(KEY_COLUMNS)
        .agg(F.min("pulled_at").alias("first_pulled_at"))
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(delay > ROLLING_WINDOW_SECONDS).alias("n_late"),
            F.avg(delay).alias("mean_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def compute_edit_sentiment_changes(
    kind: ContentKind, pulls: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return ``first_score`` and ``last_score`` for each id whose first and last pulled texts differ."""
    edited_texts = (
        pulls.dropna(subset=["id", kind.text])
        .groupBy("id")
        .agg(
            F.min_by(kind.text, "record_no").alias("first"),
            F.max_by(kind.text, "record_no").alias("last"),
        )
        .filter(F.col("first") != F.col("last"))
        .unpivot("id", ["first", "last"], "version", "text")
    )
    score_aggs = (
        F.max(F.when(F.col("version") == version, F.col("sentiment_score"))).alias(
            f"{version}_score"
        )
        for version in ("first", "last")
    )
    return score_raw_text(edited_texts, "text", lexicon).groupBy("id").agg(*score_aggs)
