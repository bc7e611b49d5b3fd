"""Data quality checks for the store: missing data, stale scores and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import tokenize
from forumpulse.functions.times import HOUR
from forumpulse.kinds import KEY_COLUMNS, ContentKind
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.joins import broadcast_if_small, word_join_condition
from forumpulse.operators.rolling import compute_rolling_means
from forumpulse.store.scratch import materialize_and_measure


def summarize_scoring_backlog(
    kind: ContentKind, items: DataFrame, scores: DataFrame
) -> DataFrame:
    """Count scored, unscorable (null text) and pending rows per forum, with the oldest pending timestamp."""
    is_scored = F.col(kind.uid).isNotNull()
    has_text = F.col("has_text")
    is_pending = ~is_scored & has_text
    return (
        items.select(
            "uuid", *KEY_COLUMNS, F.col(kind.text).isNotNull().alias("has_text")
        )
        .join(scores.select(kind.uid), F.col("uuid") == F.col(kind.uid), "left")
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_scored).alias("n_scored"),
            F.count_if(~is_scored & ~has_text).alias("n_without_text"),
            F.count_if(is_pending).alias("n_pending"),
            F.min(F.when(is_pending, F.col("api_timestamp"))).alias("oldest_pending"),
        )
    )


def find_stale_scores(
    kind: ContentKind, items: DataFrame, scores: DataFrame
) -> DataFrame:
    """Find scores whose uuid no longer exists: ``rewritten`` if another row has the same key, else ``orphan``."""
    current_uuids = items.select(*KEY_COLUMNS, F.col("uuid").alias("current_uuid"))
    status = F.when(F.col("current_uuid").isNull(), "orphan").otherwise("rewritten")
    return (
        scores.select(*KEY_COLUMNS, F.col(kind.uid).alias("stale_uid"))
        .join(items.select(F.col("uuid").alias("stale_uid")), "stale_uid", "left_anti")
        .join(current_uuids, KEY_COLUMNS, "left")
        .select(*KEY_COLUMNS, "stale_uid", status.alias("status"), "current_uuid")
    )


def compute_lexicon_coverage(
    kind: ContentKind, items: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the lexicon's token coverage of the scored text, per forum.

    Text with no lexicon matches scores 0 regardless of content, so a high ``n_unrated_texts`` biases a
    forum's sentiment toward neutral.
    """
    return (
        clean_text_column(
            items.select(*KEY_COLUMNS, kind.text).dropna(subset=kind.text), kind.text
        )
        .select(
            *KEY_COLUMNS,
            F.explode_outer(tokenize("clean_text", min_length=2)).alias("token"),
        )
        .join(
            broadcast_if_small(lexicon),
            word_join_condition(F.col("token"), F.col("word")),
            "left",
        )
        .groupBy(KEY_COLUMNS)
        .agg(F.count("token").alias("n_tokens"), F.count("valence").alias("n_rated"))
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_texts"),
            F.count_if(F.col("n_rated") == 0).alias("n_unrated_texts"),
            F.sum("n_tokens").alias("n_tokens"),
            F.try_divide(F.sum("n_rated"), F.sum("n_tokens")).alias("rated_share"),
        )
    )


def compute_listing_headroom(
    kind: ContentKind, items: DataFrame, pull_interval_hours: int
) -> DataFrame:
    """Find each forum's peak number of rows created within one pull interval, and when it first occurred.

    A pull fetches only a forum's latest rows, so it risks missing some as ``listing_share`` approaches 1.
    """
    events = items.select(*KEY_COLUMNS, F.lit(1).alias("one"))
    window_seconds = pull_interval_hours * HOUR
    frames = compute_rolling_means(
        events,
        key="subreddit",
        time="api_timestamp",
        value="one",
        seconds=window_seconds,
        flag=F.lit(True),
    )
    return frames.groupBy("subreddit").agg(
        F.max("n_flagged").alias("peak_rows"),
        F.min(F.struct(-F.col("n_flagged"), "last_time"))["last_time"].alias("peak_at"),
        (F.max("n_flagged") / kind.listing_size).alias("listing_share"),
    )


def find_key_collisions(items: DataFrame, accepted: DataFrame) -> DataFrame:
    """Find keys where upserting ``accepted`` would merge different ids, and the id that would be retained."""
    stored_keys = items.select(*KEY_COLUMNS, "id", F.lit(True).alias("is_stored"))
    return (
        stored_keys.unionByName(
            accepted.select(*KEY_COLUMNS, "id", "record_no"), allowMissingColumns=True
        )
        .groupBy(*KEY_COLUMNS, "id")
        .agg(
            F.max("is_stored").alias("is_stored"), F.max("record_no").alias("record_no")
        )
        .groupBy("api_timestamp", "subreddit")
        .agg(
            F.count("id").alias("n_ids"),
            F.max_by("id", "is_stored").alias("stored_id"),
            F.max_by("id", "record_no").alias("surviving_id"),
        )
        .filter(F.col("n_ids") > 1)
        .select(*KEY_COLUMNS, "n_ids", "stored_id", "surviving_id")
    )


def compute_comment_coverage(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Reconcile each thread's reported comment count with the number of distinct stored comments."""
    reported_counts = (
        posts.filter(F.col("id").isNotNull())
        .groupBy("subreddit", F.col("id").alias("post_id"))
        .agg(
            F.min_by("num_comments", "api_timestamp").alias("n_reported"),
            F.count("*").alias("n_posts"),
        )
    )
    stored_counts = (
        comments.filter(F.col("submission_id").isNotNull())
        .groupBy("subreddit", F.col("submission_id").alias("post_id"))
        .agg(F.count_distinct("id").alias("n_stored"))
    )
    status = (
        F.when(F.col("n_posts").isNull(), "no_post")
        .when(F.col("n_reported").isNull(), "unknown")
        .when(F.col("n_stored") < F.col("n_reported"), "short")
        .otherwise("complete")
    )
    threads = reported_counts.join(
        stored_counts, ["subreddit", "post_id"], "full"
    ).fillna(0, ["n_stored"])
    return threads.withColumn("status", status).drop("n_posts")


def look_up(items: DataFrame, lookup_col: str, values: DataFrame) -> DataFrame:
    """Look up each distinct non-null value of the single-column ``values`` in ``items[lookup_col]``.

    Returns ``lookup_value``, ``n_matches`` and the columns of the latest match (null if unmatched).
    A broadcast semi join filters rows right after the scan, unless there are too many keys to broadcast.
    """
    lookup_keys, metrics = materialize_and_measure(
        values.toDF("lookup_value").dropna().distinct(), n=F.count("*")
    )
    matches = items.withColumn("lookup_value", F.col(lookup_col))
    matches = matches.join(
        broadcast_if_small(lookup_keys, metrics["n"]), "lookup_value", "left_semi"
    )
    if lookup_col == "uuid":
        matches = matches.withColumn("n_matches", F.lit(1).cast("long"))
    else:
        latest_first = F.struct(-F.unix_micros("api_timestamp"), "subreddit")
        matches = matches.groupBy("lookup_value").agg(
            F.count("*").alias("n_matches"),
            *(F.min_by(name, latest_first).alias(name) for name in items.columns),
        )
    return lookup_keys.join(matches, "lookup_value", "left").fillna(0, ["n_matches"])
