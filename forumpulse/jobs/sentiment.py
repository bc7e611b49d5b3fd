"""Incremental sentiment scoring and rolling average updates.

Each step checkpoints the last processed version of its source table in its target table. Later runs process
only the changes since that checkpoint, and a run interrupted between steps loses no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.analytics.series import (
    ROLLING_WINDOW_SECONDS,
    SCORE_COLUMN,
    compute_affected_averages,
    with_rolling_sentiment,
)
from forumpulse.jobs.branches import run_branches, run_steps
from forumpulse.kinds import KEY_COLUMNS, KINDS, ContentKind, union_kinds
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.operators.scoring import score_raw_text
from forumpulse.schemas import BIGINT, struct
from forumpulse.store.catalog import Store
from forumpulse.store.versions import Step, TableVersion

_SCORING_JOB = "scoring"
_AVERAGING_JOB = "averaging"


def run_sentiment(store: Store, lexicon: DataFrame) -> DataFrame:
    """Update sentiment for posts and comments independently, and return every score with its rolling average."""
    run_branches(
        store.spark, lambda kind: update_sentiment(store, kind, lexicon), KINDS
    )
    return union_kinds(lambda kind: scores_with_averages(store, kind))


def update_sentiment(store: Store, kind: ContentKind, lexicon: DataFrame) -> None:
    """Score the pending rows of one content kind, then refresh its averages once the scores are written."""
    score_pending(store, kind, lexicon)
    refresh_averages(store, kind)


def score_pending(store: Store, kind: ContentKind, lexicon: DataFrame) -> None:
    """Score stored rows with non-null text and no existing score for their uuid, and upsert the results."""
    items = store[kind.items]
    scores = store[kind.scores]
    source_version = items.version()
    checkpoint = scores.version().last_step(_SCORING_JOB)
    if checkpoint == source_version.number:
        return
    if checkpoint is None:
        pending = find_unscored(kind, items.read(source_version), scores.read())
    else:
        changed_keys = items.written_since(checkpoint, source_version).select(
            "api_timestamp", "subreddit"
        )
        candidates = items.read_near(changed_keys, version=source_version).join(
            changed_keys, KEY_COLUMNS, "left_semi"
        )
        pending = find_unscored_incremental(kind, candidates, scores.read())
    scores.upsert(
        score_rows(kind, pending, lexicon),
        step=_build_checkpoint_step(_SCORING_JOB, source_version),
    )


def refresh_averages(store: Store, kind: ContentKind) -> None:
    """Upsert averages whose window contains a score written since the last refresh, or all on the first run."""
    scores = store[kind.scores]
    averages = store[kind.averages]
    source_version = scores.version()
    checkpoint = averages.version().last_step(_AVERAGING_JOB)
    if checkpoint == source_version.number:
        return
    if checkpoint is None:
        affected = with_rolling_sentiment(scores.read(source_version), flag=F.lit(True))
    else:
        changed_keys = scores.written_since(checkpoint, source_version).select(
            "api_timestamp", "subreddit"
        )
        affected = compute_affected_averages(
            changed_keys,
            scores.read_near(changed_keys, ROLLING_WINDOW_SECONDS, source_version),
        )

    updates = affected.select(
        F.uuid().alias("uuid"),
        "subreddit",
        F.col("api_timestamp").alias("ingest_timestamp"),
        F.col("frame_mean").alias("sentiment_score_avg"),
        F.col("n_flagged").alias("n_new"),
    )
    averages.upsert(
        updates, step=_build_checkpoint_step(_AVERAGING_JOB, source_version)
    )


def get_last_refresh(store: Store, kind: ContentKind) -> DataFrame:
    """Return the last refresh's rows with ``old_avg``, ``new_avg`` and ``n_new`` (new scores in the window)."""
    averages = store[kind.averages]
    version = averages.version()
    key = averages.spec.key
    avg_col = F.col("sentiment_score_avg")
    new_df = averages.written_by(version, notes=struct(n_new=BIGINT)).select(
        *key, "n_new", avg_col.alias("new_avg")
    )
    old_df = averages.read_near(
        new_df.select("ingest_timestamp"), version=averages.version_before(version)
    )
    return new_df.join(
        old_df.select(*key, avg_col.alias("old_avg")), key, "left"
    ).select(*key, "n_new", "old_avg", "new_avg")


def rescore_all(
    store: Store, kind: ContentKind, lexicon: DataFrame, run_id: str
) -> DataFrame:
    """Recompute all scores, for example after a lexicon change, and refresh the averages.

    Returns a per-forum summary of how the scores differ from those previously stored under the same keys.
    """
    scores = store[kind.scores]
    version = scores.upsert(
        score_rows(kind, store[kind.items].read(), lexicon), step=("rescoring", run_id)
    )
    score_changes = _summarize_score_changes(
        scores.read(scores.version_before(version)), scores.written_by(version)
    )
    results = run_steps(
        store.spark,
        averages=lambda: refresh_averages(store, kind),
        report=lambda: store.report(f"rescored/{kind.scores}", run_id, score_changes),
    )
    return results["report"]


def find_unscored(kind: ContentKind, items: DataFrame, scores: DataFrame) -> DataFrame:
    """Return items whose uuid has no row in ``scores``. A row with a null score still counts as scored.

    The sort-merge join partitions the items evenly by uuid, which also avoids a separate shuffle for scoring.
    """
    return items.join(
        scores.select(F.col(kind.uid).alias("uuid")).hint("merge"), "uuid", "left_anti"
    )


def find_unscored_incremental(
    kind: ContentKind, new_items: DataFrame, scores: DataFrame
) -> DataFrame:
    """Like ``find_unscored``, but optimized for far fewer items than scores.

    An existing score can have any timestamp, so all uids are scanned. Only those in ``new_items`` are shuffled.
    """
    new_uids = broadcast_if_small(new_items.select(F.col("uuid").alias(kind.uid)))
    return find_unscored(
        kind, new_items, scores.select(kind.uid).join(new_uids, kind.uid, "left_semi")
    )


def score_rows(kind: ContentKind, items: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build a score table row for each item with non-null text. Stop words are not removed."""
    texts = items.filter(F.col(kind.text).isNotNull()).select(
        F.col("uuid").alias(kind.uid), *KEY_COLUMNS, kind.text
    )
    return score_raw_text(texts, kind.text, lexicon).withColumnRenamed(
        "sentiment_score", SCORE_COLUMN
    )


def scores_with_averages(store: Store, kind: ContentKind) -> DataFrame:
    """Left join stored scores to stored rolling averages on forum and timestamp."""
    timestamp_col = F.col("api_timestamp").alias("ingest_timestamp")
    scores = (
        store[kind.scores]
        .read()
        .select(
            "subreddit", timestamp_col, F.col(SCORE_COLUMN).alias("sentiment_score")
        )
    )
    return scores.join(
        store[kind.averages].read().drop("uuid"),
        ["subreddit", "ingest_timestamp"],
        "left",
    )


def _build_checkpoint_step(job: str, source_version: TableVersion) -> Step | None:
    """Build the checkpoint for ``job``. Returns None for version 0, since seed files can change undetected."""
    return (job, source_version.number) if source_version.number else None


def _summarize_score_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    new_score = F.col("new").cast("double")
    old_score = F.col("old").cast("double")
    return (
        new_scores.select(*KEY_COLUMNS, F.col(SCORE_COLUMN).alias("new"))
        .join(
            old_scores.select(*KEY_COLUMNS, F.col(SCORE_COLUMN).alias("old")),
            KEY_COLUMNS,
            "left",
        )
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(new_score).alias("new_mean"),
            F.count(old_score).alias("n_compared"),
            F.avg(F.abs(new_score - old_score)).alias("mean_abs_change"),
            F.count_if(new_score * old_score < 0).alias("n_flipped"),
        )
    )
