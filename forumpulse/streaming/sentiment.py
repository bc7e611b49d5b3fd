"""Streaming jobs that maintain sentiment scores and their averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse.analytics.series import SCORE_COLUMN
from forumpulse.jobs.sentiment import (
    refresh_averages,
    score_rows,
    find_unscored_incremental,
    update_sentiment,
)
from forumpulse.kinds import KEY_COLUMNS, ContentKind
from forumpulse.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from forumpulse.store.catalog import Store
from forumpulse.store.table import TableSpec
from forumpulse.streaming.ingest import ingest_batch
from forumpulse.streaming.runner import batch_run_id, start_stream

SLIDING_SENTIMENT = TableSpec(
    "sliding_sentiment",
    struct(
        subreddit=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        n_scores=BIGINT,
        mean_score=DOUBLE,
    ),
    time="window_start",
)


def start_scoring(
    store: Store,
    kind: ContentKind,
    items: DataFrame,
    lexicon: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming posts or comments that have no score yet, and upsert the scores."""
    scores_table = store[kind.scores]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        scores_table.upsert(
            score_rows(
                kind,
                find_unscored_incremental(kind, batch_df, scores_table.read()),
                lexicon,
            )
        )

    return start_stream(
        store,
        f"score_{kind.items}",
        items.select("uuid", *KEY_COLUMNS, kind.text),
        write_batch,
        every,
    )


def start_averaging(
    store: Store, kind: ContentKind, scores: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming scores and their averages, recomputing any existing averages affected by late data."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store[kind.scores].upsert(batch_df)
        refresh_averages(store, kind)

    return start_stream(store, f"average_{kind.scores}", scores, write_batch, every)


def start_live_flow(
    store: Store,
    kind: ContentKind,
    pulls: DataFrame,
    tracked_forums: DataFrame,
    lexicon: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Run ingestion, scoring and averaging on each micro-batch of pulled records.

    An edited row gets a new uuid, so it is rescored and the new score replaces the old one.
    """
    stream_name = f"live_{kind.pulls}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(
            store, kind, batch_df, tracked_forums, batch_run_id(stream_name, batch_id)
        )
        update_sentiment(store, kind, lexicon)

    return start_stream(store, stream_name, pulls, write_batch, every)


def start_sliding_sentiment(
    store: Store, scores: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each forum's mean score over five-hour sliding windows that start every hour, on the hour.

    The state store holds one row per forum and window, regardless of the number of scores.
    """
    windowed_df = (
        scores.filter(F.col(SCORE_COLUMN).isNotNull())
        .groupBy("subreddit", F.window("api_timestamp", "5 hours", "1 hour"))
        .agg(F.count("*").alias("n_scores"), F.avg(SCORE_COLUMN).alias("mean_score"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )
    table = store.table(SLIDING_SENTIMENT)
    return start_stream(
        store,
        table.spec.name,
        windowed_df,
        lambda batch_df, _: table.upsert(batch_df),
        every,
    )


def sliding_sentiment(store: Store) -> DataFrame:
    """Return the current sliding-window aggregates, including incomplete windows."""
    return store.table(SLIDING_SENTIMENT).read()
