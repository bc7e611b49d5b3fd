"""Streaming ingestion that handles late, duplicate and out-of-order records."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse.jobs.branches import run_steps
from forumpulse.jobs.record_order import upsert_records
from forumpulse.kinds import KINDS, ContentKind
from forumpulse.schemas import BIGINT, STRING, TIMESTAMP, struct
from forumpulse.sources import landed
from forumpulse.sources.pulls import validate_pulls
from forumpulse.store.catalog import Store
from forumpulse.store.scratch import cached
from forumpulse.streaming.runner import batch_run_id_glob, batch_run_id, start_stream

_UNKNOWN_FEEDS = "landed_unknown"


def start_ingest(
    store: Store,
    kind: ContentKind,
    pulls: DataFrame,
    tracked_forums: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of pulled records into the posts or comments table."""
    stream_name = f"ingest_{kind.pulls}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(
            store, kind, batch_df, tracked_forums, batch_run_id(stream_name, batch_id)
        )

    return start_stream(store, stream_name, pulls, write_batch, every)


def ingest_batch(
    store: Store,
    kind: ContentKind,
    pulls: DataFrame,
    tracked_forums: DataFrame,
    run_id: str,
) -> None:
    """Upsert valid records and quarantine the rest. ``record_no``, not arrival order, determines which is latest."""
    validated = validate_pulls(kind, pulls, tracked_forums)
    run_steps(
        store.spark,
        upsert=lambda: upsert_records(
            store, kind, validated.accepted, ("stream_ingest", run_id)
        ),
        quarantine=lambda: store.quarantine(kind.pulls, run_id, validated.refused),
    )


def start_landing(
    store: Store, lines: DataFrame, tracked_forums: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of JSON lines into typed rows.

    Valid rows are appended to ``landed/posts`` and ``landed/comments``. Rejected rows and lines from
    unknown feeds are quarantined with their raw text.
    """

    def write_feed(kind: ContentKind, batch_df: DataFrame, run_id: str) -> None:
        with cached(landed.parse_lines(kind, batch_df)) as parsed_df:
            validated = landed.validate_lines(kind, parsed_df, tracked_forums)
            store.append(f"landed/{kind}s", run_id, validated.accepted)
            store.quarantine(f"landed_{kind}s", run_id, validated.refused)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id("landing", batch_id)
        feed_writers = {
            kind.name: partial(write_feed, kind, batch_df, run_id) for kind in KINDS
        }
        unknown_df = batch_df.filter(
            ~F.col("kind").isin(*feed_writers).eqNullSafe(True)
        ).withColumn("reason", F.lit("invalid"))
        run_steps(
            store.spark,
            **feed_writers,
            others=lambda: store.quarantine(_UNKNOWN_FEEDS, run_id, unknown_df),
        )

    return start_stream(store, "landing", lines, write_batch, every)


def landing_outcomes(store: Store) -> DataFrame:
    """Return the outcome of each line in the landing stream, read from the landed and quarantine outputs."""
    parsed_fields = {"id": STRING, "subreddit": STRING, "api_timestamp": TIMESTAMP}
    rejected_schema = struct(
        line_no=BIGINT, kind=STRING, reason=STRING, **parsed_fields
    )
    run_glob = batch_run_id_glob("landing")
    outcome_dfs = [
        store.appended(f"quarantine/{source}", rejected_schema, run_glob)
        for source in (*(f"landed_{kind}s" for kind in KINDS), _UNKNOWN_FEEDS)
    ]
    for kind in KINDS:
        accepted_df = store.appended(
            f"landed/{kind}s", struct(record_no=BIGINT, **parsed_fields)
        )
        outcome_dfs.append(
            accepted_df.select(
                "record_no", F.lit(kind.name), F.lit("accepted"), *parsed_fields
            )
        )
    return reduce(DataFrame.union, outcome_dfs).withColumnRenamed("reason", "outcome")
