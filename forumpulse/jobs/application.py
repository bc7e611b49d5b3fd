"""End-to-end pipeline: create the store tables, ingest and score records, and build the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forumpulse.analytics.series import TimeRange, build_panel_series
from forumpulse.jobs.branches import run_branches
from forumpulse.jobs.ingest import ingest_new_files
from forumpulse.jobs.sentiment import update_sentiment
from forumpulse.kinds import KINDS, ContentKind, union_kinds
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import TABLES, Store


def create_tables(store: Store) -> None:
    """Create any of the six tables that are missing, loading seed data where available."""
    run_branches(store.spark, lambda name: store[name].create(), TABLES)


def run_application(
    store: Store,
    inputs: InputTables,
    run_id: str,
    time_range: TimeRange,
    tracked_forums: DataFrame | None = None,
) -> DataFrame:
    """Ingest and score new posts and comments, update the rolling averages, and return both dashboard panels.

    Upserts into all six tables, creating any that are missing. If interrupted at any stage, rerunning
    with the same ``run_id`` performs only the remaining work.
    """

    def ingest_and_score(kind: ContentKind) -> None:
        ingest_new_files(
            store, kind, inputs, tracked_forums or inputs["tracked_forums"], run_id
        )
        update_sentiment(store, kind, inputs["lexicon"])

    run_branches(store.spark, ingest_and_score, KINDS)
    return build_dashboard(store, time_range)


def build_dashboard(store: Store, time_range: TimeRange) -> DataFrame:
    """Build the post and comment panels from the stored averages."""
    panels = union_kinds(
        lambda kind: build_panel_series(
            store[kind.averages].read_between(*time_range), time_range
        )
    )
    return panels.select("kind", "subreddit", "ingest_timestamp", "sentiment_score_avg")
