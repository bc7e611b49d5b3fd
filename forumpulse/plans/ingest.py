"""Queries that ingest data into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.jobs import application, export, ingest
from forumpulse.kinds import COMMENT, POST, ContentKind
from forumpulse.plans.settings import RUN_ID, create_scratch_store
from forumpulse.sources.tables import InputTables
from forumpulse.store.scratch import new_scratch_path


def create_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six store tables from existing data and return their schemas and row counts."""
    store = create_scratch_store(spark, data_dir)
    application.create_tables(store)
    return store.describe()


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pulled posts from tracked forums and return the posts table."""
    return _ingest_pulls_and_read(POST, InputTables(spark, data_dir))


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pulled comments from tracked forums and return the comments table."""
    return _ingest_pulls_and_read(COMMENT, InputTables(spark, data_dir))


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts and comments and return ingestion metrics per tracked forum."""
    inputs = InputTables(spark, data_dir)
    return ingest.run_ingest(
        create_scratch_store(spark, data_dir), inputs, inputs["tracked_forums"], RUN_ID
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pulled records and archive rows that fail validation, with their rejection reasons."""
    inputs = InputTables(spark, data_dir)
    return ingest.validate_inputs(
        create_scratch_store(spark), inputs, inputs["tracked_forums"], RUN_ID
    )


def ingest_unseen_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the first pulled record for each comment ID not already in the store."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(spark, data_dir)
    return ingest.ingest_unseen(
        store, COMMENT, inputs["comment_pulls"], inputs["tracked_forums"], RUN_ID
    )


def read_landed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON posts into typed rows, flagging and quarantining malformed lines."""
    lines_df = InputTables(spark, data_dir).for_text_work("landed_lines")
    return ingest.read_landed(create_scratch_store(spark), POST, lines_df, RUN_ID)


def read_landed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON comments into typed rows, flagging and quarantining malformed lines."""
    lines_df = InputTables(spark, data_dir).for_text_work("landed_lines")
    return ingest.read_landed(create_scratch_store(spark), COMMENT, lines_df, RUN_ID)


def ingest_landed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed JSON posts from tracked forums in arrival order and return the posts table."""
    return _ingest_landed_and_read(POST, InputTables(spark, data_dir))


def ingest_landed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed JSON comments from tracked forums in arrival order and return the comments table."""
    return _ingest_landed_and_read(COMMENT, InputTables(spark, data_dir))


def export_comments_by_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all comments partitioned by forum, newest first, and return totals for the exported files."""
    comments_df = InputTables(spark, data_dir)["forum_comments"]
    return export.compute_comment_totals(
        export.export_by_forum(comments_df, new_scratch_path(spark, "export"))
    )


def _ingest_pulls_and_read(kind: ContentKind, inputs: InputTables) -> DataFrame:
    store = create_scratch_store(inputs.spark, inputs.folder)
    ingest.ingest_new_files(store, kind, inputs, inputs["tracked_forums"], RUN_ID)
    return store[kind.items].read()


def _ingest_landed_and_read(kind: ContentKind, inputs: InputTables) -> DataFrame:
    store = create_scratch_store(inputs.spark, inputs.folder)
    ingest.ingest_landed(
        store,
        kind,
        inputs.for_text_work("landed_lines"),
        inputs["tracked_forums"],
        RUN_ID,
    )
    return store[kind.items].read()
