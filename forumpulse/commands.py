"""CLI command handlers. The first line of each docstring is used as the command's help text."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumpulse.analytics.incoming import archive_number_profile, archive_text_profile
from forumpulse.analytics.series import TimeRange
from forumpulse.jobs import application, maintenance
from forumpulse.jobs.export import export_by_forum
from forumpulse.jobs.ingest import (
    ingest_landed,
    ingest_unseen,
    load_archive,
    run_ingest,
    validate_inputs,
)
from forumpulse.jobs.report import write_report
from forumpulse.jobs.sentiment import rescore_all, run_sentiment
from forumpulse.plans.index import QUERIES
from forumpulse.schemas import INPUT_TABLES
from forumpulse.sources import word_lists
from forumpulse.sources.archive import NUMBER_CELLS
from forumpulse.sources.files import read_archive_csv, read_landed_files
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import TABLES, Store
from forumpulse.streaming.named import STREAMS


def add_lists(store: Store, inputs: InputTables, options: Namespace) -> None:
    """Set the tracked forums, lexicon or stop words for future runs, without modifying any table."""
    spark = inputs.spark
    if options.forums:
        store.editions("tracked_forums").publish(_resolve_forums(inputs, options))
    if options.lexicon:
        store.editions("lexicon").publish(
            word_lists.read_lexicon(spark, options.lexicon)
        )
    if options.stop_words == "english":
        store.editions("stop_words").publish(word_lists.english_stop_words(spark))
    elif options.stop_words:
        store.editions("stop_words").publish(
            word_lists.read_stop_words(spark, options.stop_words)
        )


def replace_lexicon(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Replace the lexicon from a file of valence ratings and rescore texts that contain a changed word."""
    return maintenance.replace_lexicon(
        store, word_lists.read_lexicon(store.spark, options.files)
    )


def change_forums(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Replace the tracked forums and reprocess quarantined records for newly added forums."""
    return maintenance.update_tracked_forums(
        store, _resolve_forums(inputs, options), options.run_id
    )


def repair(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Remove duplicate rows and orphaned scores, backfill missing scores and recompute the averages."""
    return maintenance.repair_store(store, inputs["lexicon"], options.run_id)


def refused(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Show quarantined pull records with their rejection reasons."""
    source = options.kind.pulls
    return store.quarantined(
        source, StructType([*INPUT_TABLES[source]]).add("reason", "string")
    )


def create_tables(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Create the missing store tables from the data folder, and list their columns and row counts."""
    application.create_tables(store)
    return store.describe()


def ingest(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Ingest newly pulled posts and comments, and report the results per forum."""
    return run_ingest(store, inputs, _resolve_forums(inputs, options), options.run_id)


def ingest_new(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Ingest only the pulled records whose id is not already in the store."""
    return ingest_unseen(
        store,
        options.kind,
        inputs[options.kind.pulls],
        _resolve_forums(inputs, options),
        options.run_id,
    )


def load_json(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Ingest records from JSON Lines files."""
    lines = read_landed_files(store.spark, options.files, options.kind)
    return ingest_landed(
        store, options.kind, lines, _resolve_forums(inputs, options), options.run_id
    )


def profile_csv(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Profile one column of a CSV dump before loading it."""
    profile_column = (
        archive_number_profile
        if options.column in NUMBER_CELLS
        else archive_text_profile
    )
    return profile_column(read_archive_csv(store.spark, options.files), options.column)


def load_csv(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Ingest posts from a CSV dump."""
    return load_archive(
        store, read_archive_csv(store.spark, options.files), options.run_id
    )


def validate(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """List and quarantine invalid records, without modifying any table."""
    return validate_inputs(
        store, inputs, _resolve_forums(inputs, options), options.run_id
    )


def sentiment(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Score unscored posts and comments, and refresh the rolling averages."""
    return run_sentiment(store, inputs["lexicon"])


def rescore(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Rescore all posts or comments, and report how much the scores changed."""
    return rescore_all(store, options.kind, inputs["lexicon"], options.run_id)


def run(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Ingest and score records, update the rolling averages and build both dashboard panels."""
    return application.run_application(
        store,
        inputs,
        options.run_id,
        _resolve_time_range(options),
        _resolve_forums(inputs, options),
    )


def dashboard(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Build both dashboard panels from the stored averages."""
    return application.build_dashboard(store, _resolve_time_range(options))


def report(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Write the chart data for the exploratory analysis of stored posts."""
    posts = store["forum_posts"].read()
    return write_report(
        posts, inputs.stop_words(), inputs["lexicon"], options.destination
    )["bar_charts"]


def export(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Export stored posts or comments partitioned by forum, and report the row counts."""
    return (
        export_by_forum(store[options.kind.items].read(), options.destination)
        .groupBy("subreddit")
        .count()
    )


def show(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Show a store table, newest first, optionally filtered by forum or column value."""
    table = store[options.table]
    df = table.read() if options.forum is None else table.read_forum(options.forum)
    for column, value in options.match:
        df = df.filter(F.col(column) == value)
    return df.orderBy(F.desc(table.spec.time), "subreddit")


def superseded(store: Store, inputs: InputTables, options: Namespace) -> None:
    """Print the main tables' folders referenced only by old versions, for a retention job to expire."""
    for name in TABLES:
        for folder in store[name].superseded_folders(options.keep_versions):
            print(folder)


def stream(store: Store, inputs: InputTables, options: Namespace) -> None:
    """Start or resume a streaming query over the files in the data folder."""
    STREAMS[options.stream].start(
        store, inputs, options.every, options.files_per_batch
    ).awaitTermination()


def query(store: Store, inputs: InputTables, options: Namespace) -> DataFrame:
    """Run a named query against the data folder without modifying it."""
    return QUERIES[options.query](inputs.spark, inputs.folder, **options.set)


def _resolve_forums(inputs: InputTables, options: Namespace) -> DataFrame:
    if options.forums:
        return word_lists.create_lookup_table(inputs.spark, "subreddit", options.forums)
    return inputs["tracked_forums"]


def _resolve_time_range(options: Namespace) -> TimeRange:
    end = options.end or datetime.now(UTC)
    return TimeRange(options.start, end) if options.start else TimeRange.until(end)
