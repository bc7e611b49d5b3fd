"""Maintenance jobs for a live store: replace the lexicon, update the tracked forums and repair tables.

Each job can be interrupted at any point. Rerunning with the same arguments completes the remaining work and
returns the same result as an uninterrupted run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.analytics.series import SCORE_COLUMN, compute_rolling_averages
from forumpulse.functions.text import tokenize
from forumpulse.jobs.branches import run_branches
from forumpulse.jobs.ingest import forum_totals, ingest_pulls
from forumpulse.jobs.sentiment import score_rows, find_unscored, update_sentiment
from forumpulse.kinds import KEY_COLUMNS, KINDS, ContentKind, union_kinds
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    word_join_condition,
)
from forumpulse.schemas import INPUT_TABLES
from forumpulse.sources.pulls import flat_column
from forumpulse.store.catalog import Store
from forumpulse.store.runs import compute_checksums
from forumpulse.store.scratch import materialize
from forumpulse.store.table import KeyedTable

_LEXICON = "lexicon"


def replace_lexicon(store: Store, lexicon: DataFrame) -> DataFrame:
    """Publish ``lexicon`` to the store, rescore texts that contain a changed word, and update the averages.

    Returns each text's key, whether the latest lexicon change ``rescored`` it, its ``old_score`` before that change,
    and its ``new_score`` and ``new_avg``. Reapplying the current edition does not rescore anything.
    """
    editions = store.editions("lexicon")
    edition = editions.publish(lexicon)
    current_lexicon = editions.read(edition)

    def apply_lexicon(kind: ContentKind) -> DataFrame:
        scores = store[kind.scores]
        applied_edition = scores.version().last_step(_LEXICON) or 0
        if applied_edition < edition:
            # Existing scores may come from any edition since the last fully applied one.
            prior_lexicons = [
                editions.read(number)
                for number in range(applied_edition, edition)
                if editions.exists(number)
            ]
            affected_items = _filter_containing_words(
                kind,
                store[kind.items].read(),
                _find_changed_words(
                    [*(prior_lexicons or [current_lexicon.limit(0)]), current_lexicon]
                ),
            )
            scores.upsert(
                score_rows(kind, affected_items, current_lexicon),
                step=(_LEXICON, edition),
            )
        update_sentiment(store, kind, current_lexicon)
        return _get_last_rescoring(store, kind)

    return union_kinds(run_branches(store.spark, apply_lexicon, KINDS).get)


def update_tracked_forums(store: Store, forums: DataFrame, run_id: str) -> DataFrame:
    """Publish ``forums`` as the tracked forum list and reprocess quarantined pull records against it.

    Rows of dropped forums are retained. For each kind and each forum in the old or new list, returns its
    ``status``, the number of recovered records, and the resulting metrics from ``with_forum_status``.
    """
    editions = store.editions("tracked_forums")
    run_log = store.runs("forum_changes")
    run_log.claim(run_id, compute_checksums(forums))
    old_forums = editions.read(
        run_log.note(run_id, "old_edition", editions.latest_number())
    )
    new_forums = editions.read(
        run_log.note(
            run_id,
            "new_edition",
            None if run_log.is_finished(run_id) else editions.publish(forums),
        )
    )
    status = (
        F.when(F.isnull("is_old"), "added")
        .when(F.isnull("is_new"), "dropped")
        .otherwise("kept")
    )
    all_forums = old_forums.withColumn("is_old", F.lit(True)).join(
        new_forums.withColumn("is_new", F.lit(True)), "subreddit", "full"
    )

    def reprocess_quarantined(kind: ContentKind) -> DataFrame:
        with store.retrying(
            kind.pulls, run_id, INPUT_TABLES[kind.pulls]
        ) as quarantined:
            ingest_summary = ingest_pulls(
                store, kind, quarantined, new_forums, f"recovered-{run_id}"
            )
        metrics = all_forums.select("subreddit", status.alias("status")).join(
            ingest_summary, "subreddit", "left"
        )
        metrics = metrics.fillna(0, ["n_records"]).withColumnRenamed(
            "n_records", "n_recovered"
        )
        return store.report(
            f"forum_changes/{kind.pulls}",
            run_id,
            with_forum_status(store, kind, metrics),
        )

    reports = run_branches(store.spark, reprocess_quarantined, KINDS)
    run_log.finish(run_id)
    return union_kinds(reports.get)


def with_forum_status(store: Store, kind: ContentKind, forums: DataFrame) -> DataFrame:
    """Add the quarantined record count, stored row count and latest timestamp for each ``subreddit``."""
    quarantine_counts = (
        store.quarantined(kind.pulls, INPUT_TABLES[kind.pulls])
        .groupBy(flat_column(kind, "subreddit").alias("subreddit"))
        .agg(F.count_distinct("record_no").alias("n_refused"))
    )
    return (
        forums.join(quarantine_counts, "subreddit", "left")
        .join(forum_totals(store[kind.items].read()), "subreddit", "left")
        .fillna(0, ["n_refused", "n_rows"])
    )


def repair_store(store: Store, lexicon: DataFrame, run_id: str) -> DataFrame:
    """Remove duplicate rows and orphaned scores, backfill missing scores and recompute the averages.

    Deduplicates by forum and id, keeping the earliest row. Removed rows are quarantined per table and
    counted in the ``repairs`` report. Returns each remaining row with its score, its average and a
    ``score_state`` of ``kept`` (existing score), ``new`` (backfilled) or ``none`` (no score).
    """

    def quarantine_and_delete(
        table: KeyedTable, df: DataFrame, reason: str
    ) -> DataFrame:
        quarantined = store.quarantine(
            table.spec.name, run_id, df.withColumn("reason", F.lit(reason))
        )
        table.upsert(
            quarantined.limit(0), remove=quarantined, step=("removing", run_id)
        )
        return quarantined.agg(
            F.lit(table.spec.name).alias("table_name"), F.count("*").alias("n_removed")
        )

    def repair_tables(kind: ContentKind) -> DataFrame:
        items = store[kind.items]
        scores = store[kind.scores]
        averages = store[kind.averages]
        removal_counts = [
            quarantine_and_delete(
                items, _find_duplicate_rows(items.read()), "stored_twice"
            )
        ]
        item_keys = items.read().select(F.col("uuid").alias(kind.uid), *KEY_COLUMNS)
        removal_counts.append(
            quarantine_and_delete(
                scores,
                scores.read().join(item_keys, item_keys.columns, "left_anti"),
                "no_such_row",
            )
        )
        unscored = find_unscored(kind, items.read(), scores.read())
        scores_version = scores.upsert(
            score_rows(kind, unscored, lexicon), step=("scoring after repair", run_id)
        )

        expected_averages = materialize(compute_rolling_averages(scores.read()))
        orphaned_averages = (
            averages.read()
            .join(expected_averages, averages.spec.key, "left_anti")
            .select(averages.spec.schema.names)
        )
        removal_counts.append(
            quarantine_and_delete(averages, orphaned_averages, "no_such_score")
        )
        averages.upsert(
            expected_averages.subtract(
                averages.read().select(expected_averages.columns)
            ).withColumn("uuid", F.uuid())
        )
        store.report(
            f"repairs/{kind.items}", run_id, reduce(DataFrame.union, removal_counts)
        )

        new_keys = scores.written_by(scores_version).select(
            *KEY_COLUMNS, F.lit("new").alias("score_state")
        )
        score_state = F.coalesce(
            "score_state", F.when(F.isnull(kind.uid), "none").otherwise("kept")
        ).alias("score_state")
        repaired_df = _with_score_and_average(
            store,
            kind,
            items.read()
            .select("uuid", *KEY_COLUMNS)
            .join(new_keys, KEY_COLUMNS, "left"),
        )
        return repaired_df.select(
            "uuid",
            *KEY_COLUMNS,
            score_state,
            F.col(SCORE_COLUMN).alias("sentiment_score"),
            "sentiment_score_avg",
        )

    run_log = store.runs("repairs")
    if run_log.is_finished(run_id) and not store[KINDS[0].items].version().has_applied(
        ("removing", run_id)
    ):
        raise ValueError(
            f"the run id {run_id!r} belongs to an earlier repair; choose a new one"
        )
    results = run_branches(store.spark, repair_tables, KINDS)
    run_log.finish(run_id)
    return union_kinds(results.get)


def _find_changed_words(lexicons: list[DataFrame]) -> DataFrame:
    """Return the words whose entry is missing or different in any of the lexicons."""
    entries = reduce(DataFrame.union, [lexicon.distinct() for lexicon in lexicons])
    changed_entries = (
        entries.groupBy(entries.columns).count().filter(F.col("count") < len(lexicons))
    )
    return materialize(changed_entries.select("word").distinct())


def _filter_containing_words(
    kind: ContentKind, items: DataFrame, words: DataFrame
) -> DataFrame:
    """Return the items whose text contains any of ``words`` as a token. Only keys are shuffled to find them."""
    matches = (
        clean_text_column(items.select(*KEY_COLUMNS, kind.text), kind.text)
        .select(
            *KEY_COLUMNS, F.explode(tokenize("clean_text", min_length=2)).alias("token")
        )
        .join(
            broadcast_if_small(words),
            word_join_condition(F.col("token"), F.col("word")),
            "left_semi",
        )
    )
    return lookup_join(
        items, matches.select(KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    )


def _get_last_rescoring(store: Store, kind: ContentKind) -> DataFrame:
    scores = store[kind.scores]
    old_scores = scores.read()
    rescored = scores.read().limit(0)
    if scores.version().last_step(_LEXICON):
        version = scores.version_made_by(_LEXICON)
        old_scores = scores.read(scores.version_before(version))
        rescored = scores.written_by(version)
    texts = (
        store[kind.items]
        .read()
        .filter(F.col(kind.text).isNotNull())
        .select(KEY_COLUMNS)
        .join(
            rescored.select(*KEY_COLUMNS, F.lit(True).alias("rescored")),
            KEY_COLUMNS,
            "left",
        )
        .join(
            old_scores.select(*KEY_COLUMNS, F.col(SCORE_COLUMN).alias("old_score")),
            KEY_COLUMNS,
            "left",
        )
        .fillna(False, ["rescored"])
    )
    new_score_columns = [
        F.col(SCORE_COLUMN).alias("new_score"),
        F.col("sentiment_score_avg").alias("new_avg"),
    ]
    return _with_score_and_average(store, kind, texts).select(
        *KEY_COLUMNS, "rescored", "old_score", *new_score_columns
    )


def _with_score_and_average(
    store: Store, kind: ContentKind, df: DataFrame
) -> DataFrame:
    averages = (
        store[kind.averages]
        .read()
        .drop("uuid")
        .withColumnRenamed("ingest_timestamp", "api_timestamp")
    )
    return df.join(store[kind.scores].read(), KEY_COLUMNS, "left").join(
        averages, KEY_COLUMNS, "left"
    )


def _find_duplicate_rows(items: DataFrame) -> DataFrame:
    """Return the rows that have the same forum and id as a row with an earlier timestamp."""
    first_seen = (
        items.filter(F.col("id").isNotNull())
        .groupBy("subreddit", "id")
        .agg(F.min("api_timestamp").alias("first_time"), F.count("*").alias("n_rows"))
    )
    duplicates = lookup_join(
        items, first_seen.filter(F.col("n_rows") > 1), ["subreddit", "id"]
    )
    return duplicates.filter(F.col("api_timestamp") > F.col("first_time")).select(
        items.columns
    )
