"""Running counts. Each micro-batch writes only the totals that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumpulse.functions.times import truncate_to_hour
from forumpulse.kinds import COMMENT, KEY_COLUMNS
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.operators.words import StopWords, words
from forumpulse.schemas import BIGINT, STRING, TIMESTAMP, struct
from forumpulse.sources.pulls import validate_pulls
from forumpulse.store.catalog import Store
from forumpulse.store.scratch import cached
from forumpulse.store.table import TableSpec
from forumpulse.streaming.runner import batch_run_id, start_stream

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    struct(subreddit=STRING, hour_start=TIMESTAMP, n_records=BIGINT, n_comments=BIGINT),
    time="hour_start",
)

# Deduplication state: the record numbers and comment ids already counted. ``counter`` names the count each belongs to.
_HOURLY_IDENTITIES = TableSpec(
    "hourly_identities",
    struct(subreddit=STRING, hour_start=TIMESTAMP, counter=STRING, identity=STRING),
    time="hour_start",
    other_keys=("counter", "identity"),
)

_TITLE_WORDS = "title_words"
_WORD_TOTALS_SCHEMA = struct(
    subreddit=STRING,
    word=STRING,
    n_occurrences=BIGINT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)


def start_hourly_activity(
    store: Store,
    comment_pulls: DataFrame,
    tracked_forums: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct counts of accepted records and comments per forum and UTC hour.

    A comment can be pulled again at any time, so deduplication state can never expire. It is kept in a store
    table instead of executor state, and each batch adds only the ids missing from the partitions for its hours.
    """
    ids_table = store.table(_HOURLY_IDENTITIES)
    activity_table = store.table(HOURLY_ACTIVITY)
    hour_key = HOURLY_ACTIVITY.key
    id_columns = {
        "n_records": F.col("record_no").cast("string"),
        "n_comments": F.col("id"),
    }
    count_exprs = [
        F.count_if(F.col("counter") == name).alias(name) for name in id_columns
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = (activity_table.spec.name, batch_id)
        id_key = _HOURLY_IDENTITIES.key
        with cached(batch_df.distinct()) as incoming_df:
            candidates_df = ids_table.read_near(
                incoming_df.select("hour_start", "subreddit")
            )
            seen_df = candidates_df.join(
                broadcast_if_small(incoming_df), id_key, "left_semi"
            )
            new_df = ids_table.written_by(
                ids_table.upsert(
                    incoming_df.join(seen_df, id_key, "left_anti"), step=step
                )
            )
        delta_df = new_df.groupBy(hour_key).agg(*count_exprs)
        existing_df = activity_table.read_near(
            new_df.select("hour_start", "subreddit")
        ).join(delta_df, hour_key, "left_semi")
        sum_exprs = [F.sum(name).alias(name) for name in id_columns]
        activity_table.upsert(
            existing_df.unionByName(delta_df).groupBy(hour_key).agg(*sum_exprs),
            step=step,
        )

    ids_df = (
        validate_pulls(COMMENT, comment_pulls, tracked_forums)
        .accepted.withColumns(
            {"hour_start": truncate_to_hour("api_timestamp"), **id_columns}
        )
        .unpivot(hour_key, list(id_columns), "counter", "identity")
        .filter(F.col("identity").isNotNull())
    )
    return start_stream(store, activity_table.spec.name, ids_df, write_batch, every)


def hourly_activity(store: Store) -> DataFrame:
    """Return the current counts per forum and hour."""
    return store.table(HOURLY_ACTIVITY).read()


def start_word_counts(
    store: Store, posts: DataFrame, stop_words: StopWords, every: str | None = None
) -> StreamingQuery:
    """Count title words per forum, tracking when each was first and last seen.

    The state store holds one row per forum and word, regardless of the number of posts. The key has no time
    column to partition a table by, so each batch appends its updated totals.
    """
    word_counts_df = (
        words(
            clean_text_column(posts.select(*KEY_COLUMNS, "title"), "title"), stop_words
        )
        .groupBy("subreddit", "word")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.min("api_timestamp").alias("first_seen"),
            F.max("api_timestamp").alias("last_seen"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch skips the append, but Spark commits its state only if the batch is fully consumed.
        with cached(batch_df):
            batch_df.count()
            store.append(_TITLE_WORDS, batch_run_id(_TITLE_WORDS, batch_id), batch_df)

    return start_stream(store, _TITLE_WORDS, word_counts_df, write_batch, every)


def title_words(store: Store) -> DataFrame:
    """Return the current counts per forum and word. Totals increase monotonically, so the maximum is the latest."""
    return (
        store.appended(_TITLE_WORDS, _WORD_TOTALS_SCHEMA)
        .groupBy("subreddit", "word")
        .agg(
            F.max("n_occurrences").alias("n_occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
