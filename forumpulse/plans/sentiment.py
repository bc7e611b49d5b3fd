"""Queries that score text sentiment and maintain the score and rolling average tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.jobs import application, maintenance, sentiment
from forumpulse.kinds import COMMENT, KEY_COLUMNS, POST, ContentKind, union_kinds
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.phrase_rules import score_text_with_phrases
from forumpulse.operators.scoring import score_raw_text
from forumpulse.plans.settings import DASHBOARD_RANGE, RUN_ID, create_scratch_store
from forumpulse.sources.tables import InputTables


def score_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each comment body, applying booster, negation and contrast rules."""
    inputs = InputTables(spark, data_dir)
    bodies_df = (
        inputs.for_text_work("forum_comments")
        .select("uuid", "api_timestamp", "body")
        .dropna(subset="body")
    )
    return score_raw_text(bodies_df, "body", inputs["lexicon"]).drop("api_timestamp")


def score_text_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles and comment bodies with all rules, including idioms, dampeners and special-case negations."""
    inputs = InputTables(spark, data_dir)

    def select_text(kind: ContentKind) -> DataFrame:
        return (
            inputs.for_text_work(kind.items)
            .select("uuid", *KEY_COLUMNS, kind.text)
            .withColumnRenamed(kind.text, "text")
        )

    cleaned_df = clean_text_column(
        union_kinds(select_text).dropna(subset="text"), "text"
    )
    return score_text_with_phrases(
        cleaned_df,
        "clean_text",
        inputs["lexicon"],
        inputs.optional_list("lexicon_phrases"),
    )


def score_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unscored posts and return the updated post score table."""
    return _update_and_read_scores(POST, InputTables(spark, data_dir))


def score_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unscored comments and return the updated comment score table."""
    return _update_and_read_scores(COMMENT, InputTables(spark, data_dir))


def post_sentiment_rolling_5h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the post averages table: the per-forum mean over a trailing five-hour window at each score."""
    return _build_averages_table(POST, spark, data_dir)


def comment_sentiment_rolling_5h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comment averages table: the per-forum mean over a trailing five-hour window at each score."""
    return _build_averages_table(COMMENT, spark, data_dir)


def sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new posts and comments, refresh the rolling averages, and return scores with their averages."""
    return sentiment.run_sentiment(
        create_scratch_store(spark, data_dir), InputTables(spark, data_dir)["lexicon"]
    )


def refresh_changed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build initial averages, score pending comments, and return the averages written by the incremental refresh."""
    store = create_scratch_store(spark, data_dir)
    store[COMMENT.scores].create()
    sentiment.refresh_averages(store, COMMENT)

    sentiment.score_pending(store, COMMENT, InputTables(spark, data_dir)["lexicon"])
    sentiment.refresh_averages(store, COMMENT)
    return sentiment.get_last_refresh(store, COMMENT)


def rescore_all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all titles with the current lexicon and summarize score changes per forum."""
    return sentiment.rescore_all(
        create_scratch_store(spark, data_dir),
        POST,
        InputTables(spark, data_dir)["lexicon"],
        RUN_ID,
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows, drop orphaned scores, backfill missing scores, and return rows with scores and averages."""
    return maintenance.repair_store(
        create_scratch_store(spark, data_dir),
        InputTables(spark, data_dir)["lexicon"],
        RUN_ID,
    )


def pulls_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest, score, compute rolling averages and return both dashboard panels."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(spark, data_dir)
    return application.run_application(store, inputs, RUN_ID, DASHBOARD_RANGE)


def _update_and_read_scores(kind: ContentKind, inputs: InputTables) -> DataFrame:
    store = create_scratch_store(inputs.spark, inputs.folder)
    sentiment.score_pending(store, kind, inputs["lexicon"])
    return store[kind.scores].read()


def _build_averages_table(
    kind: ContentKind, spark: SparkSession, data_dir: str
) -> DataFrame:
    store = create_scratch_store(spark, data_dir)
    sentiment.refresh_averages(store, kind)
    return store[kind.averages].read()
