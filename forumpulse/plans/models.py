"""Queries that train models. Predictive models train on rows before ``cutoff`` and are tested on later rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumpulse.models import (
    engagement,
    evaluation,
    learned_sentiment,
    topics,
    word_vectors,
)
from forumpulse.models.forum_classifier import ForumClassifier
from forumpulse.models.lexicon_expansion import suggest_valences
from forumpulse.operators.cleaning import clean_fields
from forumpulse.plans.settings import RUN_ID, TRAINING_CUTOFF, create_scratch_store
from forumpulse.sources.tables import InputTables
from forumpulse.store.scratch import materialize

log = logging.getLogger(__name__)


def forum_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a text classifier and predict the forum of each post in the test set."""
    inputs = InputTables(spark, data_dir)
    train_df, test_df = evaluation.split_by_time(
        inputs.for_text_work("forum_posts"), cutoff
    )
    predictions_df = ForumClassifier.fit(train_df, inputs.stop_words()).predict(test_df)
    return _save_and_evaluate(
        "forum_classifier",
        predictions_df,
        evaluation.accuracy,
        "subreddit",
        "predicted_forum",
    )


def learned_comment_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a lexicon-free model on stored scores and predict sentiment for each comment in the test set."""
    inputs = InputTables(spark, data_dir)
    comments_df = learned_sentiment.with_stored_scores(
        inputs.for_text_work("forum_comments"), inputs["comment_scores"]
    )
    train_df, test_df = evaluation.split_by_time(comments_df, cutoff)
    scorer = learned_sentiment.LearnedScorer.fit(train_df, inputs.stop_words())
    predictions_df = scorer.predict(test_df).select(
        "uuid", "stored_score", "predicted_score"
    )
    return _save_and_evaluate(
        "learned_sentiment",
        predictions_df,
        evaluation.squared_error,
        "stored_score",
        "predicted_score",
    )


def post_engagement_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train an engagement model and return predicted and actual ln(1 + comments) for each post in the test set."""
    posts_df = engagement.with_target(InputTables(spark, data_dir)["forum_posts"])
    train_df, test_df = evaluation.split_by_time(posts_df, cutoff)
    predictions_df = (
        engagement.EngagementModel.fit(train_df)
        .predict(test_df)
        .select("uuid", "actual", "predicted")
    )
    return _save_and_evaluate(
        "post_engagement",
        predictions_df,
        evaluation.squared_error,
        "actual",
        "predicted",
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest valences for title words missing from the lexicon."""
    inputs = InputTables(spark, data_dir)
    return suggest_valences(
        inputs.for_text_work("forum_posts"), inputs.stop_words(), inputs["lexicon"]
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten topics from the posts, with their top words, share of each forum and sentiment."""
    inputs = InputTables(spark, data_dir)
    return topics.discover_topics(
        inputs.for_text_work("forum_posts"), inputs.stop_words(), inputs["lexicon"]
    )


def similar_words(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Use word vectors to find the five nearest neighbours of each frequent word in posts and comments."""
    inputs = InputTables(spark, data_dir)
    posts_df = clean_fields(inputs.for_text_work("forum_posts"))
    comments_df = clean_fields(inputs.for_text_work("forum_comments"), ["body"])
    return word_vectors.find_similar_words(
        posts_df.unionByName(comments_df), inputs.stop_words(), min_count=min_count
    )


def _save_and_evaluate(
    model_name: str,
    predictions_df: DataFrame,
    metric_fn: Callable[[DataFrame, str, str], DataFrame],
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Materialize the predictions, then write and log their evaluation metrics."""
    predictions_df = materialize(predictions_df)
    metrics_df = create_scratch_store(predictions_df.sparkSession).report(
        model_name, RUN_ID, metric_fn(predictions_df, label_col, prediction_col)
    )
    log.info("%s on later rows: %s", model_name, metrics_df.first().asDict())
    return predictions_df
