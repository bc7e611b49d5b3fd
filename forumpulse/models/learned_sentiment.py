"""A comment sentiment scorer trained on stored scores: ridge regression on bag-of-words features of the body.

Feature hashing gives the model a fixed size without dropping any words.
Training takes a few dozen passes over the comments, and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.numbers import clip
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.words import StopWords, with_word_lists
from forumpulse.store.scratch import materialize_and_measure


def with_stored_scores(comments: DataFrame, comment_scores: DataFrame) -> DataFrame:
    """Filter to comments with a non-null body and left join their ``stored_score`` on ``uuid``."""
    stored_scores = comment_scores.select("comment_uid", "sentiment_score_title").toDF(
        "uuid", "stored_score"
    )
    comments_with_body = comments.filter(F.col("body").isNotNull()).select(
        "uuid", "api_timestamp", "body"
    )
    return comments_with_body.join(stored_scores, "uuid", "left")


@dataclass(frozen=True)
class LearnedScorer:
    """A trained scorer. Falls back to the mean if the training scores have no variance."""

    stop_words: StopWords
    mean_score: float | None
    regression: PipelineModel | None

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        stop_words: StopWords,
        n_features: int = 1 << 18,
        penalty: float = 5.0,
    ) -> LearnedScorer:
        """Regress ``stored_score`` on the words of ``body``, hashed into ``n_features`` buckets.

        Minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights (L2
        regularization), which keeps the weights of rare words near zero.
        """
        examples, label_stats = materialize_and_measure(
            _with_words(comments.select("body", "stored_score").dropna(), stop_words),
            n=F.count("*"),
            mean=F.avg("stored_score"),
            deviation=F.stddev_samp("stored_score"),
        )
        if not label_stats["deviation"]:
            return cls(stop_words, label_stats["mean"], None)

        # Rescale the penalty because MLlib averages the loss and scales errors by the label's standard deviation.
        reg_param = penalty * label_stats["deviation"] / label_stats["n"]
        stages = [
            HashingTF(numFeatures=n_features, inputCol="words", outputCol="held"),
            Normalizer(inputCol="held", outputCol="features"),
            LinearRegression(
                labelCol="stored_score",
                regParam=reg_param,
                standardization=False,
                solver="l-bfgs",
                tol=1e-7,
            ),
        ]
        return cls(
            stop_words, label_stats["mean"], Pipeline(stages=stages).fit(examples)
        )

    def predict(self, comments: DataFrame) -> DataFrame:
        """Replace ``body`` with ``predicted_score``, clipped to [-1, 1], or null if the training set was empty."""
        if self.regression is None:
            return comments.drop("body").withColumn(
                "predicted_score", F.lit(self.mean_score).cast("double")
            )
        predictions = self.regression.transform(_with_words(comments, self.stop_words))
        score = clip(F.col("prediction"), -1.0, 1.0).alias("predicted_score")
        return predictions.select(*comments.drop("body").columns, score)


def _with_words(comments: DataFrame, stop_words: StopWords) -> DataFrame:
    """Replace ``body`` with ``words``, an array of its distinct tokens."""
    tokenized = with_word_lists(
        clean_text_column(comments.fillna("", ["body"]), "body"), stop_words
    )
    return tokenized.withColumn("words", F.array_distinct("words")).drop("clean_text")
