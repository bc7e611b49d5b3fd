"""Predicts a post's ``ln(1 + num_comments)`` from features available at publication time.

The model is additive: a global mean plus a few effects. Each effect is the mean residual left by the previous
ones, shrunk toward zero for groups with few posts. Training scans the posts once to aggregate them by feature
combination; later steps use only those aggregates, at most 672 rows per forum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.times import utc_date, utc_hour
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.store.scratch import materialize, materialize_and_measure

# Each effect's feature columns and shrinkage constant (the post count at which it gets half its weight).
EFFECTS = {
    "text_effect": (["has_text"], 20),
    "forum_effect": (["subreddit"], 10),
    "forum_text_effect": (["subreddit", "has_text"], 20),
    "hour_effect": (["hour"], 500),
    "weekday_effect": (["weekday"], 500),
    "adult_effect": (["is_adult"], 500),
}


def with_target(posts: DataFrame) -> DataFrame:
    """Filter to posts with a non-negative comment count and add the target column ``actual``."""
    return posts.filter(F.col("num_comments") >= 0).withColumn(
        "actual", F.log1p("num_comments")
    )


@dataclass(frozen=True)
class EngagementModel:
    """A trained model: the global mean and the effects for each observed feature combination."""

    mean: float | None
    effects: DataFrame
    n_combinations: int

    @classmethod
    def fit(cls, posts: DataFrame) -> EngagementModel:
        """Fit the model on posts that have the target column ``actual``."""
        features = sorted(
            {feature for features, _ in EFFECTS.values() for feature in features}
        )
        totals = (
            _with_features(posts)
            .groupBy(features)
            .agg(F.count("*").alias("n"), F.sum("actual").alias("total"))
        )
        totals, metrics = materialize_and_measure(
            totals, mean=F.sum("total") / F.sum("n"), size=F.count("*")
        )

        n, residual = F.col("n"), F.col("unexplained")
        fitted = totals.withColumn(
            "unexplained", F.col("total") - n * F.lit(metrics["mean"])
        )
        for effect, (features, shrinkage) in EFFECTS.items():
            window = Window.partitionBy(features)
            fitted = fitted.withColumn(
                effect,
                F.sum(residual).over(window) / (F.sum(n).over(window) + shrinkage),
            )
            fitted = fitted.withColumn("unexplained", residual - n * F.col(effect))
        return cls(metrics["mean"], materialize(fitted), metrics["size"])

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted``, which is null if the training set was empty. Unseen feature values contribute 0."""
        joined = _with_features(posts)
        predicted = F.lit(self.mean).cast("double")
        for effect, (features, _) in EFFECTS.items():
            effect_lookup = self.effects.groupBy(features).agg(
                F.first(effect).alias(effect)
            )
            joined = joined.join(
                broadcast_if_small(effect_lookup, self.n_combinations), features, "left"
            )
            predicted += F.coalesce(effect, F.lit(0.0))
        return joined.select(*posts.columns, predicted.alias("predicted"))


def _with_features(posts: DataFrame) -> DataFrame:
    return posts.withColumns(
        {
            "has_text": (F.col("selftext") != "").eqNullSafe(True),
            "hour": utc_hour("api_timestamp"),
            "weekday": F.dayofweek(utc_date("api_timestamp")),
            "is_adult": F.col("over_18").eqNullSafe(True),
        }
    )
