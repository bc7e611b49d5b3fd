"""Predicts a post's forum using multinomial naive Bayes with add-one smoothing.

Training is a word count and the model is a DataFrame, so there is no limit on vocabulary size or forum count.
Each row holds a word's counts for a block of forums, so one lookup scores the whole block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.models.texts import combine_post_text
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.operators.words import StopWords, words
from forumpulse.store.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class ForumClassifier:
    """A trained classifier.

    Attributes:
        forums: Training ``n_posts`` and ``n_words`` per ``subreddit``; ``forum_no`` ranks by descending post count.
        counts: One row per ``word`` and ``block``, with a count per forum in the block and the global count ``n_all``.
    """

    stop_words: StopWords
    forums: DataFrame
    counts: DataFrame
    n_forums: int
    n_occurrences: int
    vocabulary_size: int

    @classmethod
    def fit(
        cls, posts: DataFrame, stop_words: StopWords, forums_per_block: int = 64
    ) -> ForumClassifier:
        tokens = words(combine_post_text(posts, ["subreddit"]), stop_words)
        word_counts = materialize(tokens.groupBy("word", "subreddit").count())
        forums, metrics = materialize_and_measure(
            _build_forum_index(posts, word_counts), n_forums=F.count("*")
        )
        n_forums = metrics["n_forums"]

        width = max(min(n_forums, forums_per_block), 1)
        pivot_aggs = [
            F.expr(f"sum(if(forum_no = block * {width} + {i}, count, 0)) AS seat_{i}")
            for i in range(width)
        ]
        counts, totals = materialize_and_measure(
            word_counts.join(broadcast_if_small(forums, n_forums), "subreddit")
            .withColumn(
                "block",
                F.explode(F.sequence(F.lit(0), F.lit(math.ceil(n_forums / width) - 1))),
            )
            .groupBy("word", "block")
            .agg(F.sum("count").alias("n_all"), *pivot_aggs),
            n_occurrences=F.sum(F.when(F.col("block") == 0, F.col("n_all"))),
            n_words=F.count_if(F.col("block") == 0),
        )
        return cls(
            stop_words,
            forums,
            counts,
            n_forums,
            totals["n_occurrences"] or 0,
            totals["n_words"],
        )

    def predict(
        self, posts: DataFrame, max_broadcast_cells: int = 8_000_000
    ) -> DataFrame:
        """Return each post's ``uuid``, ``subreddit`` and ``predicted_forum`` (null if the training set was empty).

        Only the title and text are used. Ties go to the larger forum, and posts with no in-vocabulary words
        fall back to the largest forum.
        """

        def build_rank_key(forum: Column, index: Column) -> Column:
            log_normalizer = F.log(forum["n_words"] + self.vocabulary_size)
            log_posterior = (
                F.log(forum["n_posts"])
                + F.get("evidence", index)
                - F.col("n_known") * log_normalizer
            )
            return F.struct(
                log_posterior, -forum["forum_no"], forum["subreddit"].alias("forum")
            )

        blocks = self.forums.groupBy(
            F.floor(F.col("forum_no") / len(self._seats)).alias("block")
        ).agg(
            F.sort_array(
                F.collect_list(F.struct("forum_no", "subreddit", "n_posts", "n_words"))
            ).alias("forums")
        )
        predictions = (
            self._evidence(
                posts, max_common=max(max_broadcast_cells // max(self.n_forums, 1), 1)
            )
            .groupBy("uuid", "block")
            .agg(
                F.count("*").alias("n_known"),
                F.array(*map(F.sum, self._seats)).alias("evidence"),
            )
            .join(broadcast_if_small(blocks, self.n_forums), "block")
            .groupBy("uuid")
            .agg(
                F.max(F.array_max(F.transform("forums", build_rank_key)))[
                    "forum"
                ].alias("guess")
            )
        )
        largest_forum = (
            self.forums.filter(F.col("forum_no") == 0).select("subreddit").scalar()
        )
        predicted = F.coalesce("guess", largest_forum).alias("predicted_forum")
        return posts.join(predictions, "uuid", "left").select(
            "uuid", "subreddit", predicted
        )

    @property
    def _seats(self) -> list[str]:
        return [column for column in self.counts.columns if column.startswith("seat_")]

    def _evidence(self, posts: DataFrame, max_common: int) -> DataFrame:
        """Join each in-vocabulary token in ``posts`` to its smoothed log counts, one row per block.

        At most ``max_common`` words can have a training frequency of ``1 / max_common`` or more. These cover
        most tokens and use a broadcast join, so only the rare words are shuffled.
        """
        log_counts = self.counts.withColumns(
            {column: F.log1p(column) for column in self._seats}
        )
        is_common = F.col("n_all") >= self.n_occurrences / max_common
        common = log_counts.filter(is_common)
        rare = log_counts.filter(~is_common)
        tokens = words(materialize(combine_post_text(posts, ["uuid"])), self.stop_words)
        unmatched_tokens = tokens.join(
            F.broadcast(common.select("word")), "word", "left_anti"
        )
        return tokens.join(F.broadcast(common), "word").unionByName(
            unmatched_tokens.join(rare, "word")
        )


def _build_forum_index(posts: DataFrame, word_counts: DataFrame) -> DataFrame:
    return (
        posts.groupBy("subreddit")
        .agg(F.count("*").alias("n_posts"))
        .join(
            word_counts.groupBy("subreddit").agg(F.sum("count").alias("n_words")),
            "subreddit",
            "left",
        )
        .fillna(0, ["n_words"])
        .withColumn(
            "forum_no",
            F.row_number().over(Window.orderBy(F.desc("n_posts"), "subreddit")) - 1,
        )
    )
