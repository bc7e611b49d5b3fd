"""Suggests valences for words missing from the lexicon, using label propagation over title co-occurrences.

Each iteration sets a word's value to the mean of its neighbours, weighted by co-occurrence count. This equals the
total value of the word's titles, minus its own contribution, divided by the number of other words in them.
Values can therefore be aggregated by title and then by word, without generating word pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.joins import lookup_join
from forumpulse.operators.words import StopWords, with_word_lists
from forumpulse.store.scratch import materialize


def suggest_valences(
    posts: DataFrame, stop_words: StopWords, lexicon: DataFrame, steps: int = 10
) -> DataFrame:
    """Return ``n_titles`` and a suggested ``valence`` for each title word with a neighbour but no known valence.

    Known valences stay fixed. All others start at 0 and are updated synchronously for ``steps`` iterations.
    """
    titles = materialize(
        with_word_lists(
            clean_text_column(posts.select("title").dropna(), "title"), stop_words
        )
        .groupBy(F.sort_array(F.array_distinct("words")).alias("words"))
        .agg(F.count("*").alias("n_posts"))
        .withColumn("title_no", F.monotonically_increasing_id())
    )
    word = F.explode("words").alias("word")
    n_posts = F.col("n_posts")
    value = F.col("value")
    valences = (
        titles.select(word, n_posts, (F.size("words") - 1).alias("n_others"))
        .groupBy("word")
        .agg(
            F.sum(n_posts).alias("n_titles"),
            F.sum(n_posts * F.col("n_others")).alias("weight"),
        )
        .filter(F.col("weight") > 0)
        .join(lexicon.select("word", F.col("valence").alias("known")), "word", "left")
        .withColumn("value", F.coalesce("known", F.lit(0.0)))
    )

    title_words = titles.select("title_no", n_posts, word)
    neighbour_mean = F.sum(n_posts * F.col("others")) / F.col("weight")
    for _ in range(steps):
        valences = (
            lookup_join(title_words, valences, ["word"])
            .withColumn(
                "others", F.sum(value).over(Window.partitionBy("title_no")) - value
            )
            .groupBy("word", "n_titles", "weight", "known")
            .agg(F.coalesce("known", neighbour_mean).alias("value"))
        )

    return valences.filter(F.col("known").isNull()).select(
        "word", "n_titles", value.alias("valence")
    )
