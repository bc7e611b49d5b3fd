"""Extract words and n-grams from cleaned text, excluding stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import split_on_spaces, tokenize
from forumpulse.store.scratch import materialize


class StopWords:
    """A stop word filter backed by a table with a ``word`` column.

    Lists of up to ``max_inline`` words are inlined as a set in the query plan, so filtering needs no shuffle.
    Longer lists are applied with a join.
    """

    def __init__(self, table: DataFrame, max_inline: int = 10_000) -> None:
        self.table = table.select("word").dropna()
        collected_words = [row.word for row in self.table.take(max_inline + 1)]
        self._inline = collected_words if len(collected_words) <= max_inline else None

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``word`` is a stop word. ``word`` must be non-null."""
        if self._inline is not None:
            return df.filter(~F.col("word").isin(self._inline))
        return df.join(self.table, "word", "left_anti").select(df.columns)

    def with_kept_pieces(self, texts_df: DataFrame) -> DataFrame:
        """Add ``pieces``: ``clean_text`` split on single spaces, with stop words removed."""
        tokens = split_on_spaces("clean_text")
        if self._inline is not None:
            return texts_df.withColumn(
                "pieces", F.filter(tokens, lambda token: ~token.isin(self._inline))
            )

        keyed_df = texts_df.withColumn("text_id", F.sha2("clean_text", 256))
        tokens_df = keyed_df.select("text_id", "clean_text").distinct()
        tokens_df = tokens_df.select(
            "text_id", F.posexplode(tokens).alias("position", "piece")
        )
        non_stop_token = F.when(F.col("word").isNull(), F.struct("position", "piece"))
        filtered_df = (
            tokens_df.join(self.table, F.col("piece") == F.col("word"), "left")
            .groupBy("text_id")
            .agg(F.sort_array(F.collect_list(non_stop_token))["piece"].alias("pieces"))
        )
        return keyed_df.join(materialize(filtered_df), "text_id", "left").drop(
            "text_id"
        )


def remove_stop_words(texts_df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``kept_text`` (``clean_text`` without stop words) and ``n_removed`` (the number of words removed)."""
    new_columns = {
        "kept_text": F.array_join("pieces", " "),
        "n_removed": F.array_size(split_on_spaces("clean_text"))
        - F.array_size("pieces"),
    }
    return stop_words.with_kept_pieces(texts_df).withColumns(new_columns).drop("pieces")


def with_word_lists(texts_df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``words``: the non-empty tokens of ``clean_text`` in their original order, excluding stop words."""
    return (
        stop_words.with_kept_pieces(texts_df)
        .withColumn("words", F.array_remove("pieces", ""))
        .drop("pieces")
    )


def words(
    texts_df: DataFrame, stop_words: StopWords, *, once_per_text: bool = False
) -> DataFrame:
    """Explode ``clean_text`` into one row per ``word``, excluding stop words."""
    tokens = (
        F.array_distinct(split_on_spaces("clean_text"))
        if once_per_text
        else split_on_spaces("clean_text")
    )
    exploded_df = texts_df.withColumn("word", F.explode(tokens)).drop("clean_text")
    return stop_words.drop_from(exploded_df.filter(F.col("word") != ""))


def ngrams(texts_df: DataFrame, stop_words: StopWords, n: int = 2) -> DataFrame:
    """Explode ``clean_text`` into one row per ``ngram``: ``n`` consecutive tokens joined by spaces.

    Stop words are removed before the text is tokenized on all whitespace. As a result, n-grams span removed
    words, and a stop word adjacent to a tab is not removed.
    """
    if n < 1:
        raise ValueError(f"an n-gram has at least one word, not {n}")
    position = F.col("position")
    next_tokens = [F.get("tokens", position + offset) for offset in range(1, n)]
    return (
        stop_words.with_kept_pieces(texts_df)
        .withColumn("tokens", tokenize(F.array_join("pieces", " ")))
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .filter(position + n <= F.size("tokens"))
        .select(
            *texts_df.drop("clean_text").columns,
            F.concat_ws(" ", "token", *next_tokens).alias("ngram"),
        )
    )
