"""Exploratory analysis of stored posts. Writes the data for every chart to a single folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.analytics import activity, titles, vocabulary
from forumpulse.jobs.branches import run_branches, run_steps
from forumpulse.operators.cleaning import clean_fields
from forumpulse.operators.ranking import top_n_per_group
from forumpulse.operators.words import StopWords
from forumpulse.store.files import StoragePath
from forumpulse.store.runs import compute_checksums
from forumpulse.store.scratch import materialize

BARS_PER_WORD_CHART = 15


def write_report(
    posts: DataFrame, stop_words: StopWords, lexicon: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write each result to ``<folder>/<name>`` and return the results read back from storage, keyed by name.

    Text cleaning and title scoring run once and are shared by all charts. Existing results are not
    overwritten, so an interrupted report can be resumed. Raises ``FileExistsError`` if the folder holds a
    report started with different input.
    """
    report_path = StoragePath(posts.sparkSession, folder)
    cleaned, input_checksums = run_steps(
        posts.sparkSession,
        cleaned=lambda: materialize(clean_fields(posts)),
        given=lambda: compute_checksums(posts, stop_words.table, lexicon),
    ).values()
    if (report_path / "_input.json").first_value(input_checksums) != input_checksums:
        raise FileExistsError(
            f"{folder} holds a report on other input; choose a new folder"
        )
    clean_titles = cleaned.filter(F.col("field") == "title").drop("field")
    scored = materialize(titles.score_titles(clean_titles, stop_words, lexicon))
    results = {
        "bar_charts": _build_bar_charts(posts, cleaned, scored, stop_words),
        "densities": activity.estimate_metric_density(posts),
        "engagement_pairs": activity.engagement_pairs(posts),
        "text_lengths": vocabulary.compute_length_histogram(cleaned),
        "most_positive_titles": titles.get_most_positive_titles(scored),
    }
    return run_branches(
        posts.sparkSession,
        lambda name: (report_path / name).publish_rows(results[name]),
        results,
    )


def _build_bar_charts(
    posts: DataFrame, cleaned: DataFrame, scored: DataFrame, stop_words: StopWords
) -> DataFrame:
    def build_chart(
        df: DataFrame, section: Column, label_col: str, value_col: str
    ) -> DataFrame:
        chart = df.select(
            section, F.col(label_col).cast("string"), F.col(value_col).cast("double")
        )
        return chart.toDF("section", "label", "value")

    def build_top_terms_chart(
        counts: DataFrame, label_col: str, suffix: str
    ) -> DataFrame:
        top_terms = top_n_per_group(
            counts,
            BARS_PER_WORD_CHART,
            [F.desc("n_occurrences"), label_col],
            per=["field"],
        )
        return build_chart(
            top_terms, F.concat("field", F.lit(suffix)), label_col, "n_occurrences"
        )

    charts = [
        build_chart(
            activity.count_posts_per_forum(posts),
            F.lit("forum"),
            "subreddit",
            "n_posts",
        ),
        build_chart(
            activity.count_posts_per_period(posts),
            F.col("period"),
            "period_value",
            "n_posts",
        ),
        build_chart(
            vocabulary.get_top_tokens(scored),
            F.lit("title_tokens"),
            "word",
            "n_occurrences",
        ),
        build_top_terms_chart(
            vocabulary.count_words(cleaned, stop_words), "word", "_words"
        ),
        build_top_terms_chart(
            vocabulary.count_ngrams(cleaned, stop_words), "ngram", "_bigrams"
        ),
        build_chart(
            titles.compute_forum_means(scored),
            F.lit("forum_sentiment"),
            "subreddit",
            "sentiment_score_avg",
        ),
    ]
    return reduce(DataFrame.unionByName, charts)
