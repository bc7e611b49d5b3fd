"""Normalizes raw forum text to plain ASCII words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import (
    replace_bracketed_text,
    fold_to_ascii,
    join_lines,
    strip_words_with_digits,
    strip_links,
    strip_punctuation,
    strip_tags,
)
from forumpulse.kinds import KEY_COLUMNS

POST_FIELDS = ("title", "selftext")


def clean_text_column(df: DataFrame, text_column: str) -> DataFrame:
    """Replace ``text_column`` with ``clean_text``. Nulls are preserved; spaces are not trimmed or collapsed.

    Filter ``df`` first: a filter on the result is not pushed down to the scan.
    """
    clean_text = F.col("clean_text")
    return (
        df.withColumnRenamed(text_column, "clean_text")
        .withColumn("clean_text", fold_to_ascii(clean_text))
        .withColumn("clean_text", replace_bracketed_text(clean_text))
        .withColumn("clean_text", strip_links(clean_text))
        .withColumn("clean_text", join_lines(strip_punctuation(strip_tags(clean_text))))
        .withColumn("clean_text", strip_words_with_digits(clean_text))
    )


def clean_fields(
    items: DataFrame,
    fields: Sequence[str] = POST_FIELDS,
    id_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Return one row per item and non-null text field, with the ``id_columns``, ``field`` and ``clean_text``."""
    texts = items.unpivot(list(id_columns), list(fields), "field", "text")
    return clean_text_column(texts.filter(F.col("text").isNotNull()), "text")
