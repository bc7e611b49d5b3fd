"""Text preprocessing shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.cleaning import POST_FIELDS, clean_text_column


def combine_post_text(posts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and a non-null ``clean_text``: the title and text, cleaned separately and concatenated."""
    texts = posts.select(*keep_cols, *POST_FIELDS)
    for field in POST_FIELDS:
        texts = clean_text_column(texts, field).withColumnRenamed("clean_text", field)
    return texts.select(*keep_cols, F.concat_ws(" ", *POST_FIELDS).alias("clean_text"))
