"""Lexicon-based sentiment scoring (Hutto and Gilbert, ICWSM 2014), implemented as a join and an aggregation.

Each token row includes its neighbours from the text's token array, so the rules need no window functions.
Tokens are looked up and summed map-side, in the task that reads their text, so at most one narrow row per
text is shuffled.

A lexicon is a table with the columns ``word``, ``valence`` (its sentiment), ``boost`` (how much it intensifies
or dampens the following words) and ``negates`` (whether it flips their polarity).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import tokenize
from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.joins import broadcast_if_small, word_join_condition

# The published constants: booster weights by offset from the word, the negation multiplier, the weights
# before and after "but", and the term that normalizes a sum to the range -1 to 1.
BOOST_WEIGHTS = {-1: 1.0, -2: 0.95, -3: 0.9}
NEGATION = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
NORMALIZATION = 15

PRECEDING = tuple(BOOST_WEIGHTS)


def score_raw_text(rows: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """Clean the ``text`` column and replace it with ``sentiment_score``, as ``score_text`` does."""
    return score_text(clean_text_column(rows, text), "clean_text", lexicon)


def score_text(rows: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """Replace the cleaned ``text`` column with ``sentiment_score``, a float between -1 and 1.

    Text without sentiment words scores 0, and null text scores null. The other columns are preserved and
    together must uniquely identify the row.
    """
    return aggregate_score(
        compute_contributions(rows, text, lexicon), rows.drop(text).columns
    )


def compute_contributions(rows: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """Return ``extract_sentiment_words`` rows with ``negated`` and each word's ``contribution`` to its text's sum."""
    is_negated = reduce(or_, (is_negator_at(offset) for offset in PRECEDING))
    boosts = {offset: boost_at(offset) for offset in PRECEDING}
    contribution = (
        boosted_valence(boosts)
        * F.when(is_negated, NEGATION).otherwise(1.0)
        * contrast_weight()
    )
    words_df = extract_sentiment_words(rows, text, lexicon, PRECEDING)
    return words_df.withColumns({"negated": is_negated, "contribution": contribution})


def extract_sentiment_words(
    rows: DataFrame,
    text: str,
    lexicon: DataFrame,
    offsets: Sequence[int],
    or_where: Column | bool = False,
) -> DataFrame:
    """Return one row per token that has a valence, with the lexicon entries of its neighbours at ``offsets``.

    The first token of each text is always included, even without a valence, so that no text is dropped.
    Tokens that match ``or_where`` are also included.
    """
    entries = broadcast_if_small(lexicon)
    position = F.col("position")
    neighbour_tokens = {
        _offset_column_name(offset, "token"): F.get("tokens", position + offset)
        for offset in offsets
    }
    words_df = (
        rows.select(
            *rows.drop(text).columns, tokenize(text, min_length=2).alias("tokens")
        )
        .withColumn("first_but", F.array_position("tokens", "but") - 1)
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .withColumns({**neighbour_tokens, "has_text": F.col("tokens").isNotNull()})
        .drop("tokens")
        .join(entries, word_join_condition(F.col("token"), F.col("word")), "left")
        .filter(
            F.col("valence").isNotNull()
            | (F.coalesce(position, F.lit(0)) == 0)
            | or_where
        )
    )
    for offset in offsets:
        neighbour_entries = entries.toDF(
            *(_offset_column_name(offset, column) for column in entries.columns)
        )
        words_df = words_df.join(
            neighbour_entries,
            word_join_condition(neighbour(offset, "token"), neighbour(offset, "word")),
            "left",
        )
    return words_df


def aggregate_score(
    contributions_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Sum each text's ``contribution`` values and normalize the sum to ``sentiment_score``."""
    default_contribution = F.when(F.col("has_text"), 0.0)
    total = F.sum(F.coalesce("contribution", default_contribution))
    score = F.round(total / F.sqrt(total * total + NORMALIZATION), 4).cast("float")
    return contributions_df.groupBy(*key_columns).agg(score.alias("sentiment_score"))


def neighbour(offset: int, attribute: str) -> Column:
    """Return a lexicon column for the token at ``offset`` from the word; null if it is not in the lexicon."""
    return F.col(_offset_column_name(offset, attribute) if offset else attribute)


def is_negator_at(offset: int) -> Column:
    """Return whether the token at ``offset`` from the word is a negator."""
    return neighbour(offset, "negates").eqNullSafe(True)


def boost_at(offset: int) -> Column:
    """Return the boost of the token at ``offset`` from the word; null if it has no boost or also has a valence."""
    return F.when(neighbour(offset, "valence").isNull(), neighbour(offset, "boost"))


def boosted_valence(boosts: Mapping[int, Column]) -> Column:
    """Return the word's valence adjusted by the preceding boosts; positive boosts increase its magnitude."""
    valence = F.col("valence")
    sign = F.when(valence < 0, -1.0).otherwise(1.0)
    for offset, weight in BOOST_WEIGHTS.items():
        valence = valence + F.coalesce(sign * boosts[offset] * weight, F.lit(0.0))
    return valence


def contrast_weight() -> Column:
    """Return the word's contrast weight, which is lower before the text's first "but" and higher after it."""
    position = F.col("position")
    first_but = F.col("first_but")
    return (
        F.when(position < first_but, BEFORE_BUT)
        .when((first_but >= 0) & (position > first_but), AFTER_BUT)
        .otherwise(1.0)
    )


def _offset_column_name(offset: int, attribute: str) -> str:
    return f"{attribute}_{'before' if offset < 0 else 'after'}_{abs(offset)}"
