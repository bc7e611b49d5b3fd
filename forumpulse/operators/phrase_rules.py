"""Published multi-word sentiment rules: idioms, dampeners and special-case negations.

Token positions are preserved, so the core rules see the same neighbours as without phrases. Each phrase is
attached to the lexicon entry of its first word and matched by position among the neighbours of a sentiment word.
Cleaning removes capitalization and punctuation, so the published rules for those do not apply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators import scoring
from forumpulse.store.scratch import materialize

# The published phrases and their values, by role. Single-letter words are omitted to match tokenization.
PHRASES = {
    "idiom": {
        "back handed": -2.0,
        "bad ass": 1.5,
        "beating heart": 3.5,
        "blow smoke": -2.0,
        "blowing smoke": -2.0,
        "break leg": 2.0,
        "bus stop": 0.0,
        "cooking with gas": 2.0,
        "cut the mustard": 2.0,
        "hand to mouth": -2.0,
        "in the black": 2.0,
        "in the red": -2.0,
        "kiss of death": -1.5,
        "on the ball": 2.0,
        "the bomb": 3.0,
        "the shit": 3.0,
        "to die for": 3.0,
        "under the weather": -2.0,
        "upper hand": 1.0,
        "yeah right": -2.0,
    },
    "damper": {"just enough": -0.293, "kind of": -0.293, "sort of": -0.293},
    "negation": {"never so": 1.25, "never this": 1.25, "without doubt": 1.0},
    "lead": {"at least": 1.0, "least": -0.74, "very least": 1.0},
}

# Phrases have up to three words, so one that ends three tokens before a word can start five tokens before it.
_MAX_PHRASE_WORDS = 3
_START_OFFSETS = range(-5, 1)


def score_text_with_phrases(
    rows: DataFrame, text: str, lexicon: DataFrame, phrases: DataFrame | None = None
) -> DataFrame:
    """Score text like ``scoring.score_text``, with phrase rules applied as well.

    ``phrases`` has the columns ``phrase``, ``role`` and ``value``, and defaults to the published phrases.

    An idiom overrides the valence of its sentiment words, or counts as one sentiment word if it has none. A
    damper acts as a booster at the position of its last word. A negation is a multiplier that replaces the
    negators it contains, and a lead is a multiplier for the next word. Words in dampers, negations and leads
    contribute no valence of their own. If several phrases with the same role match, the longest is used.

    Every negator is applied, so double negation restores the sign. A negator with a valence, such as "no", is
    not scored when it directly precedes another sentiment word.
    """
    entries = _with_phrases(lexicon, phrases or load_default_phrases(rows.sparkSession))
    starts_idiom = F.exists(
        _phrases_starting_at(0), lambda phrase: phrase["role"] == "idiom"
    )
    offsets = [
        offset for offset in range(_START_OFFSETS[0], _MAX_PHRASE_WORDS) if offset
    ]
    words_df = scoring.extract_sentiment_words(
        rows, text, entries, offsets, or_where=starts_idiom
    )
    words_df = words_df.withColumn(
        "near", F.concat(*map(_phrases_starting_at, _START_OFFSETS))
    ).withColumn("valence", _idiomatic_valence())

    boosts = {offset: _boost(offset) for offset in scoring.PRECEDING}
    contribution = (
        scoring.boosted_valence(boosts) * _negation_factor() * scoring.contrast_weight()
    )
    contribution *= F.coalesce(_value_ending_at("lead", -1), F.lit(1.0))
    is_negator_only = (
        F.col("negates").eqNullSafe(True) & scoring.neighbour(1, "valence").isNotNull()
    )
    is_excluded = is_negator_only | _is_in_phrase(0, "damper", "negation", "lead")
    contributions_df = words_df.withColumn(
        "contribution", F.when(~is_excluded, contribution)
    )
    return scoring.aggregate_score(contributions_df, rows.drop(text).columns)


def load_default_phrases(spark: SparkSession) -> DataFrame:
    """Return ``PHRASES`` as a DataFrame."""
    columns = zip(
        *(
            (phrase, role, value)
            for role, values in PHRASES.items()
            for phrase, value in values.items()
        )
    )
    return spark.tvf.inline(
        F.arrays_zip(*(F.lit(list(column)) for column in columns))
    ).toDF("phrase", "role", "value")


def _with_phrases(lexicon: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add a ``phrases`` column to the lexicon, listing the phrases that start with each word."""
    phrases_by_first_word = (
        phrases.select(F.split("phrase", " ").alias("words"), "role", "value")
        .filter(F.size("words") <= _MAX_PHRASE_WORDS)
        .groupBy(F.col("words")[0].alias("word"))
        .agg(F.collect_list(F.struct("words", "role", "value")).alias("phrases"))
    )
    return materialize(lexicon.join(phrases_by_first_word, "word", "full"))


def _phrases_starting_at(start: int) -> Column:
    """Return the phrases matching the text at offset ``start``, with their ``first`` and ``last`` offsets."""

    def matches_tokens(phrase: Column) -> Column:
        tokens = F.array(
            *(scoring.neighbour(start + i, "token") for i in range(_MAX_PHRASE_WORDS))
        )
        return F.slice(tokens, 1, F.size(phrase["words"])) == phrase["words"]

    def build_match(phrase: Column) -> Column:
        length = F.size(phrase["words"])
        fields = {"length": length, "last": start + length - 1, "first": F.lit(start)}
        return F.struct(
            *(field.alias(name) for name, field in fields.items()),
            phrase["role"],
            phrase["value"],
        )

    return F.coalesce(
        F.transform(
            F.filter(scoring.neighbour(start, "phrases"), matches_tokens), build_match
        ),
        F.array(),
    )


def _longest_match(role: str, predicate: Callable[[Column], Column]) -> Column:
    return F.array_max(
        F.filter("near", lambda phrase: (phrase["role"] == role) & predicate(phrase))
    )


def _value_ending_at(role: str, offset: int) -> Column:
    return _longest_match(role, lambda phrase: phrase["last"] == offset)["value"]


def _covers(phrase: Column, offset: int) -> Column:
    return F.lit(offset).between(phrase["first"], phrase["last"])


def _is_in_phrase(offset: int, *roles: str) -> Column:
    return F.exists(
        "near", lambda phrase: phrase["role"].isin(*roles) & _covers(phrase, offset)
    )


def _boost(offset: int) -> Column:
    return F.when(
        _is_in_phrase(offset, "damper"), _value_ending_at("damper", offset)
    ).otherwise(scoring.boost_at(offset))


def _idiomatic_valence() -> Column:
    def applies_to_token(idiom: Column) -> Column:
        is_fallback_token = idiom["first"] == 0
        for offset in range(1, _MAX_PHRASE_WORDS):
            is_fallback_token &= (idiom["last"] < offset) | scoring.neighbour(
                offset, "valence"
            ).isNull()
        return _covers(idiom, 0) & (F.col("valence").isNotNull() | is_fallback_token)

    return F.coalesce(_longest_match("idiom", applies_to_token)["value"], "valence")


def _negation_factor() -> Column:
    """Return the combined multiplier for negators and negation phrases starting in the three preceding tokens."""
    factor = F.lit(1.0)
    for offset in scoring.PRECEDING:
        phrase = _longest_match("negation", lambda phrase: phrase["first"] == offset)
        standalone_factor = F.when(
            scoring.is_negator_at(offset) & ~_is_in_phrase(offset, "negation"),
            scoring.NEGATION,
        )
        factor *= F.coalesce(phrase["value"], standalone_factor, F.lit(1.0))
    return factor
