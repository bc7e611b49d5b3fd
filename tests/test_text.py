"""Cleaning, stop words and n-grams. The garbled texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from forumpulse.operators.cleaning import clean_text_column
from forumpulse.operators.words import StopWords, ngrams, remove_stop_words, words
from tests import plain
from tests.odd_tables import EDGE_CASE_TEXTS, STOP_WORDS
from tests.support import create_df, collect_sorted_tuples

_FRAGMENTS = [
    *"[]<>\n\r\t \x1c_'.1aZ",
    "http://",
    "https://",
    "www.",
    "é",
    "™",
    "½",
    "［",
    "İ",
    "ß",
    "😀",
    "́",
]
_TEXTS = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(max_codepoint=0x33FF), max_size=25
).map("".join)

CLEAN_TEXTS = [
    "",
    " ",
    "the",
    "the a is",
    "spark",
    "the  spark is\ta table ",
    "x x x",
    "dont very\x1cnot  a b c d",
]


def clean_texts(spark, texts):
    return [
        text
        for _, text in collect_sorted_tuples(
            clean_text_column(
                create_df(spark, "n int, text string", enumerate(texts)), "text"
            )
        )
    ]


@pytest.fixture(params=["inlined", "joined"])
def stop_list(request, spark, stop_words):
    if request.param == "inlined":
        return stop_words
    return StopWords(create_df(spark, "word string", STOP_WORDS), max_inline=2)


@pytest.fixture
def texts(spark):
    return create_df(spark, "n int, clean_text string", enumerate(CLEAN_TEXTS))


def test_cleaning_matches_expected_examples(spark):
    expected = {
        None: None,
        "": "",
        "Naïve Straße™": "naive straeTM",
        "a [b] [c\nd]": "a   c d",
        "seewww.x.example now, http:// www.": "see now http www",
        "<<b>>> hi <i\n>": " hi i ",
        "Don't stop\r\nsnake_case": "dont stop snakecase",
        "3rd v2.0 m² ok": "   ok",
        "http://x\x1cy": "\x1cy",
    }
    assert clean_texts(spark, expected) == list(expected.values())


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_TEXTS, min_size=40, max_size=60))
@example(EDGE_CASE_TEXTS)
def test_cleaning_matches_reference_implementation(spark, raw_texts):
    assert clean_texts(spark, raw_texts) == [
        plain.normalize_text(text) for text in raw_texts
    ]


def test_long_texts_are_cleaned_without_truncation(spark):
    long_texts = [
        "Wörd, " * 50_000 + "end",
        "a" * 300_000 + " 1",
        "[<" * 100_000 + "open\n]>",
    ]
    assert clean_texts(spark, long_texts) == [
        "word " * 50_000 + "end",
        "a" * 300_000 + " ",
        "open ",
    ]


def test_remove_stop_words_preserves_remaining_text(texts, stop_list):
    token_lists = [plain.kept_pieces(text) for text in CLEAN_TEXTS]
    expected = [
        (n, " ".join(tokens), CLEAN_TEXTS[n].count(" ") + 1 - len(tokens))
        for n, tokens in enumerate(token_lists)
    ]
    assert (
        collect_sorted_tuples(remove_stop_words(texts, stop_list).drop("clean_text"))
        == expected
    )


def test_words_exclude_empty_tokens_and_stop_words(texts, stop_list):
    expected = [
        (n, word)
        for n, text in enumerate(CLEAN_TEXTS)
        for word in plain.kept_pieces(text)
        if word
    ]
    assert collect_sorted_tuples(words(texts, stop_list)) == sorted(expected)
    assert collect_sorted_tuples(words(texts, stop_list, once_per_text=True)) == sorted(
        set(expected)
    )


@pytest.mark.parametrize("n", [1, 2, 3, 9])
def test_ngrams_skip_stop_words_and_do_not_cross_text_boundaries(texts, stop_words, n):
    expected = Counter()
    for text_id, text in enumerate(CLEAN_TEXTS):
        tokens = " ".join(plain.kept_pieces(text)).split()
        expected.update(
            (text_id, " ".join(tokens[start : start + n]))
            for start in range(len(tokens) - n + 1)
        )
    assert Counter(collect_sorted_tuples(ngrams(texts, stop_words, n))) == expected


def test_ngrams_reject_zero_length(texts, stop_words):
    with pytest.raises(ValueError, match="at least one word"):
        ngrams(texts, stop_words, 0)
