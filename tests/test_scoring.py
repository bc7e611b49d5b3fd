"""Tests for the sentiment rules against hand-computed values and a pure-Python reference scorer."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from forumpulse.operators import phrase_rules
from forumpulse.operators.scoring import score_raw_text
from forumpulse.plans.sentiment import score_text_full_rules
from tests import plain
from tests.odd_tables import LEXICON, EDGE_CASE_TEXTS
from tests.support import timestamp_at, create_df, collect_sorted_tuples, write_inputs

pytestmark = pytest.mark.side_by_side


def scores(spark, scorer, texts, lexicon):
    texts_df = create_df(spark, "n int, text string", enumerate(texts))
    return [
        score for _, score in collect_sorted_tuples(scorer(texts_df, "text", lexicon))
    ]


PHRASES = [
    *(
        (phrase, role, value)
        for role, values in phrase_rules.PHRASES.items()
        for phrase, value in values.items()
    ),
    ("not at", "negation", -0.5),
    ("not at all", "negation", -1.0),
    ("all", "lead", 1.1),
    ("at all", "lead", 1.0),
    ("at all good", "idiom", 0.5),
    ("good but bad", "idiom", -0.4),
    ("slightly so", "damper", -0.293),
]


def reference_score_with_phrases(text: str) -> float:
    words = [word for word in plain.normalize_text(text).split() if len(word) > 1]
    entries = [plain.get_lexicon_entry(word) for word in [*words, ""]]
    spans = defaultdict(list)
    for (phrase, role, value), start in product(PHRASES, range(len(words))):
        if words[start : start + len(phrase.split())] == phrase.split():
            spans[role].append((range(start, start + len(phrase.split())), value))

    def get_longest_match_value(role: str, predicate) -> float | None:
        return max(
            (
                (len(span), span.stop, value)
                for span, value in spans[role]
                if predicate(span)
            ),
            default=[None],
        )[-1]

    def is_in_phrase(pos: int, *roles: str) -> bool:
        return any(pos in span for role in roles for span, _ in spans[role])

    def get_valence_positions(span: range) -> list[int]:
        return [pos for pos in span if entries[pos]["valence"] is not None] or [
            span.start
        ]

    total = 0.0
    for pos, entry in enumerate(entries[:-1]):
        idiom_valence = get_longest_match_value(
            "idiom", lambda span: pos in get_valence_positions(span)
        )
        value = valence = entry["valence"] if idiom_valence is None else idiom_valence
        only_negates = entry["negates"] and entries[pos + 1]["valence"] is not None
        if (
            valence is None
            or only_negates
            or is_in_phrase(pos, "damper", "negation", "lead")
        ):
            continue
        factor = get_longest_match_value("lead", lambda span: span.stop == pos) or 1
        for prev_pos, weight in zip(reversed(range(pos)), (1, 0.95, 0.9)):
            word_boost = (
                entries[prev_pos]["valence"] is None
                and not is_in_phrase(prev_pos, "damper")
                and entries[prev_pos]["boost"]
            )
            boost = (
                get_longest_match_value("damper", lambda span: span[-1] == prev_pos)
                or word_boost
                or 0
            )
            value += boost * weight * (-1 if valence < 0 else 1)
            negates = entries[prev_pos]["negates"] and not is_in_phrase(
                prev_pos, "negation"
            )
            factor *= get_longest_match_value(
                "negation", lambda span: span.start == prev_pos
            ) or (-0.74 if negates else 1)
        if "but" in words and pos != words.index("but"):
            factor *= 0.5 if pos < words.index("but") else 1.5
        total += value * factor
    return plain.scaled(total)


def test_core_rules_match_hand_computed_scores(spark, lexicon):
    valence_sums = {
        "": 0,
        "nothing known here": 0,
        "k": 0,
        "GOOD!": 1.9,
        "good good": 3.8,
        "very good": 1.9 + 0.293,
        "very bad": -2.5 - 0.293,
        "slightly very very good": 1.9 + 0.293 * (1 + 0.95 - 0.9),
        "super good": 0.5 + 1.9,
        "not good": 1.9 * -0.74,
        "not never good": 1.9 * -0.74,
        "Don't a b c d feel so good": (1.9 + 0.293) * -0.74,
        "not one two three good": 1.9,
        "good but bad but great": 1.9 * 0.5 + (3.1 - 2.5) * 1.5,
        "filler " * 20_000 + "bad": -2.5,
    }
    expected = [*map(plain.scaled, valence_sums.values()), None]
    assert scores(
        spark, score_raw_text, [*valence_sums, None], lexicon
    ) == pytest.approx(expected)


def test_phrase_rules_match_hand_computed_scores(spark, lexicon):
    valence_sums = {
        "kind": 2.4,
        "kind of good": 1.9 - 0.293,
        "unkind of good": 1.9,
        "the bomb": 3.0,
        "bad \t ass": 1.5,
        "not the bomb": 3.0 * -0.74,
        "never so good": (1.9 + 0.293) * 1.25,
        "not kind of very good": 1.9 + 0.293 - 0.293 * 0.95,
        "without a doubt great": 3.1,
        "least good": 1.9 * -0.74,
        "at least good": 1.9,
        "no": -0.9,
        "no good": 1.9 * -0.74,
        "not never good": 1.9 * 0.74 * 0.74,
    }
    expected = list(map(plain.scaled, valence_sums.values()))
    assert scores(
        spark, phrase_rules.score_text_with_phrases, valence_sums, lexicon
    ) == pytest.approx(expected)


def test_full_rules_match_reference_scorer_on_titles_and_bodies(spark, new_folder):
    rng = random.Random(1)
    fragments = [
        *(entry["word"] for entry in LEXICON * 3),
        *(phrase for phrase, *_ in PHRASES),
        "but",
        "of",
        "a",
        "\n",
    ]
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)),
    ]
    rows = [
        {
            "uuid": str(n),
            "subreddit": "main",
            "api_timestamp": timestamp_at(n),
            "title": text,
            "body": text,
        }
        for n, text in enumerate(texts)
    ]
    lookup_tables = {
        "lexicon": LEXICON,
        "lexicon_phrases": [
            dict(zip(["phrase", "role", "value"], row)) for row in PHRASES
        ],
    }
    input_dir = write_inputs(
        new_folder(), forum_posts=rows[:50], forum_comments=rows, **lookup_tables
    )

    result = score_text_full_rules(spark, input_dir).collect()

    expected = {
        (kind, row["uuid"]): reference_score_with_phrases(row["body"])
        for kind, items in (("post", rows[1:50]), ("comment", rows[1:]))
        for row in items
    }
    assert len(result) == len(expected)
    assert {
        (row.kind, row.uuid): row.sentiment_score for row in result
    } == pytest.approx(expected)
