from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forumpulse.llm.words import tokenize_words, tokenize_on_whitespace, slice_by_bytes
from tests.llm.support import ascii_words

TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from([*"aAÉé \n\x00\x1c", "aaaaaaa"])).map("".join),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_map_one_to_one_to_words(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = list(map(ascii_words, texts))
    assert words.per_text.tolist() == list(map(len, expected_words))
    pairs = set(
        zip(
            words.hashes.tolist(),
            (word for text_words in expected_words for word in text_words),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_slices_cover_each_text_exactly_once(texts):
    assert [
        text
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 10)
        for text in texts[row_slice]
    ] == texts


def test_tokenize_words_ignores_case_and_punctuation():
    first, second = (
        tokenize_words(pa.array([text])).hashes.tolist()
        for text in ("ÉTÉ, (well)-known!", "été well known")
    )
    assert first == second and len(first) == 3
