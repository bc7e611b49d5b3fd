from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumpulse.llm import queries
from forumpulse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from forumpulse.llm.tokens import Vocabulary, pack_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import collect_dicts, create_df

FRAGMENTS = [
    *"aZ9'.é語😀² \t\r\n\x0b\x1c\x85\xa0\N{EM SPACE}\N{COMBINING TILDE}",
    "'s",
    "'LL",
    " the",
    "<|endoftext|>",
]


@cache
def encoders(name: str = queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encode = Vocabulary(get_tokenizer_path(name)).encoder()
    return (
        encode,
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


def assert_contiguous_packing(pieces: list[dict], capacity: int) -> None:
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x52F), max_size=30
    ).map("".join)
)
@settings(max_examples=500, deadline=None, database=None)
def test_token_ids_match_reference_tokenizer(name, text):
    encode, reference_encode = encoders(name)
    assert encode(text) == pack_ids(reference_encode(text))


def test_token_ids_match_reference_tokenizer_on_sample_and_long_whitespace(sample_dir):
    encode, reference_encode = encoders()
    for text in [
        *pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist(),
        " " * 1_100_000 + "a",
    ]:
        assert encode(text or "") == pack_ids(reference_encode(text))


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None, database=None)
def test_plan_matches_sequential_best_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= 20]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    planned = [
        layout.lengths
        for layout in plan_best_fit(Counter(lengths), 20)
        for _ in range(layout.n_sequences)
    ]
    assert sorted(map(sum, planned)) == sorted(bin_loads)
    assert sorted(length for sequence in planned for length in sequence) == sorted(
        lengths
    )


@pytest.mark.side_by_side
def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        get_tokenizer_path(),
        capacity=64,
        end_id=2,
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    rows = collect_dicts(packed_df)
    assert_contiguous_packing(rows, 64)

    expected = []
    for doc_id, text in EDGE_CASE_TEXTS:
        ids = [*encoders()[1](text), 2]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        expected += [
            (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            for piece, end in enumerate(ends)
        ]
    actual = []
    for row in rows:
        ids = sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        actual.append((row["doc_id"], row["piece"], row["start"], ids.tolist()))
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.side_by_side
def test_packs_all_duplicate_pieces_and_preserves_columns(spark):
    pieces_df = with_clashing_columns(
        create_df(spark, "length long", [(3,)] * 50 + [(7,)] * 20)
    )
    packed_rows = collect_dicts(pack_pieces(pieces_df, capacity=10))
    assert_contiguous_packing(packed_rows, 10)
    assert (
        len(packed_rows) == 70
        and len({row["sequence_id"] for row in packed_rows}) == 30
    )
    assert {(row["rank"], row["row"]) for row in packed_rows} == {
        ("in the way", "in the way")
    }


@pytest.mark.side_by_side
def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(spark, "length long", [(11,), (0,), (None,), (5,)]), capacity=10
        )


@pytest.mark.side_by_side
def test_sample_packing_efficiency_is_at_least_99_percent(spark, sample_dir):
    pieces = collect_dicts(queries.packed_pieces(spark, sample_dir))
    assert_contiguous_packing(pieces, 1024)
    assert sum(row["length"] for row in pieces) >= 0.99 * 1024 * len(
        {row["sequence_id"] for row in pieces}
    )
