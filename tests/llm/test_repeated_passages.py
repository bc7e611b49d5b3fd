from __future__ import annotations

import random
import re
from itertools import combinations, pairwise
from os.path import commonprefix
from string import ascii_lowercase

import pyarrow as pa
import pytest

from forumpulse.llm.repeated_passages import (
    chunk_texts,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    replace_random_words,
)
from tests.support import collect_dicts, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def split_into_chunks(*texts: str) -> list[list[bytes]]:
    return [
        [data[start:end] for start, end in pairwise(boundaries)]
        for data, boundaries in chunk_texts(pa.array(texts))
    ]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = random.Random(0).randbytes(300)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(compute_gear_hashes(bytes([byte]))[0]))
            % 2**16
        )
    assert compute_gear_hashes(data).tolist() == rolling_hashes[1:]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text("shifted", 2_000)
    before, after = split_into_chunks(
        text, f"{text[:5000]} something new {text[5000:]}"
    )
    assert b"".join(before) == text.encode() and len(before) > 200
    assert len(set(before) - set(after)) <= 3
    assert split_into_chunks("a neighbour", text, "another")[1] == before


def test_keeps_repeated_passage_only_in_first_document(spark):
    passages = [generate_text(("passage", i), 70) for i in range(40)]
    parts = {
        doc_id: (
            generate_text(doc_id, doc_id),
            passages[doc_id % 40],
            generate_text(-doc_id, 50),
        )
        for doc_id in range(1, 201)
    }
    result = remove_repeated_passages(
        make_documents_df(
            spark,
            ((doc_id, " ".join(doc_parts)) for doc_id, doc_parts in parts.items()),
        )
    )
    for row in collect_dicts(result):
        prefix, passage, suffix = parts[row["doc_id"]]
        full_text = f"{prefix} {passage} {suffix}"
        assert row["shared_bytes"] > len(passage) / 3
        if row["doc_id"] <= 40:
            assert (row["text"], row["removed_spans"]) == (full_text, [])
        else:
            ((start, end),) = (span.values() for span in row["removed_spans"])
            assert (
                row["text"] == full_text[:start] + full_text[end:]
                and row["removed_bytes"] == end - start
            )
            # The duplicate span includes any adjacent words that happen to match an earlier copy.
            earlier_copies = [
                parts[doc_id] for doc_id in range(row["doc_id"] - 40, 0, -40)
            ]
            leading_words = max(
                (
                    commonprefix([prefix.split()[::-1], copy[0].split()[::-1]])
                    for copy in earlier_copies
                ),
                key=len,
            )
            trailing_words = max(
                (
                    commonprefix([suffix.split(), copy[2].split()])
                    for copy in earlier_copies
                ),
                key=len,
            )
            assert full_text[start:end] == " ".join(
                [*leading_words[::-1], passage, *trailing_words]
            )


@pytest.mark.parametrize("n_letters", [2, 3, 5])
def test_fully_removes_repeated_passages_of_51_short_words(spark, n_letters):
    rng = random.Random(n_letters)
    passages = [
        " ".join("".join(rng.choices(ascii_lowercase, k=n_letters)) for _ in range(51))
        for _ in range(60)
    ]
    parts = [
        (
            f"{generate_text(n, n)} a{n} ",
            passages[n % 60],
            f" z{n} {generate_text(-n - 1, 30)}",
        )
        for n in range(180)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(map("".join, parts)))
    )
    assert collect_sorted_tuples(result.select("doc_id", "text", "shared_bytes")) == [
        (n, prefix + passage * (n < 60) + suffix, len(passage))
        for n, (prefix, passage, suffix) in enumerate(parts)
    ]


def test_removed_spans_match_brute_force(spark):
    """The texts are overlapping excerpts, so a passage's chunks often first occur in a different passage."""
    rng, source, texts = random.Random(0), generate_text("source", 2_500).split(), []
    for _ in range(80):
        excerpts = [
            source[start : start + rng.randint(5, 90)]
            for start in rng.choices(range(2_400), k=2)
        ]
        texts.append(
            " ".join(word for excerpt in rng.choices(excerpts, k=3) for word in excerpt)
        )
    texts += [*texts[:5], *(replace_random_words(text, 2) for text in texts[5:15])]

    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        duplicate_mask = bytearray(len(text))
        for (start, _), (_, end) in combinations(
            (word.span() for word in re.finditer(r"\S+", text)), 2
        ):
            # Longer spans need no check, as each is the union of two shorter overlapping spans.
            if 128 <= end - start <= 300:
                if text[start:end] in seen:
                    duplicate_mask[start:end] = b"x" * (end - start)
                seen.add(text[start:end])
        expected[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    result = collect_dicts(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
    )
    assert {
        row["doc_id"]: [tuple(span.values()) for span in row["removed_spans"]]
        for row in result
    } == expected


def test_deduplicates_across_and_within_documents_but_keeps_short_phrases(spark):
    text = generate_text("copied", 100)
    phrase = "all rights are reserved by the authors of this page"
    cjk_text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9000), k=300)))
    rows = [
        text,
        text,
        " ".join([generate_text("refrain", 100)] * 3),
        phrase,
        phrase,
        f"語{cjk_text}語",
        f"ab{cjk_text}é",
    ]
    result = remove_repeated_passages(make_documents_df(spark, enumerate(rows)))
    deduplicated = [
        text for _, text in collect_sorted_tuples(result.select("doc_id", "text"))
    ]
    assert deduplicated[:2] == [text, ""] and deduplicated[3:6] == rows[3:6]
    assert (
        deduplicated[2].startswith(generate_text("refrain", 100))
        and len(deduplicated[2]) < len(rows[2]) / 2
    )
    assert (
        deduplicated[6].startswith("ab")
        and deduplicated[6].endswith("é")
        and len(deduplicated[6]) < 70
    )


def test_edge_case_rows_are_unchanged_except_for_repeated_syllables(spark):
    rows = sort_rows([*EDGE_CASE_TEXTS, (None, generate_text("twice", 80))])
    result = collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, rows)).select(
            "doc_id", "text"
        )
    )
    changed = {
        row[0]: output_text
        for row, (_, output_text) in zip(rows, result, strict=True)
        if row[1] != output_text
    }
    assert changed.keys() == {-9, 2**63 - 1} and all(
        0 < len(output_text) < 300 for output_text in changed.values()
    )
