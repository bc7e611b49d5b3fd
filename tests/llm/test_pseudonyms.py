"""All keys, numbers and addresses here are made up for the tests, or are published examples."""

from __future__ import annotations

import ipaddress
import re
from datetime import date

import pytest

from forumpulse.llm.feistel import FeistelCipher
from forumpulse.llm.pseudonyms import pseudonymize
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, sort_rows
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

KEY = b"made up for the tests"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "Zoë.Müller_7@mail.example.org": "mail",
}
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2021-02-29",
    "v1.2",
]


def pseudonymize_values(spark, values, key=KEY) -> dict[str, tuple[str, list[str]]]:
    df = make_documents_df(
        spark, ((doc_id, f"see {value}, then") for doc_id, value in enumerate(values))
    )
    rows = collect_sorted_tuples(pseudonymize(df, key))
    return {
        value: (text[4:-6], pii_types)
        for value, (_, text, _, pii_types) in zip(values, rows, strict=True)
    }


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, backwards=True).number(ciphertext, size, "tweak")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_replaces_valid_pii_preserving_format_and_ignores_invalid_pii(spark):
    results = pseudonymize_values(spark, [*VALID_PII, *INVALID_PII])

    def get_format(value: str) -> list:
        return [
            (char.isdigit(), char.isupper()) if char.isalnum() else char
            for char in value
        ]

    for value, pii_type in VALID_PII.items():
        pseudonym, pii_types = results[value]
        assert (pii_types, get_format(pseudonym)) == (
            [pii_type],
            get_format(value),
        ) and pseudonym != value
    assert [results[value] for value in INVALID_PII] == [
        (value, []) for value in INVALID_PII
    ]

    card = results["4111111111111111"][0]
    iban = results["DE89370400440532013000"][0]
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(results["192.0.2.17"][0])


def test_pseudonyms_are_consistent_across_formats_but_differ_across_keys(spark):
    pseudonyms = {
        value: pseudonym
        for value, (pseudonym, _) in pseudonymize_values(spark, VALID_PII).items()
    }
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["29.02.2020"], pseudonyms["02/29/2020"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert all(
        other != pseudonyms[value]
        for value, (other, _) in pseudonymize_values(
            spark, VALID_PII, b"another"
        ).items()
    )


def test_pseudonymization_round_trips_with_same_key(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    original_df = sample_df.union(
        make_documents_df(
            spark, [(-1, " and ".join([*VALID_PII, *INVALID_PII] * 50))]
        ).select("doc_id", "text")
    )
    pseudonymized_df = pseudonymize(original_df, KEY)
    assert pseudonymized_df.filter("n_pseudonyms > 0").count() > 1
    assert collect_sorted_tuples(
        pseudonymize(pseudonymized_df, KEY, undo=True).select("doc_id", "text")
    ) == collect_sorted_tuples(original_df)


def test_edge_case_rows_without_pii_are_unchanged(spark):
    assert collect_sorted_tuples(
        pseudonymize(make_documents_df(spark, EDGE_CASE_TEXTS), KEY)
    ) == [(*row, 0, []) for row in sort_rows(EDGE_CASE_TEXTS)]
