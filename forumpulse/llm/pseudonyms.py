"""Pseudonymizes PII (personal identifiers, dates and email addresses) with format-preserving encryption.

Each value is mapped through a keyed permutation of all valid values of its format. The mapping is deterministic
and one-to-one across the whole corpus, and needs no lookup table or shuffle.
Anyone with the key can reverse it, so the result is pseudonymous, not anonymous.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_DATE_ORDERS = {
    "-": ("year", "month", "day"),
    ".": ("day", "month", "year"),
    "/": ("month", "day", "year"),
}
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid area, group and serial numbers for a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_MAILBOX_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)


def pseudonymize(documents: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Return each document's pseudonymized ``text``, the number of replacements, and their PII ``kinds`` in order.

    Supports card numbers (Luhn), IBANs (modulo 97), US social security numbers, phone numbers, IPv4 addresses,
    dates from 1900 to 2099 and the local part of email addresses. Values that fail validation are left unchanged.
    Separators, case and length are preserved. With ``undo``, restores values pseudonymized with the same key.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    return documents.select(
        "doc_id", pseudonymize_column("text", key, undo=undo).alias("result")
    ).select(
        "doc_id",
        "result.text",
        F.size("result.kinds").cast("long").alias("n_pseudonyms"),
        "result.kinds",
    )


def pseudonymize_column(
    text: Column | str, key: bytes, *, undo: bool = False
) -> Column:
    """Apply ``pseudonymize`` to one column, returning a struct of the new ``text`` and the replaced PII ``kinds``."""
    if not key:
        raise ValueError("the key must not be empty")
    cipher = FeistelCipher(key, backwards=undo)

    @F.arrow_udf("text string, kinds array<string>")
    def replace_values(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        kinds = [[] for _ in range(len(texts))]
        candidate_rows = np.flatnonzero(may_contain_pii.to_numpy(zero_copy_only=False))
        pseudonymized = pa.array(
            [
                _pseudonymize_text(texts[row].as_py(), cipher, kinds[row])
                for row in candidate_rows
            ],
            texts.type,
        )
        columns = [
            pc.replace_with_mask(texts, may_contain_pii, pseudonymized),
            pa.array(kinds, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "kinds"])

    return replace_values(text)


def _pseudonymize_text(text: str, cipher: FeistelCipher, kinds: list[str]) -> str:
    def replace_match(match: re.Match) -> str:
        pseudonym = _PII_FORMATS[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            return match[0]
        kinds.append(match.lastgroup)
        return pseudonym

    return _PII_PATTERN.sub(replace_match, text)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the card network) and recomputing the check digit."""
    digits = _extract_digits(value)
    if digits[-1] != _compute_luhn_check_digit(digits[:-1]):
        return None
    account = digits[0] + _permute_digits(digits[1:-1], cipher, f"card {digits[0]}")
    return _replace_digits(value, account + _compute_luhn_check_digit(account))


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _compute_iban_check_digits(country, account):
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    )
    return country + _compute_iban_check_digits(country, account) + account


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols(parts, _SSN_PARTS, "ssn"))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the digits after the country code prefix, so a North American number maps the same with or without +1."""
    digits = _extract_digits(value)
    prefix_length = 0 if value[0] != "+" else 1 if digits[0] in "17" else 2
    return _replace_digits(
        value,
        digits[:prefix_length]
        + _permute_digits(digits[prefix_length:], cipher, "phone"),
    )


def _pseudonymize_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(part) for part in value.split(".")]
    alphabets = [_OCTETS_BY_WIDTH[len(part)] for part in value.split(".")]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip")))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the date's ordinal rather than its digits, so it maps to the same date in every format."""
    separator = re.search(r"\D", value)[0]
    field_order = _DATE_ORDERS[separator]
    try:
        ordinal = date(
            **dict(zip(field_order, map(int, value.split(separator))))
        ).toordinal()
        permuted_date = date.fromordinal(
            _FIRST_DAY
            + cipher.number(ordinal - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date")
        )
    except ValueError:
        return None
    return separator.join(
        f"{getattr(permuted_date, field):02}" for field in field_order
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize the local part of an email address, preserving the domain, punctuation and unsupported scripts."""
    local_part, domain = value.split("@")
    alphabets = {
        position: alphabet
        for position, character in enumerate(local_part)
        for alphabet in _MAILBOX_ALPHABETS
        if character in alphabet or character in alphabet.upper()
    }
    if not alphabets:
        return None
    symbols = [local_part[position].lower() for position in alphabets]
    characters = list(value)
    for position, symbol in zip(
        alphabets,
        cipher.symbols(symbols, list(alphabets.values()), f"mail {domain.lower()}"),
    ):
        characters[position] = (
            symbol.upper() if local_part[position].isupper() else symbol
        )
    return "".join(characters)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def _permute_digits(digits: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(cipher.symbols(digits, [string.digits] * len(digits), tweak))


def _compute_luhn_check_digit(account: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(account))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in f"{account}{country}00"
        if character != " "
    )
    return f"{98 - int(number) % 97:02}"


# Maps each PII kind to its regex and a function that returns the pseudonym, or None if the value is invalid.
_PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "mail": (
        r"(?u:\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: \d{4}){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "ip": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address),
    "date": (r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date),
}
_PII_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_FORMATS.items()
)

# Don't match inside a longer word, except before the time component that may follow a date.
_PII_PATTERN = re.compile(
    rf"(?<![0-9A-Za-z])(?:{_PII_ALTERNATION})(?:(?![0-9A-Za-z])|(?=T\d\d))", re.ASCII
)
