"""Unoptimized pure-Python reference implementations of the text rules, used to verify the Spark expressions."""

from __future__ import annotations

import math
import string
import unicodedata
from itertools import groupby

from tests.odd_tables import LEXICON, STOP_WORDS

_STOP_WORDS = {entry["word"] for entry in STOP_WORDS}
_DEFAULT_LEXICON_ENTRY = {"valence": None, "boost": None, "negates": False}


def normalize_text(text: str) -> str:
    text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", text.lower())))
    for span_length, replacement in (
        (_bracket_length, " "),
        (_link_length, ""),
        (_tag_length, ""),
    ):
        output_chars, remaining = [], text
        while remaining:
            length = span_length(remaining)
            output_chars.append(replacement if length else remaining[0])
            remaining = remaining[length or 1 :]
        text = "".join(output_chars)
    text = text.translate(str.maketrans("\n", " ", string.punctuation + "\r"))
    runs = ("".join(run) for _, run in groupby(text, str.isalnum))
    return "".join(run for run in runs if not any(map(str.isdigit, run)))


def kept_pieces(clean_text: str) -> list[str]:
    return [token for token in clean_text.split(" ") if token not in _STOP_WORDS]


def get_lexicon_entry(token: str) -> dict:
    """Return the token's entry in the test lexicon, or a default entry if it is missing."""
    return next(
        (row for row in LEXICON if row["word"] == token),
        _DEFAULT_LEXICON_ENTRY | {"word": token},
    )


def scaled(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def _enclosed_length(text: str, opening: str, closing: str) -> int:
    return text.partition("\n")[0].find(closing) + 1 if text[0] == opening else 0


def _bracket_length(text: str) -> int:
    return _enclosed_length(text, "[", "]")


def _tag_length(text: str) -> int:
    length = _enclosed_length(text, "<", ">")
    return length and len(text) - len(text[length:].lstrip(">"))


def _link_length(text: str) -> int:
    prefixes = ("http://", "https://", "www.")
    url = text.split()[0] if text.startswith(prefixes) else ""
    return 0 if url in prefixes else len(url)
