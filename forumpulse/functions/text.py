"""Text cleaning and tokenization.

A regex pass costs several times as much as a substring search, and most texts contain no markup or digits,
so the passes are guarded by cheap checks. Guarded functions evaluate their argument more than once: pass a
plain column reference, as ``operators.cleaning`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is defined as ASCII codes 9-13 and 28-32.
_NON_SPACE_WHITESPACE = r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F]"

# Patterns removed during cleaning. Brackets and tags never span a line feed. If one is unclosed, the rest
# of the line is captured and restored, to avoid rescanning it for every later opening delimiter.
_BRACKETS = r"\[(?:[^\]\n]*+(\])|([^\n]*+))"
_LINK = r"(?:https?://|www\.)[^\x09-\x0D\x1C-\x20]++"
_TAG = r"<(?:[^>\n]*+(>)>*+|([^\n]*+))"
_PUNCTUATION = r"\p{Punct}"
_WORD_WITH_DIGIT = r"(?<!\w)\p{Alpha}*+\d\w*+"


def fold_to_ascii(text: Column) -> Column:
    """Lowercase, apply NFKD and drop non-ASCII characters, in that order, so U+2122 becomes uppercase ``TM``.

    Spark SQL has no Unicode normalization function, but calling its bundled ICU keeps the text in the JVM.
    Spark treats the call as nondeterministic, which blocks predicate pushdown, so filter rows before cleaning.
    """
    lowercased = F.lower(text)
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        lowercased,
        F.lit(True),
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(
        has_non_ascii, F.regexp_replace(decomposed, r"\P{ASCII}", "")
    ).otherwise(lowercased)


def replace_bracketed_text(text: Column) -> Column:
    """Replace each ``[...]`` with a single space."""
    return _replace_spans(text, _BRACKETS, marks="[]", replacement=" ")


def strip_links(text: Column) -> Column:
    """Remove each URL up to the next whitespace, even if it starts inside a word."""
    return F.when(
        text.contains("://") | text.contains("www."), F.regexp_replace(text, _LINK, "")
    ).otherwise(text)


def strip_tags(text: Column) -> Column:
    """Remove each ``<...>`` tag and any ``>`` characters immediately after it."""
    return _replace_spans(text, _TAG, marks="<>", replacement="")


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters."""
    return F.regexp_replace(text, _PUNCTUATION, "")


def join_lines(text: Column) -> Column:
    """Replace line feeds with spaces and remove carriage returns."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"))


def strip_words_with_digits(text: Column) -> Column:
    """Remove alphanumeric tokens that contain a digit. Expects ASCII text without punctuation."""
    return F.when(
        text.rlike(r"\d"), F.regexp_replace(text, _WORD_WITH_DIGIT, "")
    ).otherwise(text)


def split_on_spaces(text: Column | str) -> Column:
    """Split on single spaces, keeping empty tokens so that joining them restores the original text."""
    return F.split(text, " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each whitespace character with a space."""
    return F.regexp_replace(text, _NON_SPACE_WHITESPACE, " ")


def tokenize(text: Column | str, min_length: int = 1) -> Column:
    """Split ASCII text on whitespace, keeping tokens of at least ``min_length`` characters."""
    return F.filter(
        split_on_spaces(normalize_whitespace(text)),
        lambda token: F.octet_length(token) >= min_length,
    )


def _replace_spans(
    text: Column, pattern: str, *, marks: str, replacement: str
) -> Column:
    """Collapse each closed span to its delimiter pair, ``marks``, then replace the pair with ``replacement``."""
    collapsed = F.regexp_replace(text, pattern, f"{marks[0]}$1$2")
    return F.when(
        text.contains(marks[0]), F.replace(collapsed, F.lit(marks), F.lit(replacement))
    ).otherwise(text)
