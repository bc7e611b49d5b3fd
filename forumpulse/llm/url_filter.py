"""Evaluates URLs against allow/block rules and a blocklist of any size, without shuffling the pages."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.digest_index import DigestIndex

# If an entry has several codes, the highest takes precedence.
_LISTED, _ALLOW_RULE, _BLOCK_RULE = range(3)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_url_index(
    rules: DataFrame, blocklist: DataFrame | None = None, **index_options: int
) -> DigestIndex:
    """Index ``rules`` (``host``, ``path``, ``verdict``: allow or block) and a ``blocklist`` (``host``, ``path``).

    An entry matches its host and all subdomains if its path is a prefix of the URL's path. A null or empty path
    matches any path; other paths get a leading slash if it is missing. Entries without a host and rules
    with an unknown verdict are ignored. If a rule appears with both verdicts, block takes precedence.
    """
    verdict = F.col("verdict")
    coded_df = rules.select(
        "host",
        "path",
        F.when(verdict == "allow", _ALLOW_RULE)
        .when(verdict == "block", _BLOCK_RULE)
        .alias("code"),
    )
    if blocklist is not None:
        coded_df = coded_df.union(blocklist.select("host", "path", F.lit(_LISTED)))
    entry = F.concat(
        _lower_ascii(F.col("host")),
        F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/"),
    )
    entries_df = (
        coded_df.filter((F.col("host") != "") & F.col("code").isNotNull())
        .groupBy(entry.alias("entry"))
        .agg(F.max("code").alias("code"))
    )
    return DigestIndex(entries_df, **index_options)


def evaluate_urls(pages: DataFrame, index: DigestIndex) -> DataFrame:
    """Return each page's ``host``, ``path``, longest matching ``rule`` and ``listed`` entry, and ``verdict``.

    The longest matching rule determines the verdict, with ties resolved to block. If no rule matches, a page is
    blocked only if it is on the blocklist. Each input row yields one output row, including duplicates and null ids.
    A URL that is null or lacks ``://`` has an empty host and path, and is allowed.
    """
    parsed_urls_df = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    hits_df = index.with_hits(
        parsed_urls_df.withColumn("candidates", _candidates(index.entries)),
        "candidates",
    )

    def find_longest_match(*codes: int) -> Column:
        hits = F.filter("hits", lambda hit: hit["code"].isin(*codes))
        return F.array_max(
            F.transform(
                hits,
                lambda hit: F.struct(F.length(hit["entry"]), hit["code"], hit["entry"]),
            )
        )

    is_blocked = F.coalesce(
        F.col("rule.code") == _BLOCK_RULE, F.col("listed").isNotNull()
    )
    return hits_df.withColumns(
        {
            "rule": find_longest_match(_ALLOW_RULE, _BLOCK_RULE),
            "listed": find_longest_match(_LISTED),
        }
    ).select(
        *parsed_urls_df.columns,
        F.col("rule.entry").alias("rule"),
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
        F.col("listed.entry").alias("listed"),
    )


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to a slash, query or fragment) and lowercase its ASCII letters."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding any query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _candidates(entries_df: DataFrame) -> Column:
    """Build a URL's candidate lookup keys by combining each host suffix with each path prefix.

    Only host label counts and path lengths that occur in ``entries_df`` are considered.
    """
    entry_host = F.substring_index("entry", "/", 1)
    label_counts, path_lengths = entries_df.select(
        F.collect_set(F.regexp_count(entry_host, F.lit(r"\.")) + 1),
        F.collect_set(F.length("entry") - F.length(entry_host)),
    ).first()

    def filter_at_most(values: list[int], max_value: Column) -> Column:
        return F.filter(
            F.lit(sorted(values)).cast("array<int>"), lambda value: value <= max_value
        )

    def build_keys_for_suffix(n_labels: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        )
        return F.transform(
            filter_at_most(path_lengths, F.length("path")),
            lambda length: F.concat(host_suffix, F.left("path", length)),
        )

    return F.flatten(
        F.transform(
            filter_at_most(label_counts, F.regexp_count("host", F.lit(r"\.")) + 1),
            build_keys_for_suffix,
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
