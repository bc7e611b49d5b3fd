"""Document quality filters with thresholds calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). Each threshold on a fixed grid defines a null
hypothesis that a rule rejects too many good documents in a stratum, which is checked against labelled documents
with an exact binomial test. Everything uses the DataFrame API, and words are never exploded or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.operators.joins import broadcast_if_small
from forumpulse.store.scratch import materialize, materialize_and_measure

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A rule's level is a scaled ratio of two counts, rounded up and capped at 100: (numerator, denominator, scale).
RULES = {
    "symbols": ("n_symbols", "n_words", 100),
    "repeated_lines": ("n_dup_lines", "n_lines", 100),
    "repeated_words": ("n_repeat_words", "n_words", 100),
    "capitals": ("n_capitals", "word_chars", 100),
    "word_length": ("word_chars", "n_words", 4),
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WHITESPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Apply the quality rules and return each document's metrics with its ``base_failed`` and ``kept`` flags.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad) for a random holdout. With probability
    ``confidence``, the calibrated rules reject at most ``max_false_rejection`` of the good documents that pass
    the fixed base rules, in all strata simultaneously. ``failed_rules`` lists the calibrated rules a document fails.

    Returns one row per input row, including duplicates and rows with a null id. Null text has no words, so it
    fails the base rules. Null is treated as its own stratum. A stratum with too few labels to validate any
    threshold uses only the base rules. Null labels are ignored, and conflicting labels resolve to good.
    """
    metrics = materialize(compute_text_metrics(documents, stratum))
    thresholds = calibrate_thresholds(
        metrics, labels, max_false_rejection=max_false_rejection, confidence=confidence
    )
    stratum_thresholds, stats = materialize_and_measure(
        thresholds.groupBy(F.col("stratum").alias("calibrated_stratum")).agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
                "cutoffs"
            )
        ),
        n_rows=F.count("*"),
    )
    join_condition = F.col("stratum").eqNullSafe(F.col("calibrated_stratum"))
    failed_rules = F.filter(
        _rule_levels(), lambda x: x["level"] >= F.try_element_at("cutoffs", x["rule"])
    )["rule"]
    is_kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return (
        metrics.join(
            broadcast_if_small(stratum_thresholds, stats["n_rows"]),
            join_condition,
            "left",
        )
        .withColumn("failed_rules", failed_rules)
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            is_kept.alias("kept"),
            "failed_rules",
        )
    )


def compute_text_metrics(documents: DataFrame, stratum: str) -> DataFrame:
    """Compute the counts used by the rules, and flag short or highly repetitive texts as ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any trigram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = documents.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.array_remove(F.split(text, f"[{_WHITESPACE}]+"), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size("repeated_places"),
    }
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        _with_repeated_positions(tokenized)
        .select(
            "doc_id",
            "stratum",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", base_failed)
    )


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return the rejection threshold for each stratum and rule, with its holdout counts and p-value.

    The false rejection budget is split evenly across rules. Within a rule, stricter thresholds reject more,
    so testing them from lenient to strict needs no multiple-testing correction. A Bonferroni correction is
    applied across rules and strata. Any threshold that passes is valid, so the one with the highest gain (bad
    minus good documents rejected) is selected. The gain must be positive, and ties go to the most lenient.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    risk_per_rule = max_false_rejection / len(RULES)
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    holdout = (
        metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id").distinct()
    )
    histogram = materialize(
        holdout.select("stratum", "good", F.inline(_rule_levels()))
        .groupBy("stratum", "rule", F.col("level").alias("cutoff"))
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )
    n_tests = histogram.select(F.count_distinct(F.struct("stratum", "rule"))).scalar()

    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(F.desc("cutoff"))
    n_good = F.col("n_good")
    good_rejected = F.col("good_rejected")
    gain = F.col("bad_rejected") - good_rejected
    return (
        histogram.select(
            "stratum",
            "rule",
            "cutoff",
            F.sum("good").over(rule_window).alias("n_good"),
            F.sum("good").over(cumulative_window).alias("good_rejected"),
            F.sum("bad").over(cumulative_window).alias("bad_rejected"),
        )
        .filter((gain > 0) & (good_rejected < risk_per_rule * n_good))
        .withColumn("p_value", binomial_cdf(good_rejected, n_good, risk_per_rule))
        .filter(F.col("p_value") * n_tests <= 1 - confidence)
        .withColumn(
            "place",
            F.row_number().over(rule_window.orderBy(gain.desc(), F.desc("cutoff"))),
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials. Terms are computed in log space."""

    def add_term(acc: Column, successes: Column) -> Column:
        next_log_term = acc["log_term"] + F.log(
            (n - successes) / (successes + 1) * (p / (1 - p))
        )
        return F.struct(
            next_log_term.alias("log_term"),
            (acc["total"] + F.exp(acc["log_term"])).alias("total"),
        )

    initial = F.struct(
        (n * math.log1p(-p)).alias("log_term"), F.lit(0.0).alias("total")
    )
    return F.aggregate(F.sequence(F.lit(0), k), initial, add_term)["total"]


def _rule_levels() -> Column:
    """Build an array of structs with the document's ``level`` for each ``rule``."""

    def level(numerator: str, denominator: str, scale: int) -> Column:
        return F.least(
            F.ceil(scale * F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))),
            F.lit(100),
        )

    return F.array(
        *(
            F.struct(F.lit(name).alias("rule"), level(*rule).alias("level"))
            for name, rule in RULES.items()
        )
    )


def _with_repeated_positions(tokenized: DataFrame) -> DataFrame:
    """Add the positions of the ``words`` covered by a repeated n-gram.

    N-grams are first sorted as longs, with a hash in the high bits and the start index in the low bits. Only
    those with a duplicate hash are then sorted as strings, which gives an exact result at a fraction of the cost.
    """
    words = F.col("words")

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    last_start = F.size(words) - _WINDOW_WORDS
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start
    )
    candidates = F.transform(
        _filter_repeated_keys("numbers", lambda key: F.shiftright(key, 31)),
        unpack_ngram,
    )
    repeated_starts = _filter_repeated_keys(
        "suspects", lambda candidate: candidate["window"]
    )["start"]
    positions = F.flatten(
        F.transform(
            repeated_starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
    )
    return (
        tokenized.withColumn("numbers", F.sort_array(packed_keys))
        .withColumn("suspects", F.sort_array(candidates))
        .withColumn("repeated_places", F.array_distinct(positions))
    )


def _filter_repeated_keys(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Filter a sorted array column to the elements whose key matches that of an adjacent element."""
    return F.filter(
        sorted_col,
        lambda x, i: (key(x) == key(F.get(sorted_col, i - 1)))
        | (key(x) == key(F.get(sorted_col, i + 1))),
    )
