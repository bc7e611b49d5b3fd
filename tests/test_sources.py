"""Readers of raw files. The broken lines and cells are made up for the tests."""

from __future__ import annotations

import csv
import json

import pytest
from pyspark.sql import functions as F

from forumpulse import schemas
from forumpulse.functions.times import from_epoch_seconds
from forumpulse.kinds import POST
from forumpulse.sources import word_lists
from forumpulse.sources.landed import parse_lines
from tests.support import create_df, collect_sorted_tuples


def test_from_epoch_seconds_rounds_to_milliseconds_and_nulls_invalid_values(spark):
    seconds = [
        0.0,
        1.0625,
        1.0004,
        253402300799.0,
        253402300799.5,
        -0.0001,
        1.7e12,
        float("nan"),
        float("inf"),
        None,
    ]
    seconds_df = create_df(spark, "n int, seconds double", enumerate(seconds))

    millis_df = seconds_df.select(
        "n", F.unix_millis(from_epoch_seconds(F.col("seconds")))
    )

    assert [value for _, value in collect_sorted_tuples(millis_df)] == [
        0,
        1063,
        1000,
        253402300799000,
        *[None] * 6,
    ]


def test_parse_lines_matches_strict_json_parser(spark):
    valid_line = (
        '{"id": "a\\"", "score": -0, "x": [1, {"id": 2}], "created_utc": 1.6867872e9}'
    )
    lines = [
        valid_line[:pos] + char + valid_line[pos + 1 :]
        for pos in range(len(valid_line) + 1)
        for char in ["", *'"\\,]}0\t']
    ]
    lines += [
        '{"id": "a",}',
        '{"ID": "upper"}',
        '{"score": 1' + "0" * 50 + "}",
        "\ufeff{}",
        "{} \n",
    ]
    landed_df = create_df(
        spark,
        schemas.INPUT_TABLES["landed_lines"],
        [(n, "post", line) for n, line in enumerate(lines)],
    )

    def reference_parse(line: str) -> tuple:
        try:
            record = json.loads(line)
        except ValueError:
            return False, None, None
        score = record.get("score")
        return (
            True,
            record.get("id"),
            score if type(score) is int and abs(score) < 2**31 else None,
        )

    parsed_df = parse_lines(POST, landed_df).select(
        "line_no", "is_valid", "id", "score"
    )

    assert collect_sorted_tuples(parsed_df) == [
        (n, *reference_parse(line)) for n, line in enumerate(lines)
    ]


def test_read_lexicon_merges_ratings_with_modifiers(spark, tmp_path):
    (tmp_path / "ratings.txt").write_text(
        "word\tvalence\ngood\t1.0\t0.9\t[1, 2]\n\ngood\t1.9\nnope\t-1.2\n"
    )

    entries = {
        word: rest
        for word, *rest in collect_sorted_tuples(
            word_lists.read_lexicon(spark, str(tmp_path))
        )
    }

    assert "word" not in entries
    assert [entries[word] for word in ("good", "nope", "very", "barely")] == [
        [1.9, None, False],
        [-1.2, None, True],
        [None, 0.293, False],
        [None, -0.293, False],
    ]


def test_loads_stop_words_from_file_and_spark_defaults(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("The\n\n the \nof\n")
    assert collect_sorted_tuples(word_lists.read_stop_words(spark, str(tmp_path))) == [
        ("of",),
        ("the",),
    ]
    assert {("the",), ("not",), ("don't",)} <= set(
        collect_sorted_tuples(word_lists.english_stop_words(spark))
    )
