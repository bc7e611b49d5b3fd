"""Tests for query plan properties that affect scalability, and for result ordering."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from forumpulse.operators import joins
from forumpulse.operators.scoring import score_raw_text
from forumpulse.plans import audits, community, exploration, sentiment_sql, series, text
from forumpulse.sources.tables import InputTables
from tests.support import assert_same_rows, timestamp_at, collect_dicts, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_avoids_python_udfs_cleans_once_and_shuffles_only_two_columns(
    spark, odd_dir, plan_of
):
    inputs = InputTables(spark, odd_dir)
    plan = plan_of(
        score_raw_text(
            inputs["forum_comments"].select("uuid", "body"), "body", inputs["lexicon"]
        )
    )

    assert "Python" not in plan
    assert plan.count("decompose") == 1
    assert "ReadSchema: struct<uuid:string,body:string>" in plan
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["2"]


@pytest.mark.parametrize(
    "query", [text.word_frequencies, text.ngram_frequencies, text.trending_words]
)
def test_word_count_queries_clean_each_text_once(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert plan.count("decompose") == plan.count("Punct") == plan.count("Alpha") == 1


def test_dashboard_series_pushes_down_time_filter_and_avoids_partitioning_by_forum_alone(
    spark, odd_dir, plan_of
):
    plan = plan_of(series.dashboard_comment_series(spark, odd_dir))

    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "GreaterThan" in filters and "LessThan" in filters for filters in pushed_filters
    )
    assert not re.search(r"hashpartitioning\(subreddit#\d+, \d+\)", plan)


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(text.top_title_tokens(spark, odd_dir))
    assert "row_number(), 15, Partial" in plan_of(text.trending_words(spark, odd_dir))


def test_lookup_filters_to_requested_rows_before_aggregating(spark, odd_dir, plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(audits.lookup_posts(spark, odd_dir)), re.MULTILINE
    )
    assert operators.index("BroadcastHashJoin") < operators.index("SortAggregate")
    assert operators.count("SortAggregate") == 2


def test_sentiment_by_word_uses_array_position_only_for_but_token(
    spark, odd_dir, plan_of
):
    assert re.findall(
        r"array_position\([^,]+, (\w+)",
        plan_of(community.sentiment_by_word(spark, odd_dir)),
    ) == ["but"]


@pytest.mark.parametrize(("size", "is_broadcast"), [(5, True), (6, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, plan_of, monkeypatch, size, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(9)
    lookup_df = session.range(size)

    for joined_df in (
        df.join(joins.broadcast_if_small(lookup_df), "id"),
        joins.lookup_join(df, lookup_df, ["id"]),
    ):
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
        assert joined_df.count() == size


def test_lookup_join_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 60_000, 1, 8).withColumn(
        "key", F.least("id", F.lit(1_000))
    )

    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


SORT_KEYS = {
    exploration.posts_per_forum: lambda row: -row["n_posts"],
    exploration.title_sentiment_ranking: lambda row: row["sentiment_score"],
    series.dashboard_post_series: lambda row: (
        row["subreddit"],
        row["ingest_timestamp"],
    ),
    series.dashboard_comment_series: lambda row: (
        row["subreddit"],
        row["ingest_timestamp"],
    ),
    text.word_frequencies: lambda row: (row["field"], -row["n_occurrences"]),
    text.ngram_frequencies: lambda row: (row["field"], -row["n_occurrences"]),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_query_results_are_sorted(spark, odd_dir, query):
    sort_values = list(map(SORT_KEYS[query], collect_dicts(query(spark, odd_dir))))
    assert sort_values and sort_values == sorted(sort_values)


def test_dashboard_series_time_bounds_are_exclusive(spark, odd_dir):
    start = timestamp_at(0)
    end = timestamp_at(18_000.5)
    expected_sql = f"""
        SELECT subreddit, sentiment_score_avg::DOUBLE, ingest_timestamp FROM ({sentiment_sql.COMMENT_AVERAGES})
        WHERE ingest_timestamp > '{start}' AND ingest_timestamp < '{end}'"""
    series_df = series.dashboard_comment_series(spark, odd_dir, start, end)
    assert_same_rows(series_df, run_sql(expected_sql, odd_dir))
