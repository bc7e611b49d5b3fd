"""What later runs do to a store that is in use. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest

from forumpulse import schemas
from forumpulse.analytics.incoming import compute_pull_latency
from forumpulse.functions.times import DAY, HOUR
from forumpulse.jobs import application, maintenance, sentiment
from forumpulse.jobs.report import write_report
from forumpulse.kinds import COMMENT, POST
from forumpulse.plans import sentiment_sql
from forumpulse.plans.settings import DASHBOARD_RANGE
from forumpulse.sources.tables import InputTables
from forumpulse.sources.word_lists import create_lookup_table
from forumpulse.store.catalog import TABLES, Store
from forumpulse.streaming.ingest import landing_outcomes
from tests.odd_tables import LEXICON
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
    write_table,
)
from tests.test_jobs import raises_stopped

pytestmark = pytest.mark.side_by_side


def make_pull_record(
    record_no: int,
    offset_seconds: float = 0,
    forum: str | None = "main",
    **overrides: object,
) -> dict:
    key_fields = {
        "subreddit": {"display_name": forum},
        "created_utc": timestamp_at(offset_seconds).timestamp(),
    }
    return {
        "record_no": record_no,
        "pulled_at": timestamp_at(6 * HOUR),
        **key_fields,
        **overrides,
    }


def list_data_files(store: Store) -> set[str]:
    return {path for name in TABLES for path in store[name].read().inputFiles()}


def test_incremental_run_reads_only_new_files_and_writes_only_affected_keys(
    spark, new_store, new_folder
):
    input_dir, store = new_folder(), new_store()
    for name, rows in {
        "tracked_forums": [{"subreddit": "main"}],
        "lexicon": LEXICON,
        COMMENT.pulls: [],
    }.items():
        write_table(input_dir / f"{name}.parquet", name, rows)

    def run_pipeline(run_id: str, *pulls: dict) -> list[tuple]:
        if pulls:
            write_table(
                input_dir / "post_pulls.parquet" / f"{len(pulls)} pulls.parquet",
                POST.pulls,
                pulls,
            )
        application.run_application(
            store, InputTables(spark, str(input_dir)), run_id, DASHBOARD_RANGE
        )
        return collect_sorted_tuples(
            store.appended(
                "reports/accepted/post_pulls",
                schemas.struct(n_records=schemas.BIGINT),
                run_id,
            )
        )

    first_record = make_pull_record(1, title="good")
    assert run_pipeline("first", first_record) == [(1,)]
    files_before = list_data_files(store)
    assert run_pipeline("idle") == [] and list_data_files(store) == files_before
    with pytest.RaisesGroup(pytest.RaisesExc(ValueError, match="other input")):
        run_pipeline("first", first_record, make_pull_record(2, 3 * DAY, title="bad"))
    assert (
        run_pipeline("second") == [(2,)]
        and len(list_data_files(store) - files_before) == 3
        and files_before < list_data_files(store)
    )


def test_pull_latency_counts_only_accepted_records(spark):
    pulls = [
        make_pull_record(1),
        make_pull_record(2, 2 * HOUR),
        make_pull_record(3, pulled_at=timestamp_at(DAY)),
        make_pull_record(4, forum="MAIN"),
        make_pull_record(5, forum=""),
    ]
    latency_df = compute_pull_latency(
        POST,
        create_df(spark, schemas.POST_PULLS, pulls),
        create_lookup_table(spark, "subreddit", ["main"]),
    )
    assert collect_sorted_tuples(latency_df) == [("main", 2, 1, 5.0 * HOUR, 6.0 * HOUR)]


def test_report_directory_cannot_be_reused_for_different_input(
    spark, new_folder, stop_words, lexicon
):
    posts = [
        {"subreddit": "main", "api_timestamp": timestamp_at(second), "title": "good"}
        for second in range(2)
    ]
    report_dir = str(new_folder())
    charts_df = write_report(
        create_df(spark, schemas.POSTS, posts[:1]), stop_words, lexicon, report_dir
    )["bar_charts"]
    with pytest.raises(FileExistsError, match="other input"):
        write_report(
            create_df(spark, schemas.POSTS, posts), stop_words, lexicon, report_dir
        )
    assert collect_sorted_tuples(charts_df.filter("section = 'forum'")) == [
        ("forum", "main", 1.0)
    ]


def test_repair_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, new_store, lexicon, stop_before
):
    store = new_store(odd_dir)
    sentiment.refresh_averages(store, POST)
    stop_before(store[POST.averages].home)
    with raises_stopped():
        maintenance.repair_store(store, lexicon, "first")

    assert_matches_sql(
        maintenance.repair_store(store, lexicon, "first"),
        sentiment_sql.REPAIRED_ROWS,
        odd_dir,
    )
    score_keys_df, average_keys_df = (
        store[name].read().select(TABLES[name].key)
        for name in (POST.scores, POST.averages)
    )
    assert collect_sorted_tuples(score_keys_df) == collect_sorted_tuples(
        average_keys_df
    )

    files_before = list_data_files(store)
    assert (
        maintenance.repair_store(store, lexicon, "second")
        .filter("score_state = 'new'")
        .isEmpty()
    )
    assert list_data_files(store) == files_before
