"""Test batch job outputs, and that interrupted, restarted and incremental runs produce the same tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forumpulse import schemas
from forumpulse.jobs import application, sentiment
from forumpulse.jobs.export import export_by_forum
from forumpulse.jobs.report import write_report
from forumpulse.kinds import COMMENT, POST
from forumpulse.plans import exploration_sql, sentiment_sql, text_sql
from forumpulse.plans.settings import DASHBOARD_RANGE
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import TABLES
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
    write_table,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def inputs(spark, odd_dir) -> InputTables:
    return InputTables(spark, odd_dir)


def raises_stopped():
    return pytest.RaisesGroup(Stopped, flatten_subgroups=True, allow_unwrapped=True)


def get_table_versions(store) -> dict[str, int]:
    return {name: store[name].version().number for name in TABLES}


@pytest.mark.parametrize("stage", [COMMENT.items, COMMENT.scores, COMMENT.averages])
def test_application_resumes_after_interruption_at_any_stage(
    inputs, new_store, stop_before, stage
):
    store = new_store(inputs.folder)
    stop_before(store[stage].home)
    with raises_stopped():
        application.run_application(store, inputs, "run", DASHBOARD_RANGE)
    assert (
        get_table_versions(store)[POST.averages],
        get_table_versions(store)[COMMENT.averages],
    ) == (1, 0)

    application.run_application(store, inputs, "run", DASHBOARD_RANGE)
    panels_df = application.run_application(store, inputs, "run", DASHBOARD_RANGE)

    assert_matches_sql(panels_df, sentiment_sql.PANELS_AFTER_PULLS, inputs.folder)
    assert get_table_versions(store) == dict.fromkeys(TABLES, 1)


def rescore(store, inputs):
    return sentiment.rescore_all(store, POST, inputs["lexicon"], "run")


def test_next_run_scores_and_averages_new_seed_rows(new_store, lexicon, new_folder):
    seed_dir = new_folder()
    store = new_store(str(seed_dir))
    for i, title in enumerate(["good", ""]):
        post = {
            "uuid": str(i),
            "subreddit": "main",
            "api_timestamp": timestamp_at(i),
            "title": title,
        }
        write_table(
            seed_dir / "forum_posts.parquet" / f"{i}.parquet", POST.items, [post]
        )
        sentiment.update_sentiment(store, POST, lexicon)

    assert [
        row[-1]
        for row in collect_sorted_tuples(sentiment.scores_with_averages(store, POST))
    ] == pytest.approx([0.4404, 0.2202])


def test_create_tables_is_idempotent_and_preserves_rows(spark, inputs, new_store):
    store = new_store(inputs.folder)
    application.create_tables(store)
    store[POST.scores].upsert(
        create_df(
            spark, schemas.POST_SCORES, [("new", "new forum", timestamp_at(0), 0.5)]
        )
    )
    versions_before = get_table_versions(store)

    application.create_tables(store)

    assert get_table_versions(store) == versions_before
    assert store[POST.scores].read().count() == inputs[POST.scores].count() + 1


def test_export_writes_exact_copy_partitioned_by_forum_and_rejects_conflicting_overwrite(
    inputs, new_folder
):
    comments_df = inputs[COMMENT.items]
    destination = str(new_folder() / "export")
    export_by_forum(comments_df, destination)

    assert_same_rows(export_by_forum(comments_df, destination), comments_df)
    for path in Path(destination).glob("forum=*/*.parquet"):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert len(set(columns["subreddit"])) == 1
        assert columns["api_timestamp"] == sorted(
            columns["api_timestamp"], reverse=True
        )
    with pytest.raises(FileExistsError):
        export_by_forum(comments_df.fillna("", ["body"]), destination)


def test_report_writes_data_for_every_chart(spark, inputs, new_folder):
    report_dir = new_folder()
    write_report(
        inputs[POST.items], inputs.stop_words(), inputs["lexicon"], str(report_dir)
    )

    reference_sql = {
        "bar_charts": exploration_sql.BAR_CHARTS,
        "densities": exploration_sql.MEASURE_DENSITIES,
        "engagement_pairs": exploration_sql.ENGAGEMENT_PAIRS,
        "text_lengths": text_sql.LENGTH_HISTOGRAM,
        "most_positive_titles": exploration_sql.MOST_POSITIVE_TITLES,
    }
    assert {path.name for path in report_dir.iterdir() if path.is_dir()} == set(
        reference_sql
    )
    for name, sql in reference_sql.items():
        assert_matches_sql(
            spark.read.parquet(str(report_dir / name)), sql, inputs.folder
        )
