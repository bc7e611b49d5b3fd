"""Tests for keyed tables: upsert semantics, file layout and recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from forumpulse.functions.times import DAY
from forumpulse.schemas import INT, STRING, TIMESTAMP, struct
from forumpulse.store.catalog import Store
from forumpulse.store.scratch import materialize, new_scratch_path
from forumpulse.store.table import TableSpec
from tests.support import Stopped, timestamp_at, create_df, collect_sorted_tuples

SPEC = TableSpec(
    "notes", struct(subreddit=STRING, time=TIMESTAMP, text=STRING, votes=INT), "time"
)
INITIAL_ROWS = [
    ("a", timestamp_at(0), "first", 1),
    ("a", timestamp_at(DAY), "second", 2),
    ("b", timestamp_at(3 * DAY), "third", 3),
]


def create_notes_df(spark, rows):
    return create_df(spark, SPEC.schema, rows)


def files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


@pytest.fixture
def table(spark, new_store):
    seeded_table = new_store().table(SPEC)
    seeded_table.upsert(create_notes_df(spark, INITIAL_ROWS))
    return seeded_table


def test_upsert_updates_inserts_deletes_and_preserves_omitted_values(spark, table):
    updates = [
        ("a", timestamp_at(0), None, None),
        ("a", timestamp_at(DAY), "", 5),
        ("A", timestamp_at(0), None, 7),
    ]

    version = table.upsert(
        create_notes_df(spark, updates),
        keep_stored=["text"],
        remove=create_notes_df(spark, INITIAL_ROWS[1:]),
    )

    assert collect_sorted_tuples(table.read()) == [
        ("A", timestamp_at(0), None, 7),
        ("a", timestamp_at(0), "first", None),
        ("a", timestamp_at(DAY), "", 5),
    ]
    assert collect_sorted_tuples(table.written_by(version)) == sorted(updates)
    assert (
        collect_sorted_tuples(table.read(table.version_before(version))) == INITIAL_ROWS
    )


def test_late_row_rewrites_only_its_partition(spark, table):
    table.upsert(create_notes_df(spark, [("b", timestamp_at(DAY), "same day", 0)]))
    files_before = set(files(table.read()))

    table.upsert(create_notes_df(spark, [("a", timestamp_at(DAY + 5), "late", 0)]))

    (replaced_file,) = files_before - set(files(table.read()))
    assert pq.ParquetFile(replaced_file).read()["text"].to_pylist() == ["second"]
    assert table.superseded_folders(keep_versions=1) == [str(replaced_file.parent)]
    assert table.superseded_folders(keep_versions=2) == []


def test_reads_prune_unneeded_files(spark, table):
    range_df = table.read_between(timestamp_at(DAY), timestamp_at(2 * DAY))
    nearby_df = table.read_near(
        create_df(spark, "time timestamp", [(timestamp_at(DAY + 5),)]), seconds=10
    )
    assert (collect_sorted_tuples(range_df), len(files(range_df))) == (
        [INITIAL_ROWS[1]],
        1,
    )
    assert (collect_sorted_tuples(nearby_df), len(files(nearby_df))) == (
        INITIAL_ROWS[:2],
        2,
    )

    for path in files(table.read()):
        if path.parent.name == "forum=a":
            path.write_text("made unreadable for the test")
    assert collect_sorted_tuples(table.read_forum("b")) == [INITIAL_ROWS[2]]


def test_interrupted_upsert_is_atomic_and_retry_is_idempotent(
    spark, table, stop_before
):
    updates_df = create_notes_df(spark, [("a", timestamp_at(0), "edited", 9)])
    stop_before(table.home)
    with pytest.raises(Stopped):
        table.upsert(updates_df, step=("job", "run"))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS

    version = table.upsert(updates_df, step=("job", "run"))

    assert table.upsert(updates_df, step=("job", "run")) == version == table.version()
    assert collect_sorted_tuples(table.read()) == [
        ("a", timestamp_at(0), "edited", 9),
        *INITIAL_ROWS[1:],
    ]


def test_stale_writer_fails_without_overwriting_concurrent_commit(
    spark, table, monkeypatch
):
    stale_version = table.version()
    table.upsert(create_notes_df(spark, [("a", timestamp_at(0), "winner", 0)]))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(table, "version", lambda: stale_version)
        table.upsert(create_notes_df(spark, [("a", timestamp_at(0), "loser", 0)]))
    assert collect_sorted_tuples(table.read())[0] == ("a", timestamp_at(0), "winner", 0)


def test_skewed_forum_is_split_across_files_sorted_newest_first(spark, new_store):
    table = new_store().table(SPEC)
    forums = ["hot"] * 6 + ["", "a/b=c", "007"]
    table.upsert(
        create_notes_df(
            spark,
            [
                (forums[n % 9], timestamp_at(n * 7 % 9_000), None, n)
                for n in range(9_000)
            ],
        )
    )

    row_counts = []
    for path in files(table.read()):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert len(set(columns["subreddit"])) == 1
        assert columns["time"] == sorted(columns["time"], reverse=True)
        row_counts.append(len(columns["time"]))
    assert sum(row_counts) == 9_000
    assert max(row_counts) < 9_000 / 4
    assert [table.read_forum(forum).count() for forum in ("", "007")] == [1_000, 1_000]


def test_table_keeps_its_original_partition_width(spark, new_folder):
    root = str(new_folder())
    Store(spark, root, slice_days=1).table(SPEC).upsert(
        create_notes_df(spark, INITIAL_ROWS[:1])
    )

    table = Store(spark, root, slice_days=365).table(SPEC)

    assert len(table.upsert(create_notes_df(spark, INITIAL_ROWS[1:])).parts) == 3
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_empty_table_keeps_its_schema_and_rejects_schema_changes(spark, new_store):
    store = new_store()
    store.table(SPEC).create()
    mismatched_table = store.table(
        TableSpec(SPEC.name, struct(subreddit=STRING, time=TIMESTAMP), "time")
    )

    assert mismatched_table.read().dtypes == create_notes_df(spark, []).dtypes
    with pytest.raises(ValueError, match="other columns"):
        mismatched_table.upsert(create_notes_df(spark, INITIAL_ROWS))


def test_append_is_idempotent_per_run_id(spark, new_store, stop_before):
    store = new_store()
    stop_before(store.root / "log")
    with pytest.raises(Stopped):
        store.append(
            "log", "2023-06-15T00:00", create_notes_df(spark, INITIAL_ROWS[:1])
        )
    assert store.appended("log", SPEC.schema).isEmpty()

    for run_id, rows in [
        ("2023-06-15T00:00", INITIAL_ROWS[:1]),
        ("2023-06-15T00:00", INITIAL_ROWS[:1]),
        ("a/b", INITIAL_ROWS[1:]),
    ]:
        store.append("log", run_id, create_notes_df(spark, rows))

    assert collect_sorted_tuples(store.appended("log", SPEC.schema)) == INITIAL_ROWS


def test_scratch_data_is_written_under_session_checkpoint_dir(spark):
    assert files(materialize(spark.range(3)))[0].is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
