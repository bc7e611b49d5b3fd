"""The command line, used as a team would. The posts and comments are made up for the tests."""

from __future__ import annotations

import json
import re
import shlex
from pathlib import Path

import pytest

from forumpulse import cli, schemas
from forumpulse.plans import exploration_sql, ingest_sql, sentiment_sql
from forumpulse.plans.index import QUERIES
from tests.support import assert_matches_sql, timestamp_at, collect_sorted_tuples


def test_end_to_end_from_raw_files_to_dashboard(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        cli.main([*shlex.split(command), "--data", str(tmp_path / "data")], spark)
        return capsys.readouterr().out

    epoch_seconds = timestamp_at(0).timestamp()
    comment = {
        "id": "c1",
        "body": "Not good",
        "subreddit": {"display_name": "main"},
        "created_utc": epoch_seconds + 60,
    }
    (tmp_path / "ratings.txt").write_text("good\t1.9\n")
    (tmp_path / "comments.json").write_text(
        json.dumps(comment) + "\n<html>busy</html>\n"
    )
    (tmp_path / "dump.csv").write_text(
        f"{','.join(schemas.ARCHIVE_CELLS.names)}\np1,1,ann,Very good,,main,5,{epoch_seconds},"
    )

    assert "5.0" in run_cli(f"profile-csv {tmp_path}/dump.csv score")
    assert "Very good" in run_cli(f"profile-csv {tmp_path}/dump.csv title")
    run_cli(
        f"add-lists --forums main --lexicon {tmp_path}/ratings.txt --stop-words english"
    )
    run_cli(f"load-csv {tmp_path}/dump.csv --run-id dump")
    run_cli(f"load-json comment {tmp_path}/comments.json --run-id feed")
    run_cli("sentiment")
    run_cli(f"dashboard --end 2023-06-30 --output {tmp_path}/panels")

    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/panels")) == [
        ("comment", "main", timestamp_at(60), pytest.approx(-0.3412)),
        ("post", "main", timestamp_at(0), pytest.approx(0.4927)),
    ]
    assert "Very good" in run_cli("show forum_posts --forum main --match id=p1")
    assert "Very good" not in run_cli("show forum_posts --match id=p2")
    assert "good" not in run_cli("query ngram_frequencies")
    assert "good" in run_cli("query ngram_frequencies --set n=1")
    assert "0.4927" in run_cli("query post_sentiment_rolling_5h")
    assert "ann" in run_cli("query top_title_tokens --set column=author")

    (tmp_path / "ratings.txt").write_text("good\t-2.5\n")
    run_cli(f"replace-lexicon {tmp_path}/ratings.txt")
    assert "-0.5849" in run_cli("show post_averages") and "-0.5849" in run_cli(
        "rescore post --run-id all"
    )

    run_cli(f"load-csv {tmp_path}/dump.csv --run-id again")
    assert "forum_posts/rows" in run_cli("superseded --keep-versions 1")


REFERENCE_SQL_BY_COMMAND = {
    "run --run-id a --start 2023-06-10 --end 2023-06-30T02:00+02:00": sentiment_sql.PANELS_AFTER_PULLS,
    "report {folder}/report": exploration_sql.BAR_CHARTS,
    "create-tables": ingest_sql.STORE_COLUMNS,
    "ingest --run-id a --forums main": f"SELECT * FROM ({ingest_sql.INGEST_SUMMARY}) WHERE subreddit = 'main'",
    "ingest-new comment --run-id a": ingest_sql.UNSEEN_COMMENTS,
    "validate --run-id a": ingest_sql.REJECTED_RECORDS,
    "rescore post --run-id a": sentiment_sql.RESCORING_CHANGES,
    "export post {folder}/export": "SELECT subreddit, count(*) AS count FROM forum_posts GROUP BY subreddit",
}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "line", REFERENCE_SQL_BY_COMMAND, ids=lambda line: line.split()[0]
)
def test_command_output_matches_reference_sql(spark, odd_dir, new_folder, line):
    work_dir = new_folder()
    path_args = [
        "--data",
        odd_dir,
        "--store",
        f"{work_dir}/store",
        "--output",
        f"{work_dir}/result",
    ]
    cli.main([*shlex.split(line.format(folder=work_dir)), *path_args], spark)
    assert_matches_sql(
        spark.read.parquet(f"{work_dir}/result"),
        REFERENCE_SQL_BY_COMMAND[line],
        odd_dir,
    )


@pytest.mark.side_by_side
def test_stream_command_populates_store(spark, odd_dir, new_folder):
    work_dir = new_folder()
    path_args = ["--data", odd_dir, "--store", f"{work_dir}/store"]
    cli.main(["stream", "score-posts", *path_args], spark)
    cli.main(
        ["show", "post_scores", *path_args, "--output", f"{work_dir}/result"], spark
    )
    assert_matches_sql(
        spark.read.parquet(f"{work_dir}/result"),
        sentiment_sql.UPDATED_POST_SCORES,
        odd_dir,
    )


def test_queries_command_lists_names_and_descriptions(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert (
        descriptions["most_positive_titles"]
        == "The five most positive titles. [column=title]"
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", documentation, re.MULTILINE) == list(QUERIES)


INVALID_COMMANDS = [
    "ingest",
    "export reply folder",
    "show post_scores --match id",
    "query nothing",
    "query post_topics --store elsewhere",
    "query ngram_frequencies --set m=3",
    "query trending_words --set now=soon",
]


@pytest.mark.parametrize("line", INVALID_COMMANDS)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*line.split(), "--data", "unused"])
    assert exc_info.value.code == 2
