"""Command-line interface: ``forumpulse COMMAND --data FOLDER ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forumpulse import commands
from forumpulse.kinds import KINDS
from forumpulse.plans.index import QUERIES
from forumpulse.schemas import ARCHIVE_CELLS
from forumpulse.session import build_session
from forumpulse.sources.tables import InputTables
from forumpulse.store.catalog import TABLES, Store
from forumpulse.store.layout import DEFAULT_SLICE_DAYS
from forumpulse.streaming.named import STREAMS


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_REPEATED_ASSIGNMENT = {"type": assignment, "action": "append", "default": []}

ARGUMENTS = {
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder of input tables",
    },
    "--store": {
        "metavar": "FOLDER",
        "help": "where the store lies (default: in the data folder)",
    },
    "--slice-days": {
        "type": int,
        "default": DEFAULT_SLICE_DAYS,
        "help": "days per slice of new tables (default: 30)",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result to this new folder instead of showing it",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows of the result to show (default: 20)",
    },
    "--master": {"help": "the Spark master, if not started by spark-submit"},
    "--conf": {
        **_REPEATED_ASSIGNMENT,
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
    "--run-id": {
        "required": True,
        "help": "names this input; run again with the same id to finish a stopped run",
    },
    "--forums": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the forums to track (default: the table tracked_forums)",
    },
    "--lexicon": {
        "metavar": "FILE",
        "help": "a file with a word, a tab and its valence on each line",
    },
    "--stop-words": {
        "metavar": "FILE",
        "help": "a file with a word on each line, or 'english'",
    },
    "--start": {
        "type": instant,
        "help": "show points after this time (default: 20 days before the end)",
    },
    "--end": {"type": instant, "help": "show points before this time (default: now)"},
    "--forum": {"help": "read only this forum's files"},
    "--match": {
        **_REPEATED_ASSIGNMENT,
        "metavar": "COLUMN=VALUE",
        "help": "keep the rows with this value",
    },
    "--set": {
        **_REPEATED_ASSIGNMENT,
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--keep-versions": {
        "type": int,
        "default": 2,
        "help": "how many versions must stay readable (default: 2)",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, such as '1 minute'",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog this many files at a time",
    },
    "kind": {"type": {kind.name: kind for kind in KINDS}.get, "choices": KINDS},
    "files": {"help": "a file, a folder or a pattern"},
    "column": {"choices": ARCHIVE_CELLS.names},
    "destination": {"help": "the folder to write"},
    "table": {"choices": TABLES},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that 'forumpulse queries' lists",
    },
}

SHARED_ARGUMENTS = [
    "--data",
    "--store",
    "--slice-days",
    "--output",
    "--rows",
    "--master",
    "--conf",
]

COMMANDS = {
    commands.add_lists: ["--forums", "--lexicon", "--stop-words"],
    commands.create_tables: [],
    commands.ingest: ["--run-id", "--forums"],
    commands.ingest_new: ["kind", "--run-id", "--forums"],
    commands.load_json: ["kind", "files", "--run-id", "--forums"],
    commands.profile_csv: ["files", "column"],
    commands.load_csv: ["files", "--run-id"],
    commands.validate: ["--run-id", "--forums"],
    commands.sentiment: [],
    commands.rescore: ["kind", "--run-id"],
    commands.replace_lexicon: ["files"],
    commands.change_forums: ["--run-id", "--forums"],
    commands.repair: ["--run-id"],
    commands.refused: ["kind"],
    commands.run: ["--run-id", "--forums", "--start", "--end"],
    commands.dashboard: ["--start", "--end"],
    commands.report: ["destination"],
    commands.export: ["kind", "destination"],
    commands.show: ["table", "--forum", "--match"],
    commands.superseded: ["--keep-versions"],
    commands.stream: ["stream", "--every", "--files-per-batch"],
    commands.query: ["query", "--set"],
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="forumpulse",
        description="Ingest, score and analyse forum posts and comments.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for argument in [*arguments, *SHARED_ARGUMENTS]:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    options = _parse_args(argv)
    if options.command is None:
        _list_queries()
        return

    logging.basicConfig()
    logging.getLogger("forumpulse").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf))
    store = Store(
        spark,
        options.store or options.data,
        seed=options.data,
        slice_days=options.slice_days,
    )
    result = options.command(
        store, InputTables(spark, options.data, options.store), options
    )
    if result is not None:
        _output_result(result, options)


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command is commands.query:
        if options.store:
            parser.error("a query reads one folder: give the store's root as --data")
        defaults = _get_query_parameters(QUERIES[options.query])
        converters = {
            name: instant if isinstance(value, datetime) else type(value)
            for name, value in defaults.items()
        }
        try:
            options.set = {name: converters[name](text) for name, text in options.set}
        except KeyError as exc:
            parser.error(f"{options.query} has no parameter {exc}")
        except ValueError as exc:
            parser.error(str(exc))
    return options


def _list_queries() -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        parameters = "".join(
            f" [{parameter}={default}]"
            for parameter, default in _get_query_parameters(query).items()
        )
        print(f"{name:{width}}  {_get_docstring_summary(query)}{parameters}")


def _get_query_parameters(query: Callable) -> dict[str, object]:
    """Return a query's optional parameters (all but the session and folder) and their defaults."""
    return {
        name: p.default
        for name, p in inspect.signature(query).parameters.items()
        if p.default is not p.empty
    }


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.printSchema()
        result.show(options.rows, truncate=60)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
