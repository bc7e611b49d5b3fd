"""Synthetic documents and pages for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumpulse.llm.queries import TOKENIZER_NAME
from forumpulse.llm.tables import SCHEMAS
from tests.support import assert_same_rows, create_df

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnrst" for vowel in "aei"]
_VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)

# Names of the columns that the operators create.
CONFLICTING_COLUMN_NAMES = """
    a address b bits block candidates chunk component component_id count digest earlier first_id good held_out hits
    host ids item_ids kept kind length n_bytes n_shingles n_words node offset overlap own path payload piece rank
    record result row rule score sequence_id shard start stratum text_hash tokens toxic quality verdict words
""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    return " ".join(
        random.Random(str(seed)).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def replace_random_words(text: str, n_edits: int, seed: object = 0) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_VOCABULARY)
    return " ".join(words)


def ascii_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ONE"),
    (
        6,
        "Ünï\xa0cöde İ \x00 \x1c 語語語 😀\r\nÜnï\xa0cöde İ \x00 \x1c 語語語 😀\r\n\n\n",
    ),
    (7, generate_text("twice", 80)),
    (7, generate_text("twice", 80)),
    (8, generate_text("one id", 70)),
    (8, generate_text("two texts", 60)),
    (None, generate_text("no id", 90)),
    (None, None),
    (-9, "x" * 50_000),
    (10, generate_text("long", 60_000)),
    (2**63 - 1, "la " * 400),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, with a null ``lang`` and conflicting column names."""
    df = create_df(spark, "doc_id long, text string", rows).repartition(3, "text")
    return with_clashing_columns(df.withColumn("lang", F.lit(None).cast("string")))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("in the way")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_corpus(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_columns_match_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that types and values match the DuckDB query, comparing only the columns it returns."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    actual = result_df.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_tuples`` for rows without floats."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
