"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last preserves its input columns,
regardless of their names. Rows with a null id or null or empty text are processed like any other row, rows
with the same id and text are deduplicated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forumpulse.llm.decontamination import drop_contaminated
from forumpulse.llm.near_duplicates import drop_near_duplicates
from forumpulse.llm.packing import assemble_sequences, pack_pieces
from forumpulse.llm.pseudonyms import pseudonymize_column
from forumpulse.llm.queries import (
    SEQUENCE_TOKENS,
    build_packing_manifest,
    get_pseudonym_key,
    tokenize_documents,
    build_toxicity_model,
)
from forumpulse.llm.tables import read_documents, read_table
from forumpulse.llm.toxicity import drop_toxic
from forumpulse.session import build_session
from forumpulse.store.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the text. Replacements preserve length, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymize_column("text", get_pseudonym_key(spark))["text"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 1,024-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run_pipeline``, but return the sequences with their token ids instead of the packing manifest."""
    pieces = tokenize_documents(_apply_stages(STAGES[:-1], spark, sf_dir))
    return assemble_sequences(pack_pieces(pieces, capacity=SEQUENCE_TOKENS))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the new folder for the sequences")
    args = parser.parse_args(argv)
    build_training_sequences(spark or build_session(), args.data).write.parquet(
        args.output
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
