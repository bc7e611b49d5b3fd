"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os
import warnings
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm import warc
from forumpulse.llm.decontamination import build_leak_report
from forumpulse.llm.language_model import compute_language_model_scores
from forumpulse.llm.near_duplicates import JoinSettings, find_near_duplicate_groups
from forumpulse.llm.packing import tokenize_and_split, pack_pieces
from forumpulse.llm.pseudonyms import pseudonymize
from forumpulse.llm.quality import evaluate_quality
from forumpulse.llm.repeated_passages import remove_repeated_passages
from forumpulse.llm.tables import read_documents, read_table
from forumpulse.llm.toxicity import score_toxicity, train_toxicity_model
from forumpulse.llm.url_filter import evaluate_urls, build_url_index
from forumpulse.llm.web_archive import WebArchive
from forumpulse.llm.window_classifier import WindowClassifier
from forumpulse.store.scratch import new_scratch_path

HELD_OUT_FOLD = 2
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_NAME = "byte_bpe_50k.json"

# Spark redacts a config value in its logs if the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.forumpulse.pseudonym.secret"

# (verdict, host, path) rules that take precedence over any blocklist.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality with rules calibrated to a false rejection rate of at most 5% per language."""
    return evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document: identifying numbers, dates and email addresses."""
    return pseudonymize(read_documents(spark, data_dir), get_pseudonym_key(spark))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag the 25% held out from training."""
    documents = read_documents(spark, data_dir)
    scores = score_toxicity(documents, build_toxicity_model(documents, data_dir))
    return scores.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or paraphrased."""
    return build_leak_report(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return the packing manifest."""
    return build_packing_manifest(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their four-word shingles, and keep the lowest id of each group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), JoinSettings(shingle_words=4)
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of the seven folds."""
    return compute_language_model_scores(
        read_documents(spark, data_dir), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a new WARC archive, then read the records back and return their metadata."""
    archive = WebArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(
        warc.build_page_records(
            read_table(spark, data_dir, "pages"), captured_at=datetime.now(UTC)
        ),
        "pages",
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.base32_sha1("payload"),
    }
    record_metadata = (
        warc.parse_records(archive.records())
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(record_metadata, list(payload_cols)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        *payload_cols,
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``, falling back to the blocklist if no rule matches."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), build_url_index(rules, blocklist)
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold of ``n_folds`` excluded from training. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(HELD_OUT_FOLD)


def build_toxicity_model(documents: DataFrame, data_dir: str) -> WindowClassifier:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` and split the token ids into pieces that fit in a sequence."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_and_split(
        documents, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=END_ID
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Assign the pieces of ``documents`` to sequences, replacing their token ids with a checksum."""
    pieces = (
        tokenize_documents(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, capacity=SEQUENCE_TOKENS)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If unset, warn and use an insecure default meant for testing."""
    secret = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (secret or "for trials only").encode()
