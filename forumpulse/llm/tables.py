"""Readers for the corpus tables, each stored as a ``<name>.parquet`` file or directory in the corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumpulse.store.files import StoragePath

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string, answer string",
    "pages": "page_id long, url string, html string",
}

# Below this many bytes per core, a table may have fewer row groups than there are cores.
_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files, such as ``answer``, are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the files are too few and too small for the scan to use all cores."""
    documents_df = read_table(spark, corpus_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    table_path = StoragePath(spark, corpus_dir) / "documents.parquet"
    if (
        len(documents_df.inputFiles()) < n_cores
        and table_path.size_in_bytes() < n_cores * _BYTES_PER_CORE
    ):
        return documents_df.repartition(n_cores, "doc_id")
    return documents_df
