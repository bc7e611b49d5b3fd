"""Tests for the corpus queries and pipeline on sample, edge-case and empty datasets."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forumpulse.llm import queries, queries_sql
from forumpulse.llm.tokens import pack_ids
from forumpulse.store.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents_df,
    sort_rows,
    generate_text,
    replace_random_words,
    write_corpus,
)
from tests.llm.test_toxicity import generate_labelled_texts
from tests.support import DATA_SETS, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

REFERENCE_SQL = {
    queries.quality_verdicts: queries_sql.TEXT_COUNTS,
    queries.document_perplexity: queries_sql.ADD_ONE_SCORES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}
OTHER_QUERIES = (
    queries.pseudonymous_documents,
    queries.document_toxicity,
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.archived_pages,
    queries.documents_without_repeats,
)


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, corpus_dirs, query, data):
    assert_columns_match_sql(
        query(spark, corpus_dirs[data]), REFERENCE_SQL[query], corpus_dirs[data]
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_query_returns_one_row_per_input_row(spark, corpus_dirs, query, data):
    result = query(spark, corpus_dirs[data]).toArrow()
    table = "pages" if result.column_names[0] == "page_id" else "documents"
    assert collect_sorted_tuples(result.select([0])) == collect_sorted_tuples(
        pq.read_table(f"{corpus_dirs[data]}/{table}.parquet").select([0])
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, corpus_dirs):
    assert corpus_pipeline.run_pipeline(spark, corpus_dirs["empty"]).isEmpty()


def test_cli_writes_token_id_sequences(spark, corpus_dirs, new_folder):
    corpus_dir = write_corpus(
        new_folder(),
        documents=[{"doc_id": doc_id, "text": "Hello world"} for doc_id in (1, 2)],
    )
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/sequences"], spark)
    assert collect_sorted_tuples(spark.read.parquet(f"{corpus_dir}/sequences")) == [
        (0, pack_ids([15496, 995, 2]), [1], [0])
    ]


def test_each_stage_takes_effect_and_preserves_columns(spark, corpus_dirs, new_folder):
    labelled = [
        (100 + i, text, toxic)
        for i, (text, toxic) in enumerate(generate_labelled_texts("pipeline", 300))
    ]
    benchmark_item = generate_text("item", 40)
    original = generate_text("original", 300)
    injected_texts = {
        901: original,
        902: original,
        903: replace_random_words(original, 2),
        904: f"{generate_text('before', 50)} {benchmark_item} {generate_text('after', 50)}",
        # Synthetic email address.
        905: f"{generate_text('letter', 40)} anna.b@example.org",
    }
    corpus_dir = write_corpus(
        new_folder(),
        labels=[{"doc_id": doc_id, "toxic": toxic} for doc_id, _, toxic in labelled],
        benchmark=[{"item_id": 1, "text": benchmark_item}],
    )
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *((doc_id, text) for doc_id, text, _ in labelled),
            *injected_texts.items(),
        ],
    )

    columns, dropped_ids = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.columns == columns
        dropped_ids[name], docs_df = (
            collect_sorted_tuples(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            ),
            output_df,
        )
    assert dropped_ids == {
        "toxicity": [(doc_id,) for doc_id, _, toxic in labelled if toxic],
        "near_duplicates": [(5,), (7,), (902,), (903,)],
        "decontamination": [(904,)],
        "pii": [],
    }
    ((pseudonymized,),) = collect_sorted_tuples(
        docs_df.filter("doc_id = 905").select("text")
    )
    assert (
        "anna.b" not in pseudonymized
        and pseudonymized.startswith(generate_text("letter", 40))
        and len(pseudonymized) == len(injected_texts[905])
    )

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert collect_sorted_tuples(
        packed_df.filter("piece = 0").select("doc_id")
    ) == sort_rows(collect_sorted_tuples(docs_df.select("doc_id")))
