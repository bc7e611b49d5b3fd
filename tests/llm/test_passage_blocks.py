from __future__ import annotations

from forumpulse.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_tuples
from tests.task_log import shuffled_rows


def test_deduplicates_shared_passage_without_shuffling_a_row_per_chunk(spark, tmp_path):
    passage = generate_text("everywhere", 60)
    contexts = [
        (f"{generate_text(n, 1_000)} a{n} ", f" z{n} {generate_text(-n - 1, 1_000)}")
        for n in range(200)
    ]
    texts = [prefix + passage + suffix for prefix, suffix in contexts]

    with shuffled_rows(spark, tmp_path) as shuffle_row_counts:
        result = collect_sorted_tuples(
            remove_repeated_passages(make_documents_df(spark, enumerate(texts))).select(
                "doc_id", "text"
            )
        )

    assert result == [
        (n, prefix + passage * (n == 0) + suffix)
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    assert 0 < sum(shuffle_row_counts) < sum(map(len, texts)) / 33
