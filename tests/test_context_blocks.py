from __future__ import annotations

import random

import numpy as np

from forumpulse.models.word_vectors import build_word_vectors
from tests.support import create_df, collect_sorted_tuples
from tests.task_log import shuffled_rows


def test_block_size_limits_shuffled_rows_per_task_and_preserves_cosine_similarity(
    spark, stop_words, tmp_path
):
    rng = random.Random(0)
    word_pool = [f"word{i}" for i in range(300)] + ["frequent"] * 100
    texts_df = create_df(
        spark,
        "clean_text string",
        [(" ".join(rng.choices(word_pool, k=30)),) for _ in range(200)],
    )
    words, vectors = zip(
        *collect_sorted_tuples(build_word_vectors(texts_df, stop_words, width=256))
    )

    with shuffled_rows(spark, tmp_path) as rows_per_task:
        blockwise_words, blockwise_vectors = zip(
            *collect_sorted_tuples(
                build_word_vectors(
                    texts_df.coalesce(1), stop_words, width=256, block_words=1_000
                )
            )
        )

    assert words == blockwise_words and len(words) == 301 and max(rows_per_task) < 6_000
    assert np.allclose(
        np.inner(vectors, vectors),
        np.inner(blockwise_vectors, blockwise_vectors),
        atol=1e-5,
    )
