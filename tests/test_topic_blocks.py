from __future__ import annotations

import random
from itertools import product

from forumpulse import schemas
from forumpulse.models.topics import discover_topics
from forumpulse.operators import joins
from tests.support import assert_same_rows, timestamp_at, create_df
from tests.task_log import shuffled_rows


def test_topic_discovery_avoids_per_token_shuffle_and_is_independent_of_block_size(
    spark, stop_words, lexicon, monkeypatch, tmp_path
):
    rng = random.Random(0)
    vocabulary = ["".join(letters) for letters in product("bcdfgh", repeat=3)]
    texts = [
        " ".join(rng.sample(vocabulary[n % 3 * 60 :][:90], 60)) for n in range(600)
    ]
    rows = [
        {
            "subreddit": f"forum {n % 3}",
            "api_timestamp": timestamp_at(n),
            "selftext": text,
        }
        for n, text in enumerate(texts)
    ]
    posts_df = create_df(spark, schemas.POSTS, [*rows, *rows[:20]])
    small_block_topics = discover_topics(
        posts_df, stop_words, lexicon, n_topics=3, block_words=10_000
    ).toArrow()

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 200)
    with shuffled_rows(spark, tmp_path) as shuffle_counts:
        topics = discover_topics(posts_df, stop_words, lexicon, n_topics=3).toArrow()

    assert 0 < sum(shuffle_counts) < 600 * 60
    assert_same_rows(topics, small_block_topics)
