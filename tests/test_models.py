"""Compare models with simple baselines on a time-based holdout, and check they recover structure in synthetic data."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict
from itertools import cycle, product
from statistics import mean

import numpy as np
import pytest

from forumpulse import schemas
from forumpulse.models.forum_classifier import ForumClassifier
from forumpulse.models.learned_sentiment import LearnedScorer
from forumpulse.models.topics import NO_TOPIC, discover_topics
from forumpulse.models.word_vectors import find_similar_words, build_word_vectors
from forumpulse.operators.cleaning import clean_fields
from forumpulse.operators.matrices import project_rows
from forumpulse.operators.neighbours import nearest_neighbours
from forumpulse.plans import models, models_sql, sql_parts
from forumpulse.plans.settings import TRAINING_CUTOFF
from forumpulse.sources.tables import InputTables
from tests.odd_tables import EDGE_CASE_TEXTS, STOP_WORDS, generate_edge_case_tables
from tests.support import (
    DATA_SETS,
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)

pytestmark = pytest.mark.side_by_side

TOPIC_WORDS = {
    "kitchen": "bread butter soup oven salt flour onion pepper great".split(),
    "garage": "wheel brake engine clutch petrol piston tyre bonnet bad".split(),
    "garden": "rose tulip spade hedge lawn seed compost weed moss".split(),
}


def split_train_test(sql: str, data_dir: str) -> tuple[list[dict], list[dict]]:
    rows = sorted(run_sql(sql, data_dir).to_pylist(), key=lambda row: row["uuid"])
    train_rows = [row for row in rows if row["api_timestamp"] < TRAINING_CUTOFF]
    return train_rows, [row for row in rows if row["api_timestamp"] >= TRAINING_CUTOFF]


def make_word_lookup(clean_text_sql: str, data_dir: str):
    """Return a function that looks up a row's words, given a SQL query for the cleaned text."""
    words_sql = f"SELECT subreddit, api_timestamp, list(word) FROM ({sql_parts.words(clean_text_sql)}) GROUP BY ALL"
    words_by_key = {
        (forum, timestamp): words
        for forum, timestamp, words in collect_sorted_tuples(
            run_sql(words_sql, data_dir)
        )
    }
    return lambda row: words_by_key.get((row["subreddit"], row["api_timestamp"]), [])


def fit_smoothed_means(pairs: list[tuple[object, float]], global_mean: float):
    """Return a function that computes a group's mean, smoothed with five pseudo-observations at the global mean."""
    groups = defaultdict(list)
    for group, value in pairs:
        groups[group].append(value)
    return lambda group: (sum(groups[group]) + 5 * global_mean) / (
        len(groups[group]) + 5
    )


@pytest.mark.parametrize("data", DATA_SETS)
def test_classifier_matches_reference_naive_bayes(spark, data_dirs, data):
    train_rows, test_rows = split_train_test(
        "SELECT * FROM forum_posts", data_dirs[data]
    )
    get_words = make_word_lookup(sql_parts.CLEAN_POST_FIELDS, data_dirs[data])
    post_counts = Counter(post["subreddit"] for post in train_rows)
    word_counts = defaultdict(Counter)
    for post in train_rows:
        word_counts[post["subreddit"]].update(get_words(post))
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        forum: word_counts[forum].total() + len(vocabulary) for forum in post_counts
    }

    result = collect_sorted_tuples(models.forum_classifier(spark, data_dirs[data]))

    for post, (uuid, actual_forum, predicted) in zip(test_rows, result, strict=True):
        known_words = [word for word in get_words(post) if word in vocabulary]
        joint_log_likelihood = {
            forum: math.log(n_posts)
            + sum(
                math.log((word_counts[forum][word] + 1) / smoothed_totals[forum])
                for word in known_words
            )
            for forum, n_posts in post_counts.items()
        }
        assert (uuid, actual_forum) == (post["uuid"], post["subreddit"])
        assert joint_log_likelihood[predicted] == pytest.approx(
            max(joint_log_likelihood.values())
        )


def test_classifier_predictions_are_independent_of_block_size_and_broadcast_limit(
    spark, odd_dir, stop_words
):
    posts_df = InputTables(spark, odd_dir)["forum_posts"]
    blockwise_df = ForumClassifier.fit(
        posts_df, stop_words, forums_per_block=2
    ).predict(posts_df, max_broadcast_cells=300)
    assert_same_rows(
        blockwise_df, ForumClassifier.fit(posts_df, stop_words).predict(posts_df)
    )


def test_learned_scorer_beats_word_mean_baseline_on_holdout(spark, sample_dir):
    train_rows, test_rows = split_train_test(
        models_sql.COMMENTS_WITH_STORED_SCORES, sample_dir
    )
    train_rows = [row for row in train_rows if row["score"] is not None]
    get_words = make_word_lookup(sql_parts.clean_items("comment"), sample_dir)
    global_mean = mean(row["score"] for row in train_rows)
    score_word = fit_smoothed_means(
        [(word, row["score"]) for row in train_rows for word in set(get_words(row))],
        global_mean,
    )
    baseline = [
        mean([score_word(word) for word in set(get_words(row))] or [global_mean])
        for row in test_rows
    ]

    result = collect_sorted_tuples(models.learned_comment_sentiment(spark, sample_dir))

    def compute_mse(predictions) -> float:
        return mean(
            (value - row["score"]) ** 2
            for value, row in zip(predictions, test_rows)
            if row["score"] is not None
        )

    assert [row[:2] for row in result] == [
        (row["uuid"], row["score"]) for row in test_rows
    ]
    assert all(-1 <= predicted <= 1 for *_, predicted in result)
    assert compute_mse(predicted for *_, predicted in result) < compute_mse(baseline)


def test_learned_scorer_matches_closed_form_ridge_regression(spark, stop_words):
    rng = np.random.default_rng(1)
    vocabulary = np.array(TOPIC_WORDS["kitchen"])
    word_masks = rng.random((60, len(vocabulary))) < 0.3
    labels = np.tanh(word_masks @ rng.normal(size=len(vocabulary)))
    rows = [
        (i, "The " + " ".join(vocabulary[mask]), label)
        for i, (mask, label) in enumerate(zip(word_masks, labels))
    ]
    comments_df = create_df(spark, "n int, body string, stored_score double", rows)

    predictions_df = LearnedScorer.fit(comments_df, stop_words, penalty=2.0).predict(
        comments_df
    )

    features = word_masks / np.sqrt(
        np.maximum(word_masks.sum(axis=1, keepdims=True), 1)
    )
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + 2.0 * np.eye(len(vocabulary)), centred.T @ labels
    )
    expected = np.clip(centred @ weights + labels.mean(), -1, 1)
    assert [
        score for *_, score in collect_sorted_tuples(predictions_df)
    ] == pytest.approx(expected, abs=1e-6)


def test_learned_scorer_fits_per_word_weights_for_large_vocabulary(spark, stop_words):
    vocabulary = ["".join(letters) for letters in product("bcdfghjkl", repeat=4)]
    comments_df = create_df(
        spark, "body string, stored_score double", zip(vocabulary, cycle([-0.5, 0.5]))
    )
    predictions = collect_sorted_tuples(
        LearnedScorer.fit(comments_df, stop_words, penalty=0.1).predict(comments_df)
    )
    assert mean(abs(label - score) < 0.1 for label, score in predictions) > 0.95


def test_engagement_model_is_comparable_to_group_mean_baseline_on_holdout(
    spark, sample_dir
):
    train_rows, test_rows = split_train_test(models_sql.POST_ENGAGEMENT, sample_dir)
    predict_baseline = fit_smoothed_means(
        [(row["traits"], row["actual"]) for row in train_rows],
        mean(row["actual"] for row in train_rows),
    )

    result = collect_sorted_tuples(models.post_engagement_model(spark, sample_dir))

    assert [row[:2] for row in result] == [
        (row["uuid"], pytest.approx(row["actual"])) for row in test_rows
    ]
    mse = mean((predicted - actual) ** 2 for _, actual, predicted in result)
    assert mse <= 1.02 * mean(
        (predict_baseline(row["traits"]) - row["actual"]) ** 2 for row in test_rows
    )


PREDICTION_QUERIES = [
    models.forum_classifier,
    models.learned_comment_sentiment,
    models.post_engagement_model,
]


@pytest.mark.parametrize("query", PREDICTION_QUERIES, ids=lambda query: query.__name__)
def test_predictions_are_independent_of_other_holdout_rows(
    spark, odd_dir, new_folder, query
):
    tables = generate_edge_case_tables()
    for name in ("forum_posts", "forum_comments", "comment_scores"):
        tables[name] = [
            row
            for i, row in enumerate(tables[name])
            if row["api_timestamp"] < TRAINING_CUTOFF or i % 2
        ]

    full_predictions = {
        row[0]: row[-1] for row in collect_sorted_tuples(query(spark, odd_dir))
    }
    subset_predictions = {
        row[0]: row[-1]
        for row in collect_sorted_tuples(
            query(spark, write_inputs(new_folder(), **tables))
        )
    }

    assert 0 < len(subset_predictions) < len(full_predictions)
    assert None not in full_predictions.values()
    assert subset_predictions == pytest.approx(
        {uuid: full_predictions[uuid] for uuid in subset_predictions}
    )


@pytest.mark.parametrize("query", PREDICTION_QUERIES, ids=lambda query: query.__name__)
def test_predictions_are_null_without_training_data(spark, new_folder, query):
    row = {
        "uuid": "u",
        "subreddit": "main",
        "api_timestamp": TRAINING_CUTOFF,
        "num_comments": 0,
        "body": "good",
    }
    data_dir = write_inputs(new_folder(), forum_posts=[row], forum_comments=[row])
    assert [
        (row[0], row[-1]) for row in collect_sorted_tuples(query(spark, data_dir))
    ] == [("u", None)]


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize(
    "query",
    [models.post_topics, models.similar_words],
    ids=lambda query: query.__name__,
)
def test_unsupervised_output_has_no_nulls_and_is_empty_only_for_empty_input(
    spark, data_dirs, query, data
):
    result = query(spark, data_dirs[data]).toPandas()
    assert result.empty == (data == "empty")
    assert not result.isna().any(axis=None)


def test_topic_model_recovers_forum_topics(spark, stop_words, lexicon):
    rng = random.Random(1)
    texts = [
        (forum, " ".join(rng.sample(words, 5)))
        for forum, words in TOPIC_WORDS.items()
        for _ in range(100)
    ]
    texts += [("garden", None), ("garden", ""), ("silent", "unheard")]
    rows = [
        {"subreddit": forum, "api_timestamp": timestamp_at(i), "selftext": text}
        for i, (forum, text) in enumerate(texts)
    ]

    topics = collect_dicts(
        discover_topics(
            create_df(spark, schemas.POSTS, rows),
            stop_words,
            lexicon,
            n_topics=3,
            n_top_words=9,
        )
    )

    unassigned_counts = {
        row["subreddit"]: row["n_posts"] for row in topics if row["topic"] == NO_TOPIC
    }
    assert unassigned_counts == {"garden": 2, "silent": 1}
    dominant_topics = {
        row["subreddit"]: row
        for row in sorted(topics, key=lambda row: row["share"])
        if row["top_words"]
    }
    assert {
        forum: sorted(row["top_words"].split())
        for forum, row in dominant_topics.items()
    } == {forum: sorted(words) for forum, words in TOPIC_WORDS.items()}
    assert all(
        row["n_posts"] == 100 and row["share"] > 0.8 for row in dominant_topics.values()
    )
    assert (
        dominant_topics["garage"]["topic_sentiment"]
        < 0
        < dominant_topics["kitchen"]["topic_sentiment"]
    )


def test_topics_are_independent_of_partitioning(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    topics, repartitioned_topics = (
        discover_topics(posts_df, inputs.stop_words(), inputs["lexicon"]).toArrow()
        for posts_df in (
            inputs["forum_posts"],
            inputs["forum_posts"].repartition(5, "uuid"),
        )
    )

    assert_same_rows(topics, repartitioned_topics)
    assert topics.to_pandas().groupby("subreddit")[
        "share"
    ].sum().to_numpy() == pytest.approx(1)
    assert_same_rows(
        topics.group_by("subreddit").aggregate([("n_posts", "sum")]),
        inputs["forum_posts"].groupBy("subreddit").count(),
    )


def test_topic_model_finds_rare_word_topic_in_large_vocabulary(
    spark, stop_words, lexicon
):
    rng = random.Random(5)
    suffixes = [
        "".join(letters) for letters in product(string.ascii_lowercase, repeat=3)
    ]
    texts = []
    for forum, vocabulary, n_occurrences in (
        ("common", suffixes[:10_500], 5),
        ("rare", suffixes[-500:], 4),
    ):
        for _ in range(n_occurrences):
            shuffled = [f"x{word}" for word in rng.sample(vocabulary, len(vocabulary))]
            texts += [
                (forum, " ".join(shuffled[start : start + 500]))
                for start in range(0, len(shuffled), 500)
            ]
    rows = [
        {"subreddit": forum, "api_timestamp": timestamp_at(i), "selftext": text}
        for i, (forum, text) in enumerate(texts)
    ]

    topics_df = discover_topics(
        create_df(spark, schemas.POSTS, rows), stop_words, lexicon
    )

    (rare_topic,) = collect_dicts(topics_df.where("subreddit = 'rare' AND n_posts > 0"))
    assert (
        rare_topic["n_posts"] == 4
        and [word[:2] for word in rare_topic["top_words"].split()] == ["xz"] * 10
    )


def test_single_word_vocabulary_yields_single_topic(spark, stop_words, lexicon):
    rows = [
        {"subreddit": "main", "api_timestamp": timestamp_at(second), "title": "good"}
        for second in range(2)
    ]
    topics_df = discover_topics(
        create_df(spark, schemas.POSTS, rows), stop_words, lexicon
    )
    assert collect_sorted_tuples(topics_df.select("top_words", "n_posts", "share")) == [
        ("good", 2, 1.0)
    ]


def test_similar_words_belong_to_same_topic(spark, new_folder):
    rng = random.Random(2)
    texts = [
        " the ".join(rng.choices(words, k=6))
        for words in TOPIC_WORDS.values()
        for _ in range(60)
    ]
    texts += [None, *EDGE_CASE_TEXTS]
    rows = [
        {
            "subreddit": "main",
            "api_timestamp": timestamp_at(i),
            "title": text,
            "body": text,
        }
        for i, text in enumerate(texts)
    ]
    data_dir = write_inputs(
        new_folder(),
        forum_posts=rows[:60],
        forum_comments=rows[60:],
        stop_words=STOP_WORDS,
    )

    result = collect_sorted_tuples(models.similar_words(spark, data_dir))

    topic_by_word = {
        word: topic for topic, words in TOPIC_WORDS.items() for word in words
    }
    assert [row[:2] for row in result] == [
        (word, rank) for word in sorted(topic_by_word) for rank in range(1, 6)
    ]
    assert all(
        word != neighbour and topic_by_word[word] == topic_by_word[neighbour]
        for word, _, neighbour, _ in result
    )


@pytest.mark.parametrize(("probes", "least_recall"), [(20, 1.0), (3, 0.9)])
def test_nearest_neighbours_recall_against_brute_force(spark, probes, least_recall):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))[np.minimum(np.arange(400) // 33, 8)]
    points = centres + rng.normal(size=centres.shape) * 0.4
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_df(
        spark,
        "word string, vector array<float>",
        [(str(i), list(point)) for i, point in enumerate(points)],
    )

    result = nearest_neighbours(vectors_df, 3, cell_size=50, probes=probes).collect()

    exact_neighbours = np.argsort(-points @ points.T, axis=1)[:, 1:4]
    assert len(result) == exact_neighbours.size
    assert (
        mean(
            int(row.neighbour) == exact_neighbours[int(row.word), row.place - 1].item()
            for row in result
        )
        >= least_recall
    )


def test_word_with_only_rare_contexts_has_neighbours(spark, stop_words):
    texts_df = create_df(
        spark,
        "clean_text string",
        [("hermit cave",), ("recluse cave",), ("alone",), *[("big city",)] * 9],
    )
    neighbour_pairs = collect_sorted_tuples(
        find_similar_words(texts_df, stop_words, k=1, min_count=1).select(
            "word", "neighbour"
        )
    )
    assert (
        dict(neighbour_pairs).keys() == {"hermit", "recluse", "cave", "big", "city"}
        and ("hermit", "recluse") in neighbour_pairs
    )


def test_nearest_neighbours_defaults_achieve_high_recall_on_sample_data(
    spark, sample_dir
):
    inputs = InputTables(spark, sample_dir)
    vectors_df = build_word_vectors(
        clean_fields(inputs["forum_comments"], ["body"]), inputs.stop_words()
    )
    words, points = zip(*collect_sorted_tuples(vectors_df))

    neighbour_pairs = set(
        collect_sorted_tuples(
            nearest_neighbours(vectors_df, 5).select("word", "neighbour")
        )
    )

    exact_neighbours = np.argsort(-np.array(points) @ np.array(points).T, axis=1)[
        :, 1:6
    ]
    assert len(neighbour_pairs) == exact_neighbours.size
    assert (
        mean(
            (word, words[i]) in neighbour_pairs
            for word, indices in zip(words, exact_neighbours)
            for i in indices
        )
        >= 0.9
    )


def test_projection_preserves_cosine_similarity_of_low_rank_matrix(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(30, 3)) @ (
        rng.normal(size=(3, 12)) * (rng.random(12) < 0.7)
    )
    rows = [
        (i, row.nonzero()[0].tolist(), row[row != 0].tolist())
        for i, row in enumerate(matrix)
    ]
    sparse_df = create_df(
        spark, "n int, indices array<int>, values array<double>", rows
    ).repartition(3)

    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_tuples(
                project_rows(sparse_df, width=12, dimensions=3)
            )
        ]
    )

    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert vectors @ vectors.T == pytest.approx(matrix @ matrix.T, abs=1e-5)
