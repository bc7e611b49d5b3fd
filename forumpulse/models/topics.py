"""Discovers topics in posts as clusters of frequently co-occurring words.

The clusters come from the leading eigenvectors of the word co-occurrence graph. The graph is never materialized:
multiplying by it aggregates from words to posts and back within each block of posts, then sums by word. A few
passes are enough and, unlike sampling-based training, the topics do not depend on how the posts are partitioned.

The full vocabulary is used. Each word's ``vector`` is stored in a DataFrame row, and only small matrices sized by
the vector dimension are collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from forumpulse import schemas
from forumpulse.kinds import KEY_COLUMNS
from forumpulse.models.texts import combine_post_text
from forumpulse.operators.blocks import TextBlocks
from forumpulse.operators.matrices import sum_matrices
from forumpulse.operators.ranking import top_n_per_group
from forumpulse.operators.scoring import score_text
from forumpulse.operators.words import StopWords, with_word_lists
from forumpulse.store.scratch import materialize, materialize_and_measure

TOPICS = schemas.struct(
    topic=schemas.INT,
    top_words=schemas.STRING,
    topic_sentiment=schemas.DOUBLE,
    subreddit=schemas.STRING,
    n_posts=schemas.BIGINT,
    share=schemas.DOUBLE,
    mean_sentiment=schemas.DOUBLE,
)
NO_TOPIC = -1

# Randomized subspace iteration settings: random directions per topic, and number of passes.
_SUBSPACE_DIMS_PER_TOPIC = 3
_SUBSPACE_ITERATIONS = 3

# A small self-loop lets a recurring word form a topic even if it never co-occurs with another word.
_SELF_LOOP_WEIGHT = 1e-3
_EPSILON = 1e-10


def discover_topics(
    posts: DataFrame,
    stop_words: StopWords,
    lexicon: DataFrame,
    *,
    n_topics: int = 10,
    n_top_words: int = 10,
    seed: int = 0,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Discover topics and return one summary row per topic and forum.

    ``top_words`` and ``topic_sentiment`` describe the topic across all forums. ``share`` is its proportion of
    the forum's posts, ``n_posts`` counts the posts where it is the dominant topic, and ``mean_sentiment`` is
    the mean score of the forum's posts, weighted by each post's topic proportion.

    All posts are included, using their full title and text. Posts with no topic words are assigned ``NO_TOPIC``.
    Each task processes posts in blocks of about ``block_words`` words.
    """
    tokenized = with_word_lists(combine_post_text(posts, KEY_COLUMNS), stop_words)
    texts, metrics = materialize_and_measure(
        tokenized.withColumn("words", F.array_distinct("words")),
        n_uses=F.sum(F.size("words")),
    )
    # Down-weight long posts.
    weight = F.pow(F.greatest(F.size("words") - 1, F.lit(1)), -0.5)
    weighted_posts = texts.select(*KEY_COLUMNS, weight.alias("weight"), "words")
    post_words = weighted_posts.select(
        "weight", F.size("words").alias("length"), F.explode("words").alias("word")
    )
    blocks = TextBlocks(
        weighted_posts,
        by=KEY_COLUMNS,
        n_uses=metrics["n_uses"] or 0,
        block_words=block_words,
    )

    vectors, n_components = _compute_top_eigenvectors(
        blocks, _build_vocabulary(post_words), n_topics, seed
    )
    loadings = materialize(_rotate_to_topics(vectors, n_components))
    mixtures = _sum_post_vectors(blocks, loadings, n_components)
    scores = score_text(texts.drop("words"), "clean_text", lexicon)
    return _summarize_topics(
        scores.join(mixtures, KEY_COLUMNS, "left"),
        _select_top_words(loadings, n_top_words),
    )


def _build_vocabulary(post_words: DataFrame) -> DataFrame:
    """Compute each word's normalization factor ``scale`` and its self-contribution correction ``own_weight``.

    Edges are normalized by word degree. Degrees are regularized by adding the mean degree; otherwise, two rare
    words that co-occur in a few posts would form a spurious topic (Qin and Rohe, 2013).
    """
    vocab, metrics = materialize_and_measure(
        post_words.groupBy("word").agg(
            F.sum(F.col("weight") * (F.col("length") - 1)).alias("degree"),
            (F.sum("weight") - _SELF_LOOP_WEIGHT * (F.count("*") - 1)).alias(
                "own_weight"
            ),
        ),
        mean_degree=F.greatest(F.avg("degree"), F.lit(1.0)),
    )
    scale = F.pow(F.col("degree") + metrics["mean_degree"], -0.5)
    return vocab.select("word", "own_weight", scale.alias("scale"))


def _compute_top_eigenvectors(
    posts: TextBlocks, vocab: DataFrame, n_topics: int, seed: int
) -> tuple[DataFrame, int]:
    """Compute the word graph's leading eigenvectors by subspace iteration (Halko, Martinsson and Tropp, 2011).

    Also returns the eigenvector count, which is less than ``n_topics`` if the graph has lower rank.
    """
    n_dims = _SUBSPACE_DIMS_PER_TOPIC * n_topics
    vector = F.array(
        *(
            F.xxhash64("word", F.lit(seed), F.lit(dim)) / 2.0**63
            for dim in range(n_dims)
        )
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        vocab = materialize(
            _with_graph_product(
                posts, vocab.withColumn("vector", vector).drop("image"), n_dims
            )
        )
        gram, cross_gram = _compute_gram_matrices(vocab, n_dims)
        transform = _compute_whitening_matrix(gram)
        vector, n_dims = _multiply_by_matrix("image", transform), transform.shape[1]
        if not n_dims:
            return vocab.select("word", "vector").limit(0), 0
    top_eigenvectors = np.linalg.eigh(cross_gram).eigenvectors[:, -n_topics:]
    transform = top_eigenvectors @ _compute_whitening_matrix(
        top_eigenvectors.T @ gram @ top_eigenvectors
    )
    return (
        materialize(
            vocab.select(
                "word", _multiply_by_matrix("image", transform).alias("vector")
            )
        ),
        transform.shape[1],
    )


def _with_graph_product(posts: TextBlocks, vocab: DataFrame, n_dims: int) -> DataFrame:
    """Add ``image``, the normalized adjacency matrix times ``vector``: a scaled sum over co-occurring words."""
    scaled = vocab.select(
        "word", _scale_vector("vector", F.col("scale")).alias("vector")
    )
    partial_sums = _sum_post_vectors(posts, scaled, n_dims, and_back=True).toDF(
        "word", "returned"
    )
    word_sums = partial_sums.groupBy("word").agg(_sum_vectors("returned", n_dims))
    scale = F.col("scale")
    product = F.zip_with(
        "returned",
        "vector",
        lambda total, x: scale * (total - F.col("own_weight") * scale * x),
    )
    return vocab.join(word_sums, "word").withColumn("image", product).drop("returned")


def _sum_post_vectors(
    posts: TextBlocks, vectors: DataFrame, n_dims: int, *, and_back: bool = False
) -> DataFrame:
    """Sum the word vectors of each post.

    With ``and_back``, return each word's weighted sum of those post vectors instead, one row per word and block.
    """
    key_cols = [*KEY_COLUMNS, "weight"] if and_back else list(KEY_COLUMNS)

    def aggregate_block(
        texts: pa.Table, words: pa.Table, rows: np.ndarray, word_ids: np.ndarray
    ) -> pa.Table:
        codes = [
            texts[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
            for name in key_cols
        ]
        _, first_rows, inverse = np.unique(
            np.column_stack(codes), axis=0, return_index=True, return_inverse=True
        )
        post_ids = inverse.ravel()[rows]
        weights = texts["weight"].to_numpy()[first_rows]
        matrix = (
            words["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(words), n_dims)
        )
        keys = (
            words.select(["word"])
            if and_back
            else texts.select(key_cols).take(first_rows)
        )
        sums = np.empty((len(keys), n_dims))
        for dim, values in enumerate(matrix.T.copy()):
            post_sums = np.bincount(post_ids, values[word_ids], len(first_rows))
            sums[:, dim] = (
                np.bincount(word_ids, (post_sums * weights)[post_ids], len(words))
                if and_back
                else post_sums
            )
        return keys.append_column(
            "vector",
            pa.ListArray.from_arrays(np.arange(len(sums) + 1) * n_dims, sums.ravel()),
        )

    fields = (
        [vectors.schema["word"]]
        if and_back
        else [posts.schema[name] for name in key_cols]
    )
    return posts.apply(
        vectors,
        aggregate_block,
        StructType(fields).add("vector", ArrayType(schemas.DOUBLE)),
    )


def _compute_gram_matrices(vocab: DataFrame, n_dims: int) -> np.ndarray:
    """Return the Gram matrix ``image.T @ image`` and the cross-Gram matrix ``vector.T @ image``."""

    def compute_gram(images: pa.Array, vectors: pa.Array) -> np.ndarray:
        images, vectors = (
            column.flatten().to_numpy().reshape(-1, n_dims)
            for column in (images, vectors)
        )
        return np.hstack([images, vectors]).T @ images

    return sum_matrices(
        vocab.select("image", "vector"), compute_gram, (2 * n_dims, n_dims)
    ).reshape(2, n_dims, n_dims)


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes columns with this Gram matrix, dropping near-null directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > _EPSILON * max(eigenvalues.max(), _EPSILON)
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _rotate_to_topics(vectors: DataFrame, n_dims: int) -> DataFrame:
    """Rotate the axes toward the most distinct words so each axis is a topic (Damle, Minden and Ying, 2019)."""
    anchors, projector = [], np.eye(n_dims)
    for _ in range(n_dims):
        squared_norm = F.round(
            _sum_of_squares(_multiply_by_matrix("vector", projector)), 9
        )
        anchors.append(
            vectors.withColumn("length", squared_norm)
            .orderBy(F.desc("length"), "word")
            .first()
        )
        direction = anchors[-1].vector @ projector
        projector -= np.outer(direction, direction) / (direction @ direction)
    if not anchors:
        return vectors
    u, _, vt = np.linalg.svd(np.array([anchor.vector for anchor in sorted(anchors)]).T)
    rotated = F.transform(
        _multiply_by_matrix("vector", u @ vt),
        lambda x: F.when(x > _EPSILON, x).otherwise(0),
    )
    return vectors.withColumn("vector", rotated)


def _select_top_words(loadings: DataFrame, n: int) -> DataFrame:
    """Select each topic's top ``n`` words by loading minus the word's mean loading, which penalizes generic words."""
    mean = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x) / (
        F.size("vector") + 1
    )
    word_topics = loadings.select(
        "word", mean.alias("mean"), F.posexplode("vector").alias("topic", "loading")
    )
    margin = F.round(F.col("loading") - F.col("mean"), 9)
    return (
        top_n_per_group(
            word_topics.filter(margin > 0), n, [margin.desc(), "word"], per=["topic"]
        )
        .groupBy("topic")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
            ).alias("top_words")
        )
    )


def _summarize_topics(posts: DataFrame, top_words: DataFrame) -> DataFrame:
    """Aggregate posts by topic and forum. A post's topic weights are the normalized squares of its summed loadings."""
    weight = F.col("weight")
    squared_norm = F.col("strength")
    weights = F.when(
        squared_norm > 0, F.transform("vector", lambda x: x * x / squared_norm + 1e-18)
    )
    is_dominant = (
        F.array_position("weights", F.array_max("weights")) == F.col("topic") + 1
    )
    totals = (
        posts.withColumn("strength", _sum_of_squares(F.col("vector")))
        .withColumn("weights", weights)
        .select("*", F.posexplode_outer("weights").alias("topic", "weight"))
        .fillna({"topic": NO_TOPIC, "weight": 1.0})
        .groupBy("topic", "subreddit")
        .agg(
            F.count_if(F.isnull("weights") | is_dominant).alias("n_posts"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("sentiment_score")).alias("weighted_score"),
        )
    )
    topic_window = Window.partitionBy("topic")
    forum_window = Window.partitionBy("subreddit")
    summary_cols = {
        "top_words": F.coalesce("top_words", F.lit("")),
        "topic_sentiment": F.sum("weighted_score").over(topic_window)
        / F.sum(weight).over(topic_window),
        "share": weight / F.sum(weight).over(forum_window),
        "mean_sentiment": F.col("weighted_score") / weight,
    }
    return (
        totals.join(top_words, "topic", "left")
        .withColumns(summary_cols)
        .select(TOPICS.names)
    )


def _sum_vectors(vector_col: str, n_dims: int) -> Column:
    """Return an aggregate expression that sums an array column element-wise, keeping its name."""
    sums = ", ".join(f"sum({vector_col}[{dim}])" for dim in range(n_dims))
    return F.expr(f"array({sums})").cast("array<double>").alias(vector_col)


def _scale_vector(vector_col: str, factor: Column) -> Column:
    return F.transform(vector_col, lambda x: x * factor)


def _sum_of_squares(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(len(vectors), -1) @ matrix
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * matrix.shape[1], values.ravel()
        )

    return multiply(vector_col)
