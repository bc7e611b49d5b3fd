"""Scores whole documents for toxicity with a recurrent network trained on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forumpulse.llm.shuffles import short_lived_shuffles
from forumpulse.llm.window_classifier import WindowClassifier
from forumpulse.operators.joins import lookup_join
from forumpulse.store.scratch import materialize_and_measure

TOXICITY_THRESHOLD = 0.3


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    block_documents: int = 8_000,
    block_bytes: int = 32 << 20,
    epochs: int = 4,
    seed: int = 0,
) -> WindowClassifier:
    """Train a model on all documents in ``labels`` (``doc_id``, ``toxic``: 0 or 1), with text as the only feature.

    Documents are randomly partitioned into blocks of about ``block_documents`` or ``block_bytes``, whichever is
    smaller. Each epoch trains one model replica per block in a task, then averages the replicas. Null labels
    and ids are ignored, conflicting labels resolve to toxic, and duplicate rows count once.
    If there are no labels, every text containing words scores 0.018.
    """
    resolved_labels_df = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    model = WindowClassifier(seed)
    with short_lived_shuffles(documents.sparkSession):
        examples_df, metrics = materialize_and_measure(
            lookup_join(
                documents.select("doc_id", "text"), resolved_labels_df, ["doc_id"]
            ).distinct(),
            n_texts=F.count("*"),
            n_bytes=F.sum(F.octet_length("text")),
        )
        if not metrics["n_bytes"]:
            return model
        n_blocks = math.ceil(
            max(metrics["n_texts"] / block_documents, metrics["n_bytes"] / block_bytes)
        )
        blocks = (
            examples_df.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id"))
            .withColumn(
                "block", F.pmod(F.xxhash64("ticket", "text"), n_blocks).cast("int")
            )
            .repartitionById(n_blocks, "block")
            .groupBy("block")
        )
        # A single block needs no parameter averaging, so it runs all epochs in one round.
        for round_epochs in (
            [range(epochs)] if n_blocks == 1 else [[epoch] for epoch in range(epochs)]
        ):
            model.parameters = _train_and_average_replicas(
                blocks, model.parameters, round_epochs, epochs, seed
            )
    return model


def score_toxicity(
    documents: DataFrame, model: WindowClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` (0 to 1) and ``predicted`` label (1 at or above ``threshold``, else 0).

    The score is the maximum over all overlapping windows, so one toxic passage flags a text of any length.
    Each input row yields one output row, including duplicates and null ids. Texts without words score 0.
    """
    scored_df = documents.select("doc_id", _score_text("text", model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: WindowClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, keeping all columns."""
    return documents.filter(_score_text("text", model) < threshold)


def _train_and_average_replicas(
    blocks: GroupedData,
    parameters: np.ndarray,
    round_epochs: Sequence[int],
    epochs: int,
    seed: int,
) -> np.ndarray:
    """Train one replica per block for ``round_epochs``, starting from ``parameters``, and average the results.

    Each parameter row is averaged only over the blocks that updated it, so updates for rare words are not diluted.
    """
    columns = [f"x{i}" for i in range(parameters.shape[1])]

    def train_replica(examples: pa.Table) -> pa.Table:
        model = WindowClassifier(
            seed,
            stream=examples["block"][0].as_py() * epochs + min(round_epochs, default=0),
        )
        model.parameters = parameters
        examples = examples.sort_by([("ticket", "ascending"), ("text", "ascending")])
        model.fit(
            examples["text"].combine_chunks(),
            examples["toxic"].to_numpy(),
            epochs,
            only=round_epochs,
        )
        trained_params = model.parameters
        updated_rows = np.flatnonzero((trained_params != parameters).any(axis=1))
        return pa.table(
            [updated_rows, *trained_params[updated_rows].T], ["row", *columns]
        )

    updates_df = blocks.applyInArrow(
        train_replica, ", ".join(["row long", *(f"{name} float" for name in columns)])
    )
    means = (
        updates_df.groupBy("row")
        .agg(*(F.avg(name).cast("float").alias(name) for name in columns))
        .toArrow()
    )
    averaged_params = parameters.copy()
    averaged_params[means["row"].to_numpy()] = np.column_stack(
        [means[name].to_numpy() for name in columns]
    )
    return averaged_params


def _score_text(text_col: str, model: WindowClassifier) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    # Prevent Spark from pushing a score filter below the repartition that spreads a small table across all cores.
    return toxicity.asNondeterministic()(text_col)
