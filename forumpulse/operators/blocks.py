"""Block-wise processing that scales the number of blocks with the input, keeping the data per task constant.

Functions that run on executors are nested, so that executors do not need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumpulse.store.scratch import materialize


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys`` across ``n_partitions`` partitions."""
    # Both sides may derive from the same DataFrame. Re-aliasing avoids ambiguous column references.
    left_groups, right_groups = (
        df.select(*(F.col(name).alias(name) for name in df.columns))
        .repartition(n_partitions, *keys)
        .groupBy(*keys)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups)


class TextBlocks:
    """Hash-partitions texts into blocks of about ``block_words`` tokens.

    ``n_uses`` is the total token count of the ``words`` arrays. A vocabulary row is shuffled once per block
    containing the word, rather than once per occurrence. Texts with equal values in the ``by`` columns share
    a block. Texts without words are dropped.
    """

    def __init__(
        self, texts: DataFrame, *, by: Sequence[str], n_uses: int, block_words: int
    ) -> None:
        self._n_blocks = max(1, math.ceil(n_uses / block_words))
        self._texts = texts.where(F.size("words") > 0).withColumn(
            "block", F.pmod(F.xxhash64(*by), self._n_blocks)
        )
        partitioned = self._texts.select("block", "words").repartition(
            self._n_blocks, "block"
        )
        self._needs = materialize(
            partitioned.select("block", F.explode("words").alias("word")).distinct()
        )
        self.schema = texts.schema

    def apply(
        self, vocabulary: DataFrame, func: Callable[..., pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each block and return the combined output.

        ``func`` receives the block's texts, the ``vocabulary`` rows matched on ``word``, and two arrays. For each
        in-vocabulary token, in text order, these hold its row index in the first and second table respectively.
        """
        arrow_schema = to_arrow_schema(schema)

        def process_block(texts: pa.Table, words: pa.Table) -> pa.Table:
            word_lists = texts["words"].combine_chunks()
            word_indices = pc.index_in(
                word_lists.flatten(), words["word"].combine_chunks()
            )
            text_indices = (
                word_lists.value_parent_indices()
                .filter(word_indices.is_valid())
                .to_numpy()
            )
            return func(
                texts,
                words,
                text_indices,
                word_indices.drop_null().to_numpy().astype(np.int64),
            ).cast(arrow_schema)

        block_vocabulary = self._needs.join(vocabulary, "word")
        return cogroup(
            self._texts, block_vocabulary, ["block"], self._n_blocks
        ).applyInArrow(process_block, schema)
