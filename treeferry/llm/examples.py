"""Training examples with sparse binary features, aggregated either on the driver or across executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import get_list_offsets, get_parent_indices
from treeferry.llm.frames import save_with_metrics

MAX_IN_MEMORY_BYTES = 8 << 20


class SparseBinaryMatrix(NamedTuple):
    """Binary matrix in coordinate (COO) format.

    ``rows`` and ``columns`` index the nonzero entries. ``texts`` is the number of texts each row represents.
    """

    rows: np.ndarray
    columns: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls, feature_indices: pa.ListArray, text_counts: pa.Array
    ) -> SparseBinaryMatrix:
        return cls(
            get_parent_indices(get_list_offsets(feature_indices)),
            feature_indices.flatten().to_numpy(),
            text_counts.to_numpy(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns], len(self.texts))

    def totals(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum the per-row ``values`` for each column, weighted by text count, and append the total over all texts."""
        weighted = values * self.texts
        return np.append(
            np.bincount(self.columns, weighted[self.rows], num_features), weighted.sum()
        ).astype(float)


class TrainingExamples:
    """Training set built from a DataFrame whose ``present`` column lists each row's active features.

    Identical feature lists are deduplicated and stored with their count. Sums run on the driver if the
    deduplicated data's measured size is within ``max_in_memory_bytes``, and as Spark aggregations otherwise.
    """

    def __init__(
        self, features_df: DataFrame, max_in_memory_bytes: int = MAX_IN_MEMORY_BYTES
    ):
        pattern_counts = save_with_metrics(
            features_df.groupBy("present").agg(F.count("*").alias("texts"))
        )
        self._patterns = pattern_counts.compacted()
        self._held = None
        if pattern_counts.size_bytes <= max_in_memory_bytes:
            arrow_table = (
                pattern_counts.frame.coalesce(1)
                .sortWithinPartitions("present")
                .toArrow()
            )
            self._held = SparseBinaryMatrix.of(
                *(column.combine_chunks() for column in arrow_table.columns)
            )
        self.texts = int(self.sum(lambda matrix: matrix.texts.sum(keepdims=True))[0])

    def sum(self, vector_fn: Callable[[SparseBinaryMatrix], np.ndarray]) -> np.ndarray:
        """Apply ``vector_fn`` to each batch of examples and sum the resulting fixed-length vectors."""
        if self._held is not None:
            return vector_fn(self._held)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.atleast_1d(
                sum(
                    vector_fn(SparseBinaryMatrix.of(*batch.columns))
                    for batch in batches
                )
            )
            yield pa.record_batch(
                {"place": np.arange(len(total)), "value": total.astype(float)}
            )

        partial_sums_df = self._patterns.mapInArrow(
            sum_partition, "place BIGINT, value DOUBLE"
        )
        return np.array(
            [
                value
                for _, value in sorted(
                    partial_sums_df.groupBy("place").sum("value").collect()
                )
            ]
        )
