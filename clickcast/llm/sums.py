"""Sums of numpy arrays over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def partition_sums(table: DataFrame, summed: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``summed(batch)``, a float array of ``shape``, over all batches of ``table``.

    Each partition sends one array to one of eight tasks, and these send one each
    to the driver, however many partitions there are. No rows give zeros.
    """

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += summed(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_py()).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    sums = table.mapInArrow(of_rows, "total binary").repartition(8).mapInArrow(of_sums, "total binary")
    return sum((np.frombuffer(row.total).reshape(shape) for row in sums.collect()), np.zeros(shape))
