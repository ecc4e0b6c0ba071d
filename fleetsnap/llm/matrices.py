"""Adding up matrices that the tasks of a job make."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PARTS = "row int, share int, part array<double>"
#: Parts are added in so many shares first, so that no task gathers those of all others.
SHARES = 64
ARRAY = pa.list_(pa.float64())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column, all lists of one length, as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def part_rows(part: np.ndarray) -> pa.RecordBatch:
    """One task's matrix in the form that ``total`` adds up."""
    share = TaskContext.get().partitionId() % SHARES
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(part), dtype=np.int32)), pa.array([share] * len(part), pa.int32()),
                                       pa.array(list(part.astype(np.float64)), ARRAY)], ["row", "share", "part"])


def total(parts: DataFrame) -> np.ndarray:
    """The sum of all matrices in ``parts``, which are of one shape; empty without any."""

    def together(table: pa.Table) -> pa.Table:
        added = matrix(table["part"]).astype(np.longdouble).sum(axis=0).astype(np.float64)
        return table.slice(0, 1).set_column(2, "part", pa.array([added], ARRAY))

    for keys in (["row", "share"], ["row"]):
        parts = parts.groupBy(*keys).applyInArrow(together, PARTS)
    return np.array([row.part for row in sorted(parts.collect(), key=lambda row: row.row)])  # a row per row of the matrix


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = None
        for batch in batches:
            if batch.num_rows:
                made = part(batch) if made is None else made + part(batch)
        if made is not None:
            yield part_rows(made)

    return total(rows.mapInArrow(parts, PARTS))
