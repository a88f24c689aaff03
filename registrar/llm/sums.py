"""Element-wise sums of numeric arrays that many tasks send in parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(parts: DataFrame, dtype: type = np.float64) -> dict[int, np.ndarray]:
    """Sum the arrays of each key of ``parts`` (part int, total binary). The result is as
    large as one array per key, whatever the number of rows."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("total"):
                value = np.frombuffer(value.as_buffer(), dtype)
                total = value.copy() if total is None else total + value
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], ["part", "total"])

    found = parts.groupBy("part").applyInArrow(add, "part int, total binary").collect()
    return {row["part"]: np.frombuffer(row["total"], dtype) for row in found}


def array_parts(total: np.ndarray) -> pa.RecordBatch:
    """One row per row of a matrix that has anything but zeros, as ``sum_arrays`` takes them."""
    used = np.flatnonzero(total.any(axis=1))
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array([total[i].tobytes() for i in used], pa.binary())],
        ["part", "total"])
