"""Arrow batches cut to a size that tasks can work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, most: int = 1 << 20) -> Iterator[None]:
    """Jobs that run inside this block hand about ``most`` bytes of rows at a time to
    Python, where Spark would gather up to 64 MB. The session's own setting returns after it."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


def split_by_size(batches: Iterable[pa.RecordBatch], column: str,
                  most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """All rows in their order, in batches that hold less than ``most`` bytes of a text
    or binary column, not counting their first row. Nothing is copied."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // most, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
