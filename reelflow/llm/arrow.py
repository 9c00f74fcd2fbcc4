"""Feed texts to numpy code in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Rows and bytes that Spark hands to a Python worker at once; its defaults are much memory for long texts.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20
# Text that one step holds at a time; a longer single text is one step of its own.
SLICE_BYTES = 1 << 20


def for_python(df: DataFrame) -> DataFrame:
    """`df`, in a session that hands rows to Python in small batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES,
           count: Callable = pc.binary_length) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in order, in slices of about `most` bytes of `column` (or what `count` counts)."""
    for batch in batches:
        lengths = pc.fill_null(count(batch[column]), 0).to_pylist()
        start = size = 0
        for i, n in enumerate(lengths):
            if size + n > most and i > start:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield batch.slice(start)
