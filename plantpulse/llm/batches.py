"""Arrow batches of texts, cut by size so that a few very long texts don't fill a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, per_slice: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
              schema: str, *columns: str) -> DataFrame:
    """Apply a function to slices of ``columns`` and ``text``; a null text becomes the empty one.

    ``per_slice`` runs once per task and returns the function, which keeps what it has loaded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = per_slice()
        for piece in text_slices(batches):
            yield apply(piece)

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return docs.select(*columns, text).mapInArrow(run, schema)
