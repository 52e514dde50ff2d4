"""Arrow helpers of the text operators: bounded slices, raw buffers, stored tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterlens.session import fresh_work_dir

SLICE_BYTES = 1 << 20  # the arrays made over a slice take dozens of bytes for each byte of text


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    One text longer than the limit is a slice of its own; no text is ever cut. This bounds
    the working memory of a task by the slice, not by the number of rows Spark sends at once.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column as one array, and each row's start (one more at the end).

    A null counts as an empty text.
    """
    filled = pa.concat_arrays([pc.fill_null(column.cast(pa.large_string()), "")])
    _, offsets, data = filled.buffers()
    starts = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, starts - starts[0]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Cuts the lineage of loops and keeps results that several later steps read. A lost executor
    loses none of it.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
