"""Process many small groups per Arrow batch to amortize the overhead of vectorized code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsync.llm.texts import run_starts

_BATCH_BYTES = 4 * 2**20


def map_buckets(
    df: DataFrame,
    bucket_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete buckets, in which each bucket's rows are contiguous.

    ``bucket_col`` must be a bigint column. The caller must bound the size of a bucket.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _align_batches_to_buckets(batches, bucket_col))

    return (
        df.repartition(bucket_col)
        .sortWithinPartitions(bucket_col)
        .mapInArrow(map_partition, schema)
    )


def slices(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each slice's ``sizes``, excluding its last row, sum to under ``limit``."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit)
    return map(batch.slice, starts, np.diff(starts, append=len(batch)))


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch], bucket_col: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        row_bytes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
        for chunk in slices(batch, row_bytes, _BATCH_BYTES):
            keys = chunk[bucket_col].to_numpy()
            last_bucket_start = run_starts(keys)[-1]
            if (
                last_bucket_start
                or pending
                and pending[-1][bucket_col][0].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, chunk.slice(0, last_bucket_start)])
                pending = []
            pending.append(chunk.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)
