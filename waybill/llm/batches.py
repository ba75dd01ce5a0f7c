"""Utilities for passing text to Python workers and processing it in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Small enough that the arrays derived from one slice of text fit in a CPU core's cache.
SLICE_BYTES = 1 << 18

# Composite document key: rows match on both columns only if they are duplicates of the same document.
DOCUMENT_KEYS = ("doc_id", "text_key")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suitable for full documents, unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit("")).alias("text")


def text_bytes(column: str | Column = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary").alias("text")


def text_hash(column: str | Column = "text") -> Column:
    """Hash the full text to distinguish documents with duplicate or null IDs."""
    return xxhash64(text_bytes(column)).alias("text_key")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_run_lengths(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(run_lengths)[run_indices],
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a single row or at most ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.Table]:
    """Rebatch input sorted by the integer ``key_column`` so that no group spans two output tables.

    Each table holds at most one batch plus one group. This vectorizes processing across many small
    groups, whereas ``applyInArrow`` would make one call per group.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_column].to_numpy()
        last_group_start = int(find_run_starts(keys)[-1])
        if last_group_start or (
            pending_batches and pending_batches[-1][key_column][0].as_py() != keys[0]
        ):
            yield pa.Table.from_batches([*pending_batches, batch[:last_group_start]])
            pending_batches = []
        pending_batches.append(batch[last_group_start:])
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


class MemoCache:
    """Memoization cache for an expensive function of byte strings.

    When the cached keys exceed ``max_bytes``, the newer half is evicted, since frequent keys tend to appear early.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = 8 << 20) -> None:
        self._most_bytes = max_bytes
        self._keys = pa.array([], pa.binary())
        self._values = pa.array([], value_type)

    def get(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the value for each of ``keys``, calling ``compute`` only on the distinct cache misses."""
        while self._keys.nbytes > self._most_bytes:
            midpoint = len(self._keys) // 2
            self._keys, self._values = self._keys[:midpoint], self._values[:midpoint]
        cached_count = len(self._keys)
        # Dictionary indices are assigned in order of first appearance, so cached keys keep their indices.
        encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        self._keys = encoded.dictionary
        if len(self._keys) > cached_count:
            self._values = pa.concat_arrays(
                [self._values, compute(self._keys[cached_count:])]
            )
        return self._values.take(encoded.indices[cached_count:])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
