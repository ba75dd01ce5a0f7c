"""Count 64-bit keys across a corpus, and sum lookup table values over each document's keys.

Language models use the counts for training and the sums for scoring. Neither operation assumes that the
distinct keys fit on one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, log2

from waybill.llm.batches import (
    DOCUMENT_KEYS,
    find_run_starts,
    text_bytes,
    text_hash,
    split_text_batches,
)
from waybill.llm.words import GOLDEN_RATIO_64
from waybill.plans.staging import stage

# Maps texts to their signed 64-bit keys (at least one per text) and the offsets that delimit each text's keys.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Broadcast at most this many of the most frequent keys.
COMMON_KEYS = 1 << 19

_ROWS_PER_BATCH = 1 << 17


class KeyCounter:
    """Counts keys within a task, flushing partial counts once ``most`` distinct keys are buffered."""

    ROW = "key BIGINT, count BIGINT"

    def __init__(self, most: int = 1 << 20) -> None:
        self._most, self._parts, self._fresh = most, [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count ``keys``, yielding partial counts if the buffer is full."""
        if len(keys):
            self._parts.append(np.unique_counts(keys))
            self._fresh += len(self._parts[-1][0])
        if self._fresh >= self._most // 2 and self._merge() >= self._most:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Yield the buffered counts and reset the counter."""
        if self._parts and self._merge():
            keys, counts = self._parts.pop()
            yield from pa.table({"key": keys, "count": counts}).to_batches(
                _ROWS_PER_BATCH
            )

    def _merge(self) -> int:
        keys, counts = map(np.concatenate, zip(*self._parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = find_run_starts(keys)
        self._parts, self._fresh = [
            (keys[starts], np.add.reduceat(counts[order], starts))
        ], 0
        return len(starts)


class KeyIndex(NamedTuple):
    """An open-addressing hash table for vectorised lookups of signed 64-bit keys."""

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct ``keys``. Earlier keys take priority on collisions, so pass the most frequent first."""
        slots = np.full(2 << (4 * len(keys)).bit_length(), len(keys), np.int32)
        index = cls(np.append(keys, 0), slots)
        pending = np.arange(len(keys), dtype=np.int32)
        slot = index.home(keys)
        while len(pending):
            is_free = slots[slot] == index.absent
            np.minimum.at(slots, slot[is_free], pending[is_free])
            collided = slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(slots)
        return index

    @property
    def absent(self) -> int:
        """The sentinel position for missing keys, one past the last indexed key."""
        return len(self.keys) - 1

    def home(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot where linear probing starts for each key."""
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - len(self.slots).bit_length()
        ).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position among the indexed keys, or :attr:`absent` if it is missing."""
        slot = self.home(keys)
        positions = self.slots.take(slot)
        pending = np.flatnonzero(self.keys.take(positions) != keys)
        while len(pending := pending[positions[pending] != self.absent]):
            slot[pending] = (slot[pending] + 1) % len(self.slots)
            positions[pending] = self.slots[slot[pending]]
            pending = pending[self.keys[positions[pending]] != keys[pending]]
        return positions


def count_keys(
    documents: DataFrame, key_fn: KeyExtractor, train_filter: Column
) -> DataFrame:
    """Count each ``key`` across all documents (``occurrences``) and across the training rows (``count``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add_train_flag(
            partials: Iterable[pa.RecordBatch], is_train: bool
        ) -> Iterator[pa.RecordBatch]:
            return (
                partial.append_column("trains", pa.repeat(is_train, len(partial)))
                for partial in partials
            )

        counters = {True: KeyCounter(), False: KeyCounter()}
        for batch in batches:
            for is_train, counter in counters.items():
                subset = batch.filter(
                    batch["trains"].to_numpy(zero_copy_only=False) == is_train
                )
                for chunk in split_text_batches([subset], 1 << 20):
                    yield from add_train_flag(
                        counter.add(key_fn(chunk["text"].to_pylist())[0]), is_train
                    )
        for is_train, counter in counters.items():
            yield from add_train_flag(counter.flush(), is_train)

    texts = documents.select(
        text_bytes(), train_filter.eqNullSafe(True).alias("trains")
    )
    return (
        texts.mapInArrow(count_partition, f"{KeyCounter.ROW}, trains BOOLEAN")
        .groupBy("key")
        .agg(
            expr("sum(count) AS occurrences"),
            expr("sum(if(trains, count, 0)) AS count"),
        )
    )


def sum_over_keys(
    documents: DataFrame,
    key_fn: KeyExtractor,
    table: DataFrame,
    cols: Sequence[str],
    max_broadcast: int = COMMON_KEYS,
) -> DataFrame:
    """For each ``doc_id`` and ``text_key``, count its keys (``n_keys``) and sum their ``cols`` from ``table``.

    ``table`` must have a row for every key in the documents, with its ``occurrences``. Up to ``max_broadcast`` of
    the most frequent keys are broadcast and looked up map-side. The rest are joined, and are too rare to cause
    skew. Rows with the same id and text are deduplicated, with their count in ``copies``.
    """
    threshold = _find_frequency_threshold(table, max_broadcast)
    frequent = (
        table.filter(col("occurrences") >= threshold)
        .select("key", "occurrences", *cols)
        .toArrow()
    )
    frequent = frequent.sort_by([("occurrences", "descending"), ("key", "ascending")])
    arrays = {name: np.append(frequent[name].to_numpy(), 0.0) for name in cols}
    # Broadcast only plain arrays, so executors do not need this package installed.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (arrays, *KeyIndex.of(frequent["key"].to_numpy()))
    )

    def sum_frequent_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = broadcast.value[0]
        index = KeyIndex(*broadcast.value[1:])
        for batch in split_text_batches(batches):
            keys, offsets = key_fn(batch["text"].to_pylist())
            positions = index.find(keys)
            rare_idx = np.flatnonzero(positions == index.absent)
            sums = {
                name: np.add.reduceat(values.take(positions), offsets[:-1])
                for name, values in arrays.items()
            }
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets).astype(np.int32), keys[rare_idx]
            )
            document_keys = {name: batch[name] for name in DOCUMENT_KEYS}
            yield pa.record_batch(
                {**document_keys, "n_keys": np.diff(offsets), "rare": rare_keys, **sums}
            )

    fields = [
        "doc_id BIGINT, text_key BIGINT, n_keys BIGINT, rare ARRAY<BIGINT>",
        *map("{} DOUBLE".format, cols),
    ]
    texts = documents.select(col("doc_id").cast("long"), text_hash(), text_bytes())
    partial_sums = stage(texts.mapInArrow(sum_frequent_keys, ", ".join(fields)))
    rare_rows = partial_sums.select(*DOCUMENT_KEYS, explode("rare").alias("key"))
    rare_values = rare_rows.join(
        table.filter(col("occurrences") < threshold), "key"
    ).select(*DOCUMENT_KEYS, *cols)
    combined = partial_sums.drop("rare").unionByName(
        rare_values, allowMissingColumns=True
    )
    copies = count("n_keys")
    sums_per_copy = ((F.sum(name) / copies).alias(name) for name in cols)
    return combined.groupBy(*DOCUMENT_KEYS).agg(
        copies.alias("copies"), F.max("n_keys").alias("n_keys"), *sums_per_copy
    )


def _find_frequency_threshold(table: DataFrame, most: int) -> int:
    """Find an occurrence threshold met by at most ``most`` keys, using a small log-scale histogram."""
    histogram = table.groupBy(floor(8 * log2("occurrences"))).agg(
        F.max("occurrences").alias("top"), count("*")
    )
    for _, max_occurrences, n_keys in sorted(
        histogram.collect(), key=lambda bucket: -bucket["top"]
    ):
        most -= n_keys
        if most < 0:
            return max_occurrences + 1
    return 1
