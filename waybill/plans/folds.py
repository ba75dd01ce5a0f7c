"""Fold sorted groups without collecting them, for sequential logic that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

OUTPUT_ROWS_PER_BATCH = 10_000

FoldFunction = Callable[[Iterator[tuple]], Iterable[tuple]]


def fold_groups(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_columns: Sequence[str],
    fold_fn: FoldFunction,
    output_schema: str,
) -> DataFrame:
    """Apply ``fold_fn`` to each group's ``input_columns``, sorted by ``order_by``; return ``keys`` and the yielded rows.

    Spark shuffles and sorts, spilling to disk if needed. Events and results stream through Python one Arrow
    batch at a time, so a task holds only the state kept by ``fold_fn``. ``output_schema`` is a DDL string.
    """
    key_count = len(keys)
    input_schema = events.schema
    key_fields = [StructField(key, input_schema[key].dataType) for key in keys]
    schema = StructType(key_fields + StructType.fromDDL(output_schema).fields)
    arrow_schema = to_arrow_schema(schema)

    def iter_keyed_events(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, tuple]]:
        for batch in batches:
            columns = [_to_python_list(column) for column in batch.columns]
            yield from zip(zip(*columns[:key_count]), zip(*columns[key_count:]))

    def fold_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            key + result
            for key, group in groupby(iter_keyed_events(batches), itemgetter(0))
            for result in fold_fn(map(itemgetter(1), group))
        )
        while rows := list(islice(results, OUTPUT_ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        events.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, *input_columns)
        .mapInArrow(fold_partition, schema)
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. NumPy is faster, but would cast integers to floats if there are nulls."""
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )
