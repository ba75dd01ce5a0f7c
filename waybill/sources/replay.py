"""Replay a stored log as a stream.

A stored table is unordered, but the streaming jobs expect their input in log order. A replay writes
the table once, partitioned into consecutive slices, then publishes them one at a time to a job's
input directory. Row order within a slice does not matter, so each slice is written in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from waybill.sources.folders import Folder

_SLICE_COLUMN = "slice"


def compute_slice_boundaries(
    df: DataFrame, position_expr: str, num_slices: int
) -> list[int]:
    """Return approximate quantiles of the SQL expression ``position_expr`` that split ``df`` into roughly equal slices."""
    probabilities = [index / num_slices for index in range(1, num_slices)]
    if not probabilities:
        return []
    return (
        df.agg(percentile_approx(expr(position_expr), probabilities, 1_000)).first()[0]
        or []
    )


class Replay:
    """Publish one slice to :attr:`inbox` per iteration. ``cuts`` are inclusive upper bounds; slices may be empty."""

    def __init__(
        self, df: DataFrame, position_expr: str, cuts: Sequence[int], base_dir: Folder
    ) -> None:
        self.inbox = base_dir / "inbox"
        self._waiting = base_dir / "waiting"
        cuts = sorted(set(cuts))
        slice_id_expr = " + ".join(
            ["0", *(f"int(({position_expr}) > {boundary})" for boundary in cuts)]
        )
        df.withColumn(_SLICE_COLUMN, expr(slice_id_expr)).write.partitionBy(
            _SLICE_COLUMN
        ).parquet(self._waiting.location)
        self._slices = range(len(cuts) + 1)
        for empty_slice_id in set(self._slices) - set(
            self._waiting.numbers(_SLICE_COLUMN)
        ):
            df.limit(0).write.parquet(
                (self._waiting / f"{_SLICE_COLUMN}={empty_slice_id}").location
            )
        self.inbox.create()

    def __len__(self) -> int:
        return len(self._slices)

    def __iter__(self) -> Iterator[int]:
        for slice_id in self._slices:
            (self._waiting / f"{_SLICE_COLUMN}={slice_id}").publish_as(
                self.inbox / f"{_SLICE_COLUMN}-{slice_id}"
            )
            yield slice_id
