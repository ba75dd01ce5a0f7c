"""Running totals, minima and maxima within ordered groups of any size.

A plain window processes a whole group in one task. This module samples the input to find oversized
groups and splits them into blocks of consecutive rows. Windows run per block, and each result is
combined with the aggregate of the preceding blocks. Sampling only affects load balancing: results
are exact for any split points. If no group is oversized, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
)

from waybill.plans.skew import SkewLimits
from waybill.plans.staging import with_column_evaluated_once, stage_and_measure

# Blocks of a split group are numbered from 0. An unsplit group has the single block UNSPLIT_BLOCK.
BLOCK_COLUMN = "_block"
UNSPLIT_BLOCK = -1
IS_SPLIT = f"{BLOCK_COLUMN} != {UNSPLIT_BLOCK}"

# Block size grows with the input to cap the number of split points. This bounds both tables
# broadcast below: one entry per split point, and one row per block of a split group.
MAX_CUTS = 65_536

SAMPLES_PER_BLOCK = 24


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of a SQL expression, including the current row unless ``exclusive`` is set.

    Nulls are ignored. Rows with equal sort keys are processed in an unspecified order.
    """

    function: str
    value: str
    exclusive: bool = False

    def aggregate(self, value: str | None = None) -> Column:
        """Apply the aggregate function to ``value``, defaulting to the configured expression."""
        return expr(f"{self.function}({value or self.value})")

    def combine(self, left: str, right: str) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.function == "sum":
            return expr(f"coalesce({left} + {right}, {left}, {right})")
        return least(left, right) if self.function == "min" else greatest(left, right)


def running_sum(value: str, exclusive: bool = False) -> RunningAggregate:
    """Define a running total; ``running_sum("1")`` numbers the rows from 1."""
    return RunningAggregate("sum", value, exclusive)


def running_min(value: str, exclusive: bool = False) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate("min", value, exclusive)


def running_max(value: str, exclusive: bool = False) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate("max", value, exclusive)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``; create with :func:`build_ordered_groups`.

    Attributes:
        blocked: The rows with a :data:`BLOCK_COLUMN` number that is non-decreasing in each group's sort order.
        cut_keys: The keys of the split groups, at most :data:`MAX_CUTS`; None if no group was split.
    """

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_keys: DataFrame | None

    @property
    def has_cuts(self) -> bool:
        """Whether any group was split."""
        return self.cut_keys is not None

    @property
    def rows(self) -> DataFrame:
        """The rows with the aggregates added so far, without the block column."""
        return self.blocked.drop(BLOCK_COLUMN)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of the split groups, with their block numbers."""
        return self.blocked.filter(IS_SPLIT)

    @property
    def block_keys(self) -> tuple[str, ...]:
        """Columns that identify a block of rows small enough for one task."""
        return (*self.keys, BLOCK_COLUMN) if self.has_cuts else self.keys

    @property
    def by_block(self) -> DataFrame:
        """The rows, repartitioned by block if any group was split, even when already partitioned by key."""
        return (
            self.blocked.repartition(*self.block_keys)
            if self.has_cuts
            else self.blocked
        )

    def including(self, df: DataFrame) -> OrderedGroups:
        """Append rows that already have a block number, filling missing columns with null."""
        return replace(
            self, blocked=self.blocked.unionByName(df, allowMissingColumns=True)
        )

    def forward(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates in ascending order within each group."""
        return self._scan(aggregates, asc)

    def backward(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates in descending order within each group."""
        return self._scan(aggregates, desc)

    def _scan(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> OrderedGroups:
        block_window = Window.partitionBy(*self.block_keys).orderBy(
            *map(direction, self.order)
        )
        inclusive_window, exclusive_window = (
            block_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        aggregated_df = self.by_block.withColumns(
            {
                name: agg.aggregate().over(
                    exclusive_window if agg.exclusive else inclusive_window
                )
                for name, agg in aggregates.items()
            }
        )
        if self.has_cuts:
            prefix_df = broadcast(self._carried(aggregates, direction))
            aggregated_df = (
                aggregated_df.join(prefix_df, list(self.block_keys), "left")
                .withColumns(
                    {
                        name: agg.combine(name, f"_carried_{name}")
                        for name, agg in aggregates.items()
                    }
                )
                .drop(*(f"_carried_{name}" for name in aggregates))
            )
        return replace(self, blocked=aggregated_df)

    def _carried(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Compute the aggregates over all preceding blocks for each block of a split group."""
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(BLOCK_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.cut_rows.groupBy(*self.block_keys)
            .agg(*(agg.aggregate().alias(name) for name, agg in aggregates.items()))
            .select(
                *self.block_keys,
                *(
                    agg.aggregate(name).over(prefix_window).alias(f"_carried_{name}")
                    for name, agg in aggregates.items()
                ),
            )
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int | None = None,
    *,
    largest: int | None = None,
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates.

    This counts the rows and, for large inputs, samples the key and order columns. Use the optional
    arguments to avoid those passes when ``df`` is expensive to compute.

    Args:
        size: The approximate row count.
        largest: An upper bound on the row count of any group.
        sample_from: A DataFrame with the same key and order columns to count and sample instead.
            Every block except a group's last then ends at one of its rows.
    """
    keys, order = tuple(keys), tuple(order)
    source_df = df if sample_from is None else sample_from
    size = source_df.count() if size is None else size
    limits = SkewLimits.of(df.sparkSession, size)
    if (size if largest is None else largest) > limits.busy_rows:
        cuts, max_group_cuts = _sample_split_points(
            source_df,
            keys,
            order,
            max(limits.block_rows, 2 * size // MAX_CUTS),
            limits.busy_rows,
        )
        if max_group_cuts:
            return OrderedGroups(
                _assign_blocks(df, keys, order, cuts, max_group_cuts),
                keys,
                order,
                cuts.select(*keys),
            )
    return OrderedGroups(
        df.withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK)), keys, order, None
    )


def _sample_split_points(
    df: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    block_rows: int,
    hot_key_threshold: int,
) -> tuple[DataFrame, int | None]:
    """Return the sorted split points of each oversized group and the maximum number per group."""
    stride = min(SAMPLES_PER_BLOCK, block_rows)
    cuts, metrics = stage_and_measure(
        df.select(*keys, struct(*order).alias("_cut"))
        .sample(fraction=stride / block_rows, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(f"_rank % {stride} = 0")
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(_cut)) AS _cuts"))
        .filter(f"size(_cuts) >= {hot_key_threshold // block_rows}"),
        most=expr("max(size(_cuts))"),
        total=expr("coalesce(sum(size(_cuts)), 0)"),
    )
    if metrics["total"] > MAX_CUTS:
        return _sample_split_points(
            df,
            keys,
            order,
            2 * block_rows * metrics["total"] // MAX_CUTS,
            hot_key_threshold,
        )
    return cuts, metrics["most"]


def _assign_blocks(
    df: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    cuts: DataFrame,
    most: int,
) -> DataFrame:
    """Set each row's block to the number of split points below it, using a binary search unrolled into projections."""
    sort_key = f"struct({', '.join(order)})"
    search_df = df.join(broadcast(cuts), list(keys), "left").withColumn(
        "_below", lit(0)
    )
    for bit in reversed(range(most.bit_length())):
        step = 1 << bit
        search_df = search_df.withColumn(
            "_below",
            expr(
                f"_below + if(get(_cuts, _below + {step - 1}) < {sort_key}, {step}, 0)"
            ),
        )
    # Prevent predicate pushdown on the block column: the predicate would double in size at each search step.
    return with_column_evaluated_once(
        search_df, BLOCK_COLUMN, expr(f"if(_cuts IS NULL, {UNSPLIT_BLOCK}, _below)")
    ).drop("_cuts", "_below")
