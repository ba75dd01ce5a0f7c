"""Helpers that rewrite range conditions as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waybill.plans.skew import find_hot_keys, join_salted, get_shuffle_parallelism

RANGE_CHUNK_SIZE = 65_536


def explode_range(
    df: DataFrame,
    col_name: str,
    start: str,
    end: str,
    spread: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, in ``col_name``; none if ``end < start``.

    Long ranges are expanded in chunks to bound the array size per row. With ``spread``, the chunks are
    repartitioned first so that no single task expands a whole long range. Partitioning is round-robin, or by
    range on the SQL expressions ``spread_by``, in which ``col_name`` is the chunk's first value.
    """
    chunks_df = df.filter(f"({start}) <= ({end})").withColumn(
        col_name,
        expr(f"explode(sequence(bigint({start}), bigint({end}), {RANGE_CHUNK_SIZE}L))"),
    )
    if spread and spread_by:
        chunks_df = chunks_df.repartitionByRange(
            get_shuffle_parallelism(df.sparkSession), *map(expr, spread_by)
        )
    elif spread:
        chunks_df = chunks_df.repartition(get_shuffle_parallelism(df.sparkSession))
    return chunks_df.withColumn(
        col_name,
        expr(
            f"explode(sequence({col_name}, least({col_name} + {RANGE_CHUNK_SIZE - 1}, {end})))"
        ),
    )


def range_join(
    points_df: DataFrame,
    point: str,
    spans_df: DataFrame,
    start: str,
    end: str,
    on: Sequence[str],
    bucket_ms: int,
    bursty: Literal["points", "spans"] = "points",
    size: int | None = 0,
) -> DataFrame:
    """Join each point to the spans that have the same ``on`` keys and contain it: ``start <= point <= end``.

    The time bucket is part of the join key, so a hot key is distributed across its time range and a
    point is only compared with nearby spans. Choose ``bucket_ms`` close to the typical span length.

    A burst can still skew one bucket. Pass the approximate row count of the ``bursty`` side as ``size``, or None
    to count it, to sample for hot buckets and salt them. The default of 0 leaves them to adaptive query execution.
    """
    bucketed_spans_df = spans_df.withColumn(
        "_bucket",
        expr(
            f"explode(sequence(floor(({start}) / {bucket_ms}), floor(({end}) / {bucket_ms})))"
        ),
    )
    bucketed_points_df = points_df.withColumn(
        "_bucket", expr(f"floor(({point}) / {bucket_ms})")
    )
    join_keys = [*on, "_bucket"]
    joined_df = bucketed_points_df.join(bucketed_spans_df, join_keys)
    skewed_df, other_df = (
        (bucketed_points_df, bucketed_spans_df)
        if bursty == "points"
        else (bucketed_spans_df, bucketed_points_df)
    )
    if (hot_keys_df := find_hot_keys(skewed_df, join_keys, size)) is not None:
        joined_df = join_salted(
            skewed_df,
            other_df,
            join_keys,
            hot_keys_df,
            salt=", ".join(skewed_df.columns),
        ).select(*joined_df.columns)
    return joined_df.filter(f"({point}) BETWEEN ({start}) AND ({end})").drop("_bucket")
