"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from waybill.plans.staging import stage_and_count

BLOCK_ROWS_SETTING = "spark.waybill.blockRows"

# Blocks are hash-partitioned across tasks, so they must be small to balance the load.
DEFAULT_BLOCK_ROWS = 16_384

# The default hot key threshold is the average row count per task, clamped to these bounds.
MIN_HOT_KEY_THRESHOLD = 131_072
MAX_HOT_KEY_THRESHOLD = 4_194_304

# A key at the threshold has about this many sampled rows, enough to estimate its size to about 10%.
SAMPLES_PER_HOT_KEY = 100

# Row limits for the broadcasts below: the hot key table, and a join side known to be small.
MAX_BUSY_KEYS = 16_384
MAX_BROADCAST_ROWS = 65_536


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that share the work after a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class SkewLimits:
    """Thresholds for splitting a key's rows across tasks.

    Attributes:
        busy_rows: The row count above which a key is *hot* and is split.
        block_rows: The target row count per block of a split key.
    """

    busy_rows: int
    block_rows: int

    @classmethod
    def of(cls, spark: SparkSession, size: int) -> SkewLimits:
        """Compute the limits for an input of ``size`` rows.

        Splitting costs extra passes, so by default a key is not split unless it exceeds the average
        row count per task. If ``spark.waybill.blockRows`` is set, every key above that size is split.
        """
        if configured_rows := spark.conf.get(BLOCK_ROWS_SETTING, None):
            return cls(int(configured_rows), int(configured_rows))
        rows_per_task = size // get_shuffle_parallelism(spark)
        return cls(
            min(max(rows_per_task, MIN_HOT_KEY_THRESHOLD), MAX_HOT_KEY_THRESHOLD),
            DEFAULT_BLOCK_ROWS,
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], size: int | None = None, weight: str = "1"
) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts in ``_lanes``, or None if there are none.

    Each row counts as ``weight`` rows, and ``size`` is the approximate total, if known. The result
    is based on a sample and includes only the hottest keys. It only affects load balancing: an
    undetected key is joined unsalted, with the same result.
    """
    if size is None:
        size = df.agg(expr(f"coalesce(sum({weight}), 0)")).first()[0]
    limits = SkewLimits.of(df.sparkSession, size)
    if size <= limits.busy_rows:
        return None
    stride = max(limits.busy_rows // SAMPLES_PER_HOT_KEY, 1)
    max_salt_buckets = 4 * get_shuffle_parallelism(df.sparkSession)
    hot_keys_df, hot_key_count = stage_and_count(
        df.selectExpr(*keys, f"{weight} AS _weight")
        .filter(f"rand(0) * {stride} < _weight")
        .groupBy(*keys)
        .agg(expr(f"sum(greatest(_weight, {stride})) AS _rows"))
        .filter(f"_rows > {limits.busy_rows}")
        .orderBy(desc("_rows"))
        .limit(MAX_BUSY_KEYS)
        .selectExpr(
            *keys,
            f"int(least(ceil(_rows / {limits.block_rows}), {max_salt_buckets})) AS _lanes",
        )
    )
    return hot_keys_df if hot_key_count else None


def join_salted(
    df: DataFrame,
    details_df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame | None,
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``details_df``, which has few rows per key; ``how`` is ``inner``, ``left`` or ``left_semi``.

    Rows with a key from :func:`find_hot_keys` are assigned to salt buckets by hashing the SQL expression
    ``salt``, and that key's detail rows are replicated to every bucket.
    """
    if hot_keys_df is None:
        return df.join(details_df, list(on), how)
    # Use null-safe equality: null keys never match, but null can be the hottest key in an outer join.
    key_aliases = {key: f"_busy_{key}" for key in on}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )

    def add_salt(side_df: DataFrame, bucket_expr: str) -> DataFrame:
        with_bucket_count_df = side_df.join(
            broadcast(hot_keys_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        ).fillna({"_lanes": 1})
        return with_bucket_count_df.withColumn("_lane", expr(bucket_expr)).drop(
            "_lanes", *key_aliases.values()
        )

    salted_df = add_salt(df, f"int(pmod(xxhash64({salt}), _lanes))")
    return salted_df.join(
        add_salt(details_df, "explode(sequence(0, _lanes - 1))"), [*on, "_lane"], how
    ).drop("_lane")


def join_skew_aware(
    df: DataFrame,
    details_df: DataFrame,
    on: Sequence[str],
    salt: str,
    how: str = "inner",
    details_size: int | None = None,
) -> DataFrame:
    """Detect hot keys and apply :func:`join_salted`; ``df`` should be cheap enough to sample.

    If ``details_df`` has narrow rows, pass its row count as ``details_size``. If it is small enough
    for every task to hold, it is broadcast instead, and ``df`` is neither sampled nor shuffled.
    """
    broadcast_threshold = min(
        SkewLimits.of(df.sparkSession, 0).busy_rows, MAX_BROADCAST_ROWS
    )
    if details_size is not None and details_size <= broadcast_threshold:
        return df.join(broadcast(details_df), list(on), how)
    return join_salted(df, details_df, on, find_hot_keys(df, on), salt, how)
