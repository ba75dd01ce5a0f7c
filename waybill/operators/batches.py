"""Represent batches as table rows with nested, ordered records.

A session can exceed the maximum row size, so a batch is stored as one or more *parts*. Each part repeats
the batch-level columns and adds ``first_pos`` (the position of its first record) and ``records``.
Nearly every batch fits in a single part, with ``first_pos`` equal to 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import SESSION_ID
from waybill.plans.ranges import explode_range
from waybill.plans.skew import find_hot_keys, join_salted
from waybill.plans.staging import stage_and_measure

PART_RECORDS_SETTING = "spark.waybill.partRecords"
PART_BYTES_SETTING = "spark.waybill.partBytes"
DEFAULT_PART_RECORDS = 8_192
DEFAULT_PART_BYTES = 8 << 20

RECORD_FIELDS = ("ts_ms", "seq", "payload")
TOTAL_RECORDS = "coalesce(sum(record_count), 0)"


def with_records(
    batches: DataFrame,
    numbered: DataFrame,
    keys: Sequence[str] = PRODUCER_KEY,
    fields: Sequence[str] = RECORD_FIELDS,
    session_id: Sequence[str] = SESSION_ID,
) -> DataFrame:
    """Attach the first ``record_count`` records of each batch's session, returning one row per part.

    The join key includes the *page*, a fixed-size range of positions in a session, so a large session is
    spread across many tasks. If many batches can reference one session, use :func:`with_shared_records`.
    """
    page_keys = [*keys, *session_id, "_page"]
    return _truncate_to_record_count(
        _explode_pages(batches).join(
            _nest_pages(_with_page(numbered), page_keys, fields), page_keys
        )
    )


def with_shared_records(
    batches: DataFrame,
    numbered: DataFrame,
    keys: Sequence[str] = PRODUCER_KEY,
    fields: Sequence[str] = RECORD_FIELDS,
    size: int | None = None,
) -> DataFrame:
    """Like :func:`with_records`, but for deliveries and answers, where many batches may reference one session.

    Only referenced pages are assembled, each exactly once, and hot pages are salted to spread the join
    across tasks. Callers that have already run :func:`stage_batches` should pass its record total as ``size``.
    """
    if size is None:
        batches, size = stage_batches(batches)
    page_keys = [*keys, *SESSION_ID, "_page"]
    batch_pages = _explode_pages(batches)
    hot_pages = _find_hot_pages(batch_pages, page_keys, size)
    referenced_pages = (
        batch_pages.select(*page_keys)
        if hot_pages is None
        else batch_pages.select(*page_keys).distinct()
    )
    page_records = _nest_pages(
        _with_page(numbered).join(referenced_pages, page_keys, "left_semi"),
        page_keys,
        fields,
    )
    return _truncate_to_record_count(
        join_salted(
            batch_pages,
            page_records,
            page_keys,
            hot_pages,
            salt=", ".join(batches.columns),
        )
    )


def with_stored_records(
    batches: DataFrame, parts: DataFrame, size: int, keys: Sequence[str] = PRODUCER_KEY
) -> DataFrame:
    """Like :func:`with_shared_records` for staged batches, but read from complete sessions stored as ``parts``."""
    page_keys = [*keys, *SESSION_ID, "_page"]
    batch_pages = _explode_pages(batches)
    page_records = _with_page(parts, "first_pos").select(
        *page_keys, "first_pos", "records"
    )
    hot_pages = _find_hot_pages(batch_pages, page_keys, size)
    return _truncate_to_record_count(
        join_salted(
            batch_pages,
            page_records,
            page_keys,
            hot_pages,
            salt=", ".join(batches.columns),
        )
    )


def concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each batch's parts into one row. The job fails if a batch exceeds Spark's 2 GiB row limit."""
    records_agg = expr(
        "flatten(sort_array(collect_list(struct(first_pos, records))).records) AS records"
    )
    return parts.groupBy(*parts.drop("first_pos", "records").columns).agg(
        expr("min(first_pos) AS first_pos"), records_agg
    )


def with_empty_records(batches: DataFrame) -> DataFrame:
    """Convert each batch to a single part with empty ``records``, so it can be unioned with populated parts."""
    return batches.selectExpr("*", "1L AS first_pos", "array() AS records")


def stage_batches(batches: DataFrame) -> tuple[DataFrame, int]:
    """Stage batches before records are attached, and return them with their total record count."""
    staged_batches, metrics = stage_and_measure(batches, size=expr(TOTAL_RECORDS))
    return staged_batches, metrics["size"]


def flatten_records(parts: DataFrame) -> DataFrame:
    """Explode parts into one row per record, with the batch columns, ``pos`` and the record fields."""
    return parts.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (_index, _record)"
    ).selectExpr(
        "* EXCEPT (first_pos, _index, _record)",
        "first_pos + _index AS pos",
        "_record.*",
    )


def headers(parts: DataFrame) -> DataFrame:
    """Return one row per batch, without its records."""
    return parts.filter("first_pos = 1").drop("first_pos", "records")


def payload_bytes(records_col: str = "records") -> Column:
    """Return the total UTF-8 byte length of the payloads in a records array, counting null payloads as 0."""
    return expr(
        f"aggregate({records_col}, 0L, (bytes, record) -> bytes + coalesce(octet_length(record.payload), 0))"
    )


def _get_records_per_part(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(PART_RECORDS_SETTING, str(DEFAULT_PART_RECORDS))
    )


def _with_page(df: DataFrame, position_col: str = "pos") -> DataFrame:
    return df.withColumn(
        "_page", expr(f"({position_col} - 1) div {_get_records_per_part(df)}")
    )


def _find_hot_pages(
    batch_pages: DataFrame, page_keys: Sequence[str], size: int
) -> DataFrame | None:
    page_size = _get_records_per_part(batch_pages)
    return find_hot_keys(
        batch_pages,
        page_keys,
        size,
        weight=f"least(record_count - _page * {page_size}, {page_size})",
    )


def _explode_pages(batches: DataFrame) -> DataFrame:
    return explode_range(
        batches,
        "_page",
        "0",
        f"(record_count - 1) div {_get_records_per_part(batches)}",
    )


def _nest_pages(
    records_df: DataFrame, page_keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Aggregate records into one part per page, splitting pages whose payloads reach the configured part size."""
    part_bytes = int(
        records_df.sparkSession.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
    )
    running_window = (
        Window.partitionBy(*page_keys)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_expr = f"struct({', '.join(fields)}) AS record"
    return (
        records_df.withColumn(
            "_bytes",
            expr("sum(coalesce(octet_length(string(payload)), 0))").over(
                running_window
            ),
        )
        .groupBy(*page_keys, expr(f"_bytes div {part_bytes}").alias("_cut"))
        .agg(
            F.min("pos").alias("first_pos"),
            expr(
                f"sort_array(collect_list(struct(pos, {record_expr}))).record AS records"
            ),
        )
        .drop("_cut")
    )


def _truncate_to_record_count(parts: DataFrame) -> DataFrame:
    """Drop records whose position exceeds the batch's ``record_count``."""
    truncated_records = expr(
        "slice(records, 1, int(least(size(records), record_count - first_pos + 1)))"
    )
    return (
        parts.filter("first_pos <= record_count")
        .withColumn("records", truncated_records)
        .drop("_page")
    )
