"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with offsets. If a document must contain ``needed`` of a
window's ``n`` shingles, it contains at least one of any ``n - needed + 1``. Only that many shingles, the rarest
in the corpus, are joined. An item that starts with a common phrase therefore produces few candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    row_number,
    sort_array,
)

from waybill.llm.batches import (
    DOCUMENT_KEYS,
    text_bytes,
    text_hash,
    split_text_batches,
    expand_run_lengths,
)
from waybill.llm.bitmaps import KeyBitmap, might_contain, exclude_documents
from waybill.llm.tallies import KeyCounter
from waybill.llm.words import PUNCTUATION_SPLIT_TABLE, Words, rolling_hashes
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage, stage_and_count, stage_and_measure

# Every shingle in the corpus is tested against the bitmaps, so keep them very sparse to limit false positives.
_BITS_PER_SHINGLE = 2048

_PROBE_SCHEMA = "doc_id BIGINT, text_key BIGINT, n_words BIGINT, position BIGINT, shingle BIGINT, nearby BINARY"


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    Attributes:
        window_words: Number of consecutive words per window. A shorter item is a single window.
        shingle_words: Number of words per shingle. A shorter window is a single shingle.
        containment: Fraction of a window's shingles that a document span of the same length must contain
            at the same offsets. A value of 1 requires identical words; lower values allow substitutions.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit into a window, and containment must be above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find matches for the windows of ``benchmark`` (``item_id``, ``text``) in ``documents`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The corpus is
    scanned twice, and only the few words around each prefix shingle are shuffled. Candidates are found
    by hash and verified by comparing the actual words. The benchmark can be any size.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match),
    ``spans`` (the matches as zero-based, end-exclusive word ranges), ``item_ids`` and ``contaminated``.

    Null text is treated as empty, and items with no words or a null id never match. Texts are never
    truncated. Duplicate items count once, and duplicate documents produce one row. Different texts that
    share a ``doc_id``, including null, produce separate rows. Other columns are ignored. An empty corpus
    produces empty output, and an empty benchmark flags no documents.
    """
    return _compute_contamination(documents, benchmark, config).drop("text_key")


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose own text is flagged by :func:`find_contamination`, regardless of id. Preserves all columns."""
    return exclude_documents(
        documents,
        _compute_contamination(documents, benchmark, config).filter("contaminated"),
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), text_hash(), text_bytes())
    salt = ", ".join(DOCUMENT_KEYS)
    item_windows, n_windows = stage_and_count(
        _build_item_windows(benchmark, config.window_words)
    )
    shingles, metrics = stage_and_measure(
        _build_window_shingles(item_windows, config.shingle_words),
        count=F.count("*"),
        sizes=collect_set("shingle_words"),
    )
    frequencies = _count_corpus_shingles(
        texts, _broadcast_bitmap(shingles, metrics["count"]), metrics["sizes"]
    )
    prefixes, n_prefixes = stage_and_count(
        _select_prefix_shingles(shingles, frequencies, config.containment)
    )
    probes = stage(
        _build_probes(
            texts,
            _broadcast_bitmap(prefixes, n_prefixes),
            metrics["sizes"],
            config.window_words - 1,
        )
    )

    candidates = join_skew_aware(
        probes.filter("shingle IS NOT NULL"),
        prefixes,
        ["shingle"],
        salt,
        details_size=n_prefixes,
    )
    matches = stage(_verified(candidates, config.window_words - 1))
    matched_items = join_skew_aware(
        matches.drop("span"), item_windows, ["window"], salt, details_size=n_windows
    )
    return _aggregate_per_document(
        probes.filter("shingle IS NULL"), matches, matched_items
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as space-separated words."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
            lengths = np.minimum(words.counts, window_words)
            item_index, offset = expand_run_lengths(
                np.where(lengths > 0, words.counts - lengths + 1, 0)
            )
            starts = words.bounds[item_index] + offset
            windows = pa.array(
                map(words.phrase, starts, starts + lengths[item_index]), pa.binary()
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(item_index), "window": windows}
            )

    items = benchmark.filter("item_id IS NOT NULL").select("item_id", text_bytes())
    return items.mapInArrow(
        extract_windows, items.withColumnRenamed("text", "window").schema
    ).distinct()


def _build_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return the shingle hashes and offsets for each distinct window."""

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
            hashes = words.hashes()
            sizes = np.minimum(words.counts, shingle_words)
            for size in np.unique(sizes):
                window_index, offset = expand_run_lengths(
                    np.where(sizes == size, words.counts - size + 1, 0)
                )
                yield pa.record_batch(
                    {
                        "window": batch["text"].take(window_index),
                        "window_words": words.counts[window_index],
                        "shingle_words": sizes[window_index],
                        "offset": offset,
                        "shingle": rolling_hashes(hashes, size).view(np.int64)[
                            words.bounds[window_index] + offset
                        ],
                    }
                )

    schema = "window BINARY, window_words BIGINT, shingle_words BIGINT, offset BIGINT, shingle BIGINT"
    return (
        item_windows.select(col("window").alias("text"))
        .distinct()
        .mapInArrow(extract_shingles, schema)
    )


def _broadcast_bitmap(shingles: DataFrame, count: int) -> Broadcast:
    bitmap = KeyBitmap.of(shingles, col("shingle"), count, _BITS_PER_SHINGLE)
    return shingles.sparkSession.sparkContext.broadcast(bitmap.to_array())


def _filter_shingles_by_bitmap(
    words: Words, bitmap: np.ndarray, sizes: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shingle size, yield the starting word indices and hashes of the shingles the bitmap may contain."""
    hashes = words.hashes()
    for size in sizes:
        shingles = rolling_hashes(hashes, size).view(np.int64)
        starts = np.flatnonzero(might_contain(bitmap, shingles))
        starts = starts[starts + size <= words.bounds[words.owners(starts) + 1]]
        yield starts, shingles[starts]


def _count_corpus_shingles(
    texts: DataFrame, bitmap: Broadcast, sizes: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = KeyCounter()
        for batch in split_text_batches(batches):
            for _, shingles in _filter_shingles_by_bitmap(
                Words.of(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE),
                bitmap.value,
                sizes,
            ):
                yield from counter.add(shingles)
        yield from counter.flush()

    partial_counts = texts.select("text").mapInArrow(count_shingles, KeyCounter.ROW)
    return partial_counts.groupBy(col("key").alias("shingle")).agg(
        F.sum("count").alias("frequency")
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match contains at least one."""
    n_shingles = col("window_words") - col("shingle_words") + 1
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn(
            "needed", greatest(ceil(F.round(n_shingles * containment, 9)), lit(1))
        )
        .withColumn("rank", row_number().over(rarest_first))
        .filter(
            (col("rank") <= n_shingles - col("needed") + 1)
            & col("frequency").isNotNull()
        )
        .drop("rank", "frequency")
    )


def _build_probes(
    texts: DataFrame, bitmap: Broadcast, sizes: list[int], context_words: int
) -> DataFrame:
    """Emit a null-shingle row per document, plus a row per prefix shingle with up to ``context_words`` words on each side."""

    def extract_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*DOCUMENT_KEYS, "n_words", "position", "shingle", "nearby"]
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
            ids = batch.select(DOCUMENT_KEYS)
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.binary())
            ]
            output_batches = [
                pa.record_batch([*ids.columns, words.counts, *null_columns], names)
            ]
            for pos, shingles in _filter_shingles_by_bitmap(words, bitmap.value, sizes):
                doc_index = words.owners(pos)
                start = words.bounds[doc_index]
                stop = words.bounds[doc_index + 1]
                context = map(
                    words.phrase,
                    np.maximum(pos - context_words, start),
                    np.minimum(pos + context_words + 1, stop),
                )
                columns = [
                    stop - start,
                    pos - start,
                    shingles,
                    pa.array(context, pa.binary()),
                ]
                output_batches.append(
                    pa.record_batch([*ids.take(doc_index).columns, *columns], names)
                )
            yield pa.concat_batches(output_batches)

    return texts.mapInArrow(extract_probes, _PROBE_SCHEMA)


def _verified(candidates: DataFrame, context_words: int) -> DataFrame:
    """Keep candidates that are within document bounds and match enough of the window's shingles word for word."""
    shingle_at = "slice({}, int(i), int(shingle_words))".format
    offsets = "sequence(1, window_words - shingle_words + 1)"
    matching_offsets = (
        f"filter({offsets}, i -> {shingle_at('found')} = {shingle_at('wanted')})"
    )
    context_start = f"greatest(position - {context_words}, 0)"
    return (
        candidates.withColumn("start", col("position") - col("offset"))
        .filter("n_words >= window_words")
        .filter("start BETWEEN 0 AND n_words - window_words")
        .withColumn("wanted", expr("split(string(window), ' ')"))
        .withColumn("skipped", expr(f"int(greatest(start - {context_start}, 0))"))
        .withColumn(
            "found",
            expr("slice(split(string(nearby), ' '), skipped + 1, int(window_words))"),
        )
        .filter(f"found = wanted OR size({matching_offsets}) >= needed")
        .select(
            *DOCUMENT_KEYS,
            "window",
            expr("struct(start, start + window_words AS end) AS span"),
        )
    )


def _aggregate_per_document(
    documents: DataFrame, matches: DataFrame, matched_items: DataFrame
) -> DataFrame:
    covered_words = """aggregate(
        spans,
        struct(0L AS words, 0L AS reached),
        (sum, span) -> struct(
            sum.words + greatest(span.end - greatest(span.start, sum.reached), 0) AS words,
            greatest(span.end, sum.reached) AS reached),
        sum -> sum.words)"""
    return (
        documents.select(*DOCUMENT_KEYS, "n_words")
        .unionByName(matches.drop("window"), allowMissingColumns=True)
        .unionByName(matched_items.drop("window"), allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .selectExpr(
            *DOCUMENT_KEYS,
            "n_words",
            f"{covered_words} AS n_hit",
            "spans",
            "item_ids",
            "size(spans) > 0 AS contaminated",
        )
    )
