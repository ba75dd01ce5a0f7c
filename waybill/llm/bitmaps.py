"""A size-bounded bitmap prefilter over any number of keys, used to avoid shuffling non-matching documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from waybill.llm.batches import DOCUMENT_KEYS, text_hash
from waybill.plans.staging import stage, stage_and_count

# Spark's bitmap aggregate produces pages of 2 ** 15 bits.
PAGE_SHIFT = 15
PAGE_BITS = 1 << PAGE_SHIFT

# Caps the broadcast size at 64 MiB.
MAX_PAGES = 16_384


@dataclass(frozen=True)
class KeyBitmap:
    """A single-hash Bloom filter over 64-bit key hashes. False positives are possible; false negatives are not.

    Once the bitmap reaches its maximum size, more keys raise the false positive rate. This only affects performance.
    """

    pages: DataFrame
    bits: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, size: int, bits_per_key: int = 128
    ) -> KeyBitmap:
        """Build a bitmap of ``key_hash``, sized for approximately ``size`` rows."""
        num_bits = PAGE_BITS * min(
            1 << (size * bits_per_key // PAGE_BITS).bit_length(), MAX_PAGES
        )
        page, bit = _get_bit_address(key_hash, num_bits)
        return cls(
            stage(
                df.groupBy(page.alias("page")).agg(
                    bitmap_construct_agg(bit).alias("bitmap")
                )
            ),
            num_bits,
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        page, bit = _get_bit_address(key_hash, self.bits)
        byte = conv(
            F.hex(substring(self.pages["bitmap"], shiftright(bit, 3) + 1, 1)), 16, 10
        ).cast("int")
        is_set = getbit(byte, bit % 8).eqNullSafe(1)
        joined = df.join(broadcast(self.pages), page == self.pages["page"], "left")
        return joined.filter(is_set).select(df["*"]), joined.filter(~is_set).select(
            df["*"]
        )

    def to_array(self) -> np.ndarray:
        """Collect the bitmap into a dense byte array for use with :func:`might_contain` in Python workers."""
        dense = np.zeros((self.bits // PAGE_BITS, PAGE_BITS // 8), np.uint8)
        for page, bitmap in self.pages.collect():
            dense[page] = np.frombuffer(bitmap, np.uint8)
        return dense.ravel()


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed 64-bit ``hashes`` whose bit is set in a :class:`KeyBitmap` byte array."""
    bit_indices = hashes & (8 * len(bitmap) - 1)
    return (bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1).view(
        bool
    )


def split_by_ids(
    documents: DataFrame, ids: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` (which has ``size`` rows) and the rest."""
    id_hash = xxhash64(col("doc_id").cast("long"))
    return KeyBitmap.of(ids, id_hash, size).split(documents, id_hash)


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents listed (once each) in ``exclusions``, using a null-safe match on ``doc_id`` and ``text_key``.

    Only the excluded documents and a few false positives are shuffled.
    """
    excluded_ids, excluded_count = stage_and_count(exclusions.select(*DOCUMENT_KEYS))
    candidates, non_candidates = split_by_ids(documents, excluded_ids, excluded_count)
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), text_hash()).alias(
        "key"
    )
    excluded_keys = excluded_ids.select(
        struct(*DOCUMENT_KEYS).alias("key"), lit(True).alias("listed")
    )
    # An anti-join would be pushed below the bitmap filter and shuffle every document.
    joined = candidates.select(join_key, struct("*").alias("document")).join(
        excluded_keys, "key", "left"
    )
    return non_candidates.union(joined.filter("listed IS NULL").select("document.*"))


def _get_bit_address(key_hash: Column, num_bits: int) -> tuple[Column, Column]:
    return shiftright(
        key_hash.bitwiseAND(num_bits - 1), PAGE_SHIFT
    ), key_hash.bitwiseAND(PAGE_BITS - 1).cast("int")
