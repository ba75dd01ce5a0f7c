from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.llm.support import assert_equals_sql, documents, generate_text
from tests.support.scripts import collect_sorted_tuples
from waybill.llm.bitmaps import KeyBitmap
from waybill.llm.exact_dedup import find_exact_duplicates
from waybill.llm.queries import progressive_exact_dedup
from waybill.llm.queries_sql import PROGRESSIVE_EXACT_DEDUP


def test_each_refinement_step_separates_distinct_texts(spark):
    long_text = generate_text(1, 100_000)
    # Each case pairs an input row with its expected (keep_id, group_size, kept).
    cases = [
        ((1, "a b"), (2, 4, False)),
        ((2, "a\t\nb"), (2, 4, True)),
        ((3, " ab\r"), (2, 4, False)),
        ((None, " a b"), (2, 4, False)),
        ((4, "aB"), (4, 1, True)),
        ((5, "a\xa0b"), (5, 1, True)),
        ((6, f"{long_text}x"), (6, 2, True)),
        ((6, f"{long_text}x"), (6, 2, False)),
        ((7, f"{long_text}y"), (7, 1, True)),
        ((8, None), (10, 3, False)),
        ((9, ""), (10, 3, False)),
        ((10, " "), (10, 3, True)),
    ]
    result_df = find_exact_duplicates(documents(spark, [row for row, _ in cases]))
    expected = sorted(((doc_id, *outcome) for (doc_id, _), outcome in cases), key=repr)
    assert (
        collect_sorted_tuples(result_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )


def test_skewed_key_remains_one_group_after_salting(tiny):
    rows = [
        (doc_id, "same" if doc_id % 3 == 0 else f"pair {doc_id // 3}")
        for doc_id in range(300)
    ]
    deduplicated_df = find_exact_duplicates(documents(tiny, rows)).filter("kept")
    assert collect_sorted_tuples(
        deduplicated_df.groupBy("group_size").count(), "*"
    ) == [(100, 1), (2, 100)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_undersized_bitmap_has_false_positives_but_no_false_negatives(spark):
    bitmap = KeyBitmap.of(spark.range(20_000), xxhash64("id"), size=1)
    matched_df, unmatched_df = bitmap.split(spark.range(40_000), xxhash64("id"))
    assert (
        unmatched_df.agg(F.min("id")).first()[0]
        >= 20_000
        < matched_df.count()
        == 40_000 - unmatched_df.count()
    )


def test_query_matches_reference_sql(spark, folders):
    assert_equals_sql(
        progressive_exact_dedup(spark, folders["sf0.01"]),
        PROGRESSIVE_EXACT_DEDUP,
        folders["sf0.01"],
    )
