from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    assert_equals_sql,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)
from waybill.llm.decontamination import OverlapConfig, decontaminate, find_contamination
from waybill.llm.queries import benchmark_contamination
from waybill.llm.queries_sql import BENCHMARK_CONTAMINATION

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (1, PASSAGE),
    (2, "Straße É"),
    (3, None),
    (4, "?!"),
    (10, PASSAGE),
    (10, PASSAGE),
    (None, "orphan"),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_benchmark_matches(
    text: str | None, items: list[tuple], overlap: OverlapConfig
):
    words = split_words(text)
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), overlap.window_words)
        k = min(size, overlap.shingle_words)
        for item_start in range(len(item) - size + 1 if item else 0):
            for doc_start in range(len(words) - size + 1):
                item_window, doc_window = (
                    item[item_start : item_start + size],
                    words[doc_start : doc_start + size],
                )
                shingle_matches = [
                    item_window[i : i + k] == doc_window[i : i + k]
                    for i in range(size - k + 1)
                ]
                if sum(shingle_matches) >= overlap.containment * len(shingle_matches):
                    yield item_id, doc_start, doc_start + size


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(window_words=9, shingle_words=2, containment=0.75)],
)
def test_contamination_matches_brute_force(spark, overlap):
    rng = Random(0)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(size, generate_random_text(size)) for size in (0, 3, 7, 10, 11, 25)]
    rows = [(i, generate_random_text(rng.randrange(60))) for i in range(60)]
    actual = collect_by_doc_id(
        find_contamination(
            documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA), overlap
        )
    )
    assert len(actual) == len(rows) and {
        row.contaminated for row in actual.values()
    } == {True, False}
    for doc_id, text in rows:
        expected, row = (
            list(find_benchmark_matches(text, items, overlap)),
            actual[doc_id],
        )
        assert row.n_words == len(split_words(text))
        assert row.spans == sorted({(start, end) for _, start, end in expected})
        assert row.item_ids == sorted({item_id for item_id, _, _ in expected})
        assert row.n_hit == len(
            {
                word_index
                for _, start, end in expected
                for word_index in range(start, end)
            }
        )


def test_drops_only_documents_matching_a_full_window(spark):
    first_nine, suffix = PASSAGE.split(" ten")
    clean = [
        (1, None),
        (2, ""),
        (3, first_nine),
        (4, f"ten{suffix}"),
        (5, "straße é orphan"),
        (5, "straße é orphan"),
    ]
    contaminated = [
        (6, f"{generate_text(1, 100_000)} {PASSAGE.upper()}"),
        (7, "(STRAßE-É)"),
        (7, "(STRAßE-É)"),
        (None, PASSAGE),
    ]
    df = documents(spark, clean + contaminated)
    result_df = decontaminate(df, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    assert (
        result_df.columns == df.columns
        and sorted(row[:2] for row in result_df.collect()) == clean
    )


def test_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    clean = [(1, "clean"), (None, "clean too"), (None, None)]
    contaminated = [(1, PASSAGE), (None, f"so {PASSAGE}")]
    df = documents(spark, clean + contaminated)
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    actual = sorted(
        (row.n_words, row.doc_id, row.n_hit)
        for row in find_contamination(df, benchmark_df).collect()
    )
    assert actual == [
        (0, None, 0),
        (1, 1, 0),
        (2, None, 0),
        (12, 1, 12),
        (13, None, 12),
    ]
    assert Counter(
        row[:2] for row in decontaminate(df, benchmark_df).collect()
    ) == Counter(clean)


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    (row,) = find_contamination(
        documents(spark, [(1, PASSAGE)]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert row == (1, 12, 0, [], [], False)


def test_query_matches_reference_sql(spark, folders):
    assert_equals_sql(
        benchmark_contamination(spark, folders["sf0.001"]),
        BENCHMARK_CONTAMINATION,
        folders["sf0.001"],
    )
