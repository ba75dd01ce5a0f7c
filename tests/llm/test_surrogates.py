"""Tests for replacing PII with surrogates. All names, numbers, addresses and tokens are synthetic."""

from __future__ import annotations

import re

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, table
from waybill.llm.entities import (
    PREFILTER_REGEX,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from waybill.llm.names import GIVEN_NAMES
from waybill.llm.queries import personal_data_surrogates
from waybill.llm.surrogate_forms import generate_candidate
from waybill.llm.surrogates import assign_surrogates, replace_personal_data
from waybill.llm.tables import read_corpus_table

PII_EXAMPLES = {
    "Jo.Doe+7@mail.example.org": "email",
    "+1 (017) 555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "123-45-6789": "ssn",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
}

TEXT_FRAGMENTS = [
    *PII_EXAMPLES,
    "Mr. Li",
    "ANNA BERG",
    "1.2.3.4",
    "fe80::1",
    " ",
    ".",
    "x",
]

ROWS = [
    *enumerate(PII_EXAMPLES),
    (
        20,
        "Maria Lindqvist met Dr. Okafor. Ms. Lindqvist thanked OKAFOR, and Maria left.",
    ),
    (21, "Иван Петров и Ольга Петрова"),
    (
        22,
        "Write to JO.DOE+7@MAIL.EXAMPLE.ORG, call 017.555.7713 or ask John Lindqvist.",
    ),
    (23, 'token = "0123456789abcdef0123456789abcdef"'),
    (
        24,
        "Nothing here: version 2.0.1 of 2024-01-15, 1,250 items, 300.1.2.3 and the Apache License.",
    ),
    (25, None),
    (26, ""),
    (27, generate_text(1, 60_000) + " 192.0.2.17"),
    (None, "192.0.2.17"),
    (None, "192.0.2.17"),
]


@pytest.fixture(scope="module")
def replaced(spark):
    return replace_personal_data(documents(spark, ROWS), b"made-up key").collect()


@pytest.fixture(scope="module")
def texts(replaced):
    return {row.doc_id: row.text for row in replaced}


def shape(text: str) -> str:
    return re.sub(r"\w", "x", text)


def test_surrogates_preserve_entity_type_and_format(texts):
    for doc_id, (original, kind) in enumerate(PII_EXAMPLES.items()):
        assert texts[doc_id] != original and shape(texts[doc_id]) == shape(original)
        assert [mention[:3] for mention in find_mentions(texts[doc_id])] == [
            (0, len(original), kind)
        ]
    assert (
        luhn_remainder(texts[3].replace(" ", "")) == 0
        and iban_remainder(texts[5].replace(" ", "")) == 1
    )
    assert re.fullmatch(r'token = "(?!0123456789)[0-9a-f]{32}"', texts[23])


def test_name_surrogates_preserve_gender_script_and_coreference(texts):
    pattern = r"(\w+) (\w+) met Dr\. (\w+)\. Ms\. \2 thanked (\w+), and \1 left\."
    given_name, family_name, other_name, uppercase_name = re.fullmatch(
        pattern, texts[20]
    ).groups()
    assert (
        given_name in GIVEN_NAMES["LATIN", "female"]
        and uppercase_name == other_name.upper()
    )
    assert not {given_name, family_name, other_name} & {
        "Maria",
        "Lindqvist",
        "Okafor",
    } and texts[22].endswith(f" {family_name}.")

    male_name, stem, female_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ов и (\w+) \2ова", texts[21]
    ).groups()
    assert (
        male_name in GIVEN_NAMES["CYRILLIC", "male"]
        and female_name in GIVEN_NAMES["CYRILLIC", "female"]
        and stem != "Петр"
    )


def test_surrogates_are_consistent_across_formats_and_documents(texts):
    digits = re.findall(r"\d+", texts[1])[1:]
    assert texts[22].startswith(
        f"Write to {texts[0].upper()}, call {'.'.join(digits)} or ask"
    )
    assert (
        texts[27] == f"{generate_text(1, 60_000)} {texts[6]}"
        and texts[None] == texts[6]
    )


def test_preserves_row_count_and_leaves_clean_rows_unchanged(replaced, texts):
    assert len(replaced) == len(ROWS)
    assert all(texts[doc_id] == dict(ROWS)[doc_id] for doc_id in (24, 25, 26))
    (names_row,) = (row for row in replaced if row.doc_id == 20)
    assert names_row.n_entities == 6 and all(
        names_row.text[start:end].isalpha() for start, end, _ in names_row.entities
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    values = [consonant + vowel for consonant in "bcdfghjklmnp" for vowel in "aeiou"]
    entities_df = table(
        spark, [("family_name", value) for value in values], "kind STRING, value STRING"
    )
    surrogates = [
        row.surrogate
        for row in assign_surrogates(entities_df, b"made-up key").collect()
    ]
    assert len(set(surrogates) - set(values)) == len(values)


def test_candidates_are_deterministic_and_depend_on_key():
    first, with_same_key, with_other_key = (
        generate_candidate(key, "email", "someone@example.org", 0)
        for key in (b"a", b"a", b"b")
    )
    assert first == with_same_key != with_other_key


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), b"made-up key").isEmpty()


def test_query_replaces_all_pii_addresses_and_numbers(spark, folders):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    tables_dir = folders["sf0.001"]
    before, after = (
        {
            value
            for row in df.collect()
            for value in pii_pattern.findall(row.text.lower())
        }
        for df in (
            read_corpus_table(spark, tables_dir, "documents"),
            personal_data_surrogates(spark, tables_dir),
        )
    )
    assert len(before) == len(after) > 0 and not before & after


@settings(deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)))
def test_prefilter_has_no_false_negatives(parts):
    text = "".join(parts)
    assert (
        not find_mentions(text)
        or pc.match_substring_regex(text, PREFILTER_REGEX).as_py()
    )
