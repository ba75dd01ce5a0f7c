"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, table
from waybill.llm.decision_tree import Split, fit_tree
from waybill.llm.html_blocks import extract_text_blocks
from waybill.llm.labelled_pages import generate_labelled_pages
from waybill.llm.main_text import extract_main_text, train_block_classifier
from waybill.llm.queries import page_main_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, text STRING"
ARTICLE_PARAGRAPHS = [
    generate_text(1, 70),
    "Short one.",
    generate_text(2, 90),
    generate_text(3, 60),
]
ARTICLE_HTML = "".join(f"<p>{text}" for text in ARTICLE_PARAGRAPHS)
MENU_HTML = "<ul>" + "<li><a href='/x?a>b'>Section name</a>" * 5 + "</ul>"
MARKUP_FRAGMENTS = [
    *"<>'\"=",
    "</",
    "<p>",
    "</p>",
    "<a href=x>",
    "<br>",
    "<!--",
    "&#",
    "&amp;",
    "<li>",
    "<svg/>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(generate_labelled_pages(spark))


def extract_texts(spark, classifier, pages: list[str | None]) -> list[str]:
    df = table(
        spark,
        [(page_id, None, page, "old") for page_id, page in enumerate(pages)],
        PAGE_SCHEMA,
    )
    rows = sorted(extract_main_text(df, classifier).collect())
    assert all(
        row.n_chars == len(row.text) and row.blocks == row.page == "extra"
        for row in rows
    )
    return [row.text for row in rows]


def test_extracts_article_from_semantic_class_based_or_generic_markup(
    spark, classifier
):
    boilerplate = generate_text(9, 25)
    pages = [
        f"<header>Site</header><nav>{MENU_HTML}</nav><ARTICLE>{ARTICLE_HTML}<aside>{boilerplate}</aside><form><p>{boilerplate}</form>"
        f"<div class='comment-list'><p>{generate_text(8, 150)}</div></ARTICLE><footer>{boilerplate}</footer>",
        f"<body class=has-sidebar><div id=cookie-notice>{boilerplate}</div>"
        f"<div class='page with-sidebar'><div>{ARTICLE_HTML}</div>"
        f"<div class=sidebar>{generate_text(8, 80)}</div></div><div class=site-footer>{boilerplate}</div>",
        f"<div class=a1>{MENU_HTML}</div><div class=a2>{ARTICLE_HTML}</div>"
        f"<div class=a3>{MENU_HTML}</div><div class=a4>{boilerplate}</div>",
        f"<div>{MENU_HTML}</div><div>{''.join(f'<div>{text}</div>' for text in ARTICLE_PARAGRAPHS)}</div><div>{boilerplate}</div>",
        f"<main><div>{boilerplate}</div><article>{ARTICLE_HTML}</article><section><p>{boilerplate}<p>{boilerplate}</section></main>",
    ]
    assert extract_texts(spark, classifier, pages) == [
        "\n".join(ARTICLE_PARAGRAPHS)
    ] * len(pages)


def test_neighbouring_blocks_disambiguate_similar_blocks(spark, classifier):
    page = f"<p>{ARTICLE_PARAGRAPHS[0]}<h3>Part two</h3><p>{ARTICLE_PARAGRAPHS[2]}<h3>Read more</h3>{MENU_HTML}"
    assert extract_texts(spark, classifier, [page]) == [
        f"{ARTICLE_PARAGRAPHS[0]}\nPart two\n{ARTICLE_PARAGRAPHS[2]}"
    ]


def test_handles_edge_case_pages(spark, classifier):
    long_text = generate_text(1, 200_000)
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "<article><p>a&amp;b &lt;p&gt;\n\t c<b>d</b><br>&#x1F600;": "a&b <p> cd 😀",
        "<article><p>yes<!-- <p>no --><script>'</p>no'</script><style>p{}</style>": "yes",
        "<article><p>1 < 2 <span hidden>no</span></i></div>too<p>next <a href='cut": "1 < 2\ntoo\nnext",
        "<article>" + "<div>" * 20_000 + long_text: long_text,
    }
    assert (
        extract_texts(spark, classifier, [*expected, *expected])
        == [*expected.values()] * 2
    )
    assert extract_texts(spark, classifier, []) == []


def test_classifier_is_accurate_on_held_out_pages(spark, classifier):
    rows = extract_main_text(
        generate_labelled_pages(spark, per_layout=8, seed=1), classifier
    ).collect()
    word_sets = [(set(row.text.split()), set(row.main_text.split())) for row in rows]
    n_correct = sum(len(actual & expected) for actual, expected in word_sets)
    assert n_correct > 0.97 * sum(
        len(actual | expected) for actual, expected in word_sets
    )


def test_query_extracts_article_text_from_each_page(spark, folders):
    actual = {
        row.page_id: row.text
        for row in page_main_text(spark, folders["sf0.01"]).collect()
    }
    for page in pq.read_table(f"{folders['sf0.01']}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]] == "\n".join(filter(None, blocks))


def test_tree_splits_on_informative_feature():
    features = {"noise": np.arange(40) % 2, "words": np.arange(40)}
    assert fit_tree(features, features["words"] > 14) == Split(
        "words", 14.5, False, True
    )
    assert fit_tree({"words": np.zeros(0)}, np.zeros(0, bool)) is False


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)))
def test_any_text_parses_into_trimmed_blocks(parts):
    for text, n_words, link_density, *_ in extract_text_blocks("".join(parts)):
        assert text == " ".join(text.split()) and n_words > 0 and 0 <= link_density <= 1
