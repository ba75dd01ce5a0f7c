"""Extract main text from HTML with a decision tree on shallow block features (based on Kohlschuetter et al., 2010)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from waybill.llm.batches import text_bytes, text_or_empty
from waybill.llm.decision_tree import Tree, predict, fit_tree
from waybill.llm.html_blocks import BLOCK_FIELDS, extract_text_blocks

_OWN_FEATURES = "words link_density container_share with_title is_heading is_paragraph is_furniture article".split()
_NEIGHBOUR_FEATURES = ("words", "link_density")


def train_block_classifier(
    labelled_pages: DataFrame, max_blocks: int = 100_000
) -> Tree:
    """Train a main-text block classifier on pages with ``html`` and ``main_text`` columns.

    A block is a positive example if its words occur consecutively in the main text. The tree is fitted to at
    most ``max_blocks`` blocks, sampled by hash. Nulls are treated as empty strings. With no training
    examples, the classifier rejects every block.
    """
    main_text = concat(
        lit(" "), regexp_replace(text_or_empty("main_text"), r"(?U)\s+", " "), lit(" ")
    )

    def build_example(block: Column, index: Column) -> Column:
        is_main = col("main_text").contains(concat(lit(" "), block["text"], lit(" ")))
        features = (
            value.alias(name)
            for name, value in _build_block_features(block, index).items()
        )
        return struct(is_main.alias("is_main"), *features)

    parsed = labelled_pages.select(
        _parse_html_blocks().alias("blocks"), main_text.alias("main_text")
    )
    examples = parsed.select(inline(transform("blocks", build_example)))
    table = examples.orderBy(xxhash64(*examples.columns)).limit(max_blocks).toArrow()
    features = {name: table[name].to_numpy() for name in table.column_names}
    labels = features.pop("is_main")
    return fit_tree(features, labels)


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Replace the ``html`` column with ``text``, the blocks accepted by ``classifier``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. This is a narrow transformation and requires no shuffle.

    Null pages, empty pages and pages without main text produce an empty string. There is no limit on page
    length or nesting depth. Duplicate rows are preserved. Other columns pass through, including nulls, but
    existing ``text`` and ``n_chars`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    passthrough = pages.drop("html", "text", "n_chars")
    parsed = pages.select(
        struct(passthrough["*"]).alias("page"), _parse_html_blocks().alias("blocks")
    )
    main_blocks = F.filter(
        "blocks",
        lambda block, index: predict(classifier, _build_block_features(block, index)),
    )
    extracted = parsed.select(
        "page", array_join(main_blocks["text"], "\n").alias("text")
    )
    return extracted.select(
        "page.*", "text", length("text").cast("long").alias("n_chars")
    )


def _parse_html_blocks() -> Column:
    spark_type = DataType.fromDDL(f"ARRAY<STRUCT<{BLOCK_FIELDS}>>")
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def parse_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_text_blocks(page.as_py().decode(errors="replace"))
                for page in pages
            ],
            arrow_type,
        )

    return parse_blocks(text_bytes("html"))


def _build_block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build the features for one element of the ``blocks`` array. Features of a missing neighbour default to 0."""
    features = {name: block[name] for name in _OWN_FEATURES}
    for prefix, offset in (("previous", -1), ("next", 1)):
        neighbour = get("blocks", index + offset)
        features |= {
            f"{prefix}_{name}": coalesce(neighbour[name], lit(0))
            for name in _NEIGHBOUR_FEATURES
        }
    return features
