"""Pseudonymisation of personal data (PII) with realistic surrogates, mapped one-to-one across a corpus."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)

from waybill.llm.entities import GIVEN_NAME, PREFILTER_REGEX, find_mentions
from waybill.llm.surrogate_forms import (
    generate_candidate,
    build_given_name_surrogates,
    match_original_format,
)
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage, stage_and_count, stage_and_measure

# Each pair of consecutive bounds is the attempt range for one pass. Nearly all entities resolve on the first pass.
_ATTEMPT_BOUNDS = (0, 1, 9, 48, 160)

_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>"
_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]


def replace_personal_data(documents: DataFrame, secret: bytes) -> DataFrame:
    """Replace every entity in ``documents`` (``doc_id``, ``text``) with a surrogate derived from ``secret``.

    Entities are names, email addresses, phone, card, account and social security numbers, IP addresses and
    access tokens. A surrogate preserves the kind, script, gender, separators, letter case and checksum. All
    mentions of an entity get the same surrogate, regardless of formatting or document. Surrogates are unique
    and never match an entity in the corpus, except that given names are permuted among themselves.

    Only texts that contain an entity are shuffled. These texts and the mapping are staged under
    ``spark.checkpoint.dir``, which needs the same access restrictions as the input.

    Returns one row per input row: ``doc_id``, the rewritten ``text``, ``n_entities`` and ``entities``, which
    holds each surrogate's kind and span as zero-based code point offsets.

    Null texts and texts without entities are unchanged. Texts are scanned in full regardless of length. Duplicate
    rows and rows with null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    scanned = documents.select(
        "doc_id", "text", _extract_mentions(make_valid_utf8("text")).alias("mentions")
    )
    with_pii = stage(
        scanned.filter("size(mentions) > 0").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    refs = with_pii.select(
        "row",
        expr(
            "inline(array_distinct(transform(mentions, m -> struct(m.kind, m.value))))"
        ),
    )
    refs = refs.filter(col("kind") != GIVEN_NAME)
    entities, n_entities = stage_and_count(refs.select("kind", "value").distinct())
    surrogates_by_row = (
        join_skew_aware(
            refs,
            assign_surrogates(entities, secret),
            ["kind", "value"],
            "row",
            details_size=n_entities,
        )
        .groupBy("row")
        .agg(collect_list(struct("kind", "value", "surrogate")).alias("surrogates"))
    )
    rewritten = with_pii.join(surrogates_by_row, "row", "left").select(
        "doc_id", _rewrite_text(secret).alias("new")
    )
    unchanged = scanned.filter("size(mentions) = 0").select(
        "doc_id", "text", array().cast(_SPANS_SCHEMA)
    )
    combined = rewritten.select("doc_id", "new.*").union(unchanged)
    return combined.withColumn("n_entities", size("entities").cast("long"))


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Add a ``surrogate`` to distinct ``entities`` (``kind``, ``value``), avoiding existing values and surrogates.

    When candidates collide, the earliest attempt takes precedence, with ties broken by the smallest value.
    Unassigned entities retry with new candidates. The result depends only on the secret and the set of entities.
    """

    @arrow_udf("string")
    def generate_candidates_udf(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_candidate(secret, *row) for row in rows], pa.string())

    mapping = entities.select(
        "kind", "value", lit(None).cast("string").alias("surrogate")
    )
    for start, stop in pairwise(_ATTEMPT_BOUNDS):
        reserved_expr = "explode(array_compact(array(value, surrogate))) AS wanted"
        reserved = mapping.selectExpr("kind", reserved_expr, "-1 AS attempt", "value")
        candidates = (
            mapping.filter("surrogate IS NULL")
            .withColumn("attempt", explode(sequence(lit(start), lit(stop - 1))))
            .select(
                "kind",
                generate_candidates_udf("kind", "value", "attempt"),
                "attempt",
                "value",
            )
        )
        assigned = (
            reserved.union(candidates)
            .groupBy("kind", "wanted")
            .agg(F.min(struct("attempt", "value")).alias("winner"))
            .filter("winner.attempt >= 0")
            .groupBy("kind", "winner.value")
            .agg(min_by("wanted", "winner.attempt").alias("won"))
        )
        joined = mapping.join(assigned, ["kind", "value"], "left")
        updated = joined.selectExpr(
            "kind", "value", "coalesce(surrogate, won) AS surrogate"
        )
        mapping, metrics = stage_and_measure(
            updated, waiting=expr("count_if(surrogate IS NULL)")
        )
        if not metrics["waiting"]:
            return mapping
    raise RuntimeError(
        f"{metrics['waiting']} entities have no free surrogate: their kind has too few possible values"
    )


def _extract_mentions(text: Column) -> Column:
    @arrow_udf("ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING, value: STRING>>")
    def find_mentions_udf(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_REGEX).to_pylist()
        mentions = [
            find_mentions(text.as_py()) if is_match else []
            for text, is_match in zip(texts, prefilter_mask)
        ]
        return pa.array(
            mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
        )

    return find_mentions_udf(text)


def _rewrite_text(secret: bytes) -> Column:
    """Build the rewritten text and its entity spans from the ``text``, ``mentions`` and ``surrogates`` columns."""
    given_names = build_given_name_surrogates(secret)

    def rewrite_row(
        text: str, mentions: list[dict], surrogates: list[dict] | None
    ) -> tuple[str, list[tuple]]:
        lookup = {
            (entry["kind"], entry["value"]): entry["surrogate"]
            for entry in surrogates or ()
        }
        parts, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, value in (mention.values() for mention in mentions):
            replacement = match_original_format(
                text[start:end],
                kind,
                given_names[value] if kind == GIVEN_NAME else lookup[kind, value],
            )
            parts += [text[cursor:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        return "".join([*parts, text[cursor:]]), spans

    @arrow_udf(f"STRUCT<text: STRING, entities: {_SPANS_SCHEMA}>")
    def rewrite_udf(
        texts: pa.Array, mentions: pa.Array, surrogates: pa.Array
    ) -> pa.Array:
        rows = list(
            map(
                rewrite_row,
                texts.to_pylist(),
                mentions.to_pylist(),
                surrogates.to_pylist(),
            )
        )
        return pa.array(
            rows,
            pa.struct(
                [("text", pa.string()), ("entities", pa.list_(pa.struct(_SPAN_FIELDS)))]
            ),
        )

    return rewrite_udf(make_valid_utf8("text"), "mentions", "surrogates")
