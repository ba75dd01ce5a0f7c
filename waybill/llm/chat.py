"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

A service that logs every request stores a new snapshot of a conversation each time it grows. Training on
every snapshot would overweight the early turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    get,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm.batches import text_or_empty
from waybill.llm.bitmaps import KeyBitmap
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.staging import with_column_evaluated_once, stage, stage_and_count

UNKNOWN_ROLE = "unknown"

# A conversation prefix is identified by its turn count and two independent rolling hashes.
_PREFIX_KEYS = ["n_turns", "first_hash", "second_hash"]
_TURN_KEYS = ["conv_id", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def head(self, role: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return concat(lit(self.opening), self._defused(role), lit(self.after_role))

    def body(self, text: Column) -> Column:
        """Render a turn's text and closing marker, which together form the training target."""
        return concat(self._defused(text), lit(self.closing))

    def _defused(self, value: Column) -> Column:
        """Escape markers in the content by inserting a space, so that they cannot open or close a turn."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                value = replace(value, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return value


def find_maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``copies`` for conversations that are not a proper prefix of another.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are compared
    by role and text, in turn order. Identical conversations are deduplicated to the lowest ID and counted in
    ``copies``. Only hashes are shuffled, and shared prefixes are deduplicated before the anti-join.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. Nulls default to an empty string for
    ``text``, ``unknown`` for ``role`` and -1 for ``turn``. Ties on turn number are broken by digest. Text is hashed
    in full regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    return _filter_maximal(_compute_prefix_hashes(_normalize_turns(conversations)))


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Render the conversations from :func:`find_maximal_conversations`, with the same null and duplicate handling.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``trained_spans``: the zero-based,
    half-open code point ranges written by the trained role. Each conversation is a single row (part 0)
    unless it has more than ``part_turns`` turns, regardless of their numbering. Longer conversations are split
    into parts that concatenate to the full text, so that no task has to hold an unbounded conversation.
    """
    turns = _normalize_turns(conversations)
    prefixes = _compute_prefix_hashes(turns).withColumn(
        "part", expr(f"(n_turns - 1) div {part_turns}")
    )
    part_keys = prefixes.filter(f"(n_turns - 1) % {part_turns} = 0").select(
        "conv_id", "part"
    )
    parts = part_keys.join(_filter_maximal(prefixes), "conv_id")
    turn_struct = struct(
        "turn",
        "digest",
        template.head(col("role")).alias("head"),
        template.body(col("text")).alias("body"),
        (col("role") == template.trained_role).alias("trained"),
    )
    grouped_turns = (
        _with_part(turns, prefixes)
        .join(parts, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "copies")
        .agg(sort_array(collect_set(turn_struct)).alias("pieces"))
    )
    rendered_turns = transform(
        "pieces",
        lambda turn: concat(turn["head"], turn["body"], lit(template.after_turn)),
    )
    return with_column_evaluated_once(
        grouped_turns, "starts", _starts(rendered_turns)
    ).select(
        "conv_id",
        "part",
        "n_turns",
        "copies",
        array_join(rendered_turns, "").alias("text"),
        _compute_trained_spans(),
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    normalized = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce("turn", lit(-1)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty(),
    )
    return normalized.withColumn(
        "digest", expr("left(sha2(concat(length(role), ':', role, text), 256), 32)")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute rolling prefix hashes for each distinct turn; ``whole`` flags the last turn of a conversation."""
    digests, turn_count = stage_and_count(turns.select(*_TURN_KEYS).distinct())
    hash_template = "CAST(xxhash64({}, n_turns, digest) AS DECIMAL(20, 0))"
    return stage(
        build_ordered_groups(digests, ["conv_id"], ["turn", "digest"], turn_count)
        .forward(n_turns=running_sum("1"))
        .forward(
            first_hash=running_sum(hash_template.format(1)),
            second_hash=running_sum(hash_template.format(2)),
        )
        .backward(remaining=running_sum("1"))
        .rows.selectExpr(*_TURN_KEYS, *_PREFIX_KEYS, "remaining = 1 AS whole")
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    grouped_by_hash = prefixes.filter("whole").groupBy(*_PREFIX_KEYS)
    deduplicated = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes = prefixes.filter("NOT whole").select(*_PREFIX_KEYS).distinct()
    return deduplicated.join(stage(proper_prefixes), _PREFIX_KEYS, "left_anti").select(
        "conv_id", "n_turns", "copies"
    )


def _with_part(turns: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add the ``part`` column to each turn, shuffling only the turns of multipart conversations."""
    overflow_turns = prefixes.filter("part > 0").select(*_TURN_KEYS, "part")
    conv_id_hash = xxhash64("conv_id")
    default_part = lit(0).cast("long")
    if not (multipart_count := prefixes.filter("whole AND part > 0").count()):
        return turns.withColumn("part", default_part)
    multipart_candidates, single_part_turns = KeyBitmap.of(
        overflow_turns, conv_id_hash, multipart_count
    ).split(turns, conv_id_hash)
    turns_with_part = multipart_candidates.join(
        overflow_turns, _TURN_KEYS, "left"
    ).unionByName(single_part_turns, allowMissingColumns=True)
    return turns_with_part.withColumn("part", coalesce("part", default_part))


def _starts(strings: Column) -> Column:
    """Return the start offset of each string in the concatenation of ``strings``, followed by the total length."""
    initial_offsets = array(lit(0)).cast("array<int>")
    return aggregate(
        strings,
        initial_offsets,
        lambda acc, text: array_append(acc, element_at(acc, -1) + length(text)),
    )


def _compute_trained_spans() -> Column:
    def build_span(turn: Column, index: Column) -> Column:
        start = get("starts", index) + length(turn["head"])
        return when(
            turn["trained"],
            struct(start.alias("start"), (start + length(turn["body"])).alias("end")),
        )

    return array_compact(transform("pieces", build_span)).alias("trained_spans")
