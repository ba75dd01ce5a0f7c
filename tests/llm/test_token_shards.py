from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, generate_text
from waybill.llm.batches import sizes_to_offsets
from waybill.llm.pfor import decode_blocks, encode_blocks
from waybill.llm.queries import pfor_token_shards, get_default_tokenizer
from waybill.llm.token_shards import ShardReader, read_token_shards, write_token_shards
from waybill.llm.tokenizing import TextEncoder, WordwiseEncoder, select_encoder

TEXT_FRAGMENTS = [*" \n\t.,'sa1é\xa0 \x85\x1f語", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode_batch_fast(
        [text or ""], add_special_tokens=False
    )[0].ids


@pytest.fixture(scope="module")
def wordwise():
    return WordwiseEncoder(Path(get_default_tokenizer()).read_text())


@settings(deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
)
def test_blocks_round_trip(size, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(size)
    values = rng.integers(
        0, 2 ** np.where(rng.random(size) < 0.05, outlier_bits, typical_bits)
    ).astype(np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:size].tolist()
        == values.tolist()
    )


def test_block_byte_layout():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[2] += 600
    header = (1000).to_bytes(4, "little") + bytes([1, 1, 3])
    exception = bytes([2]) + (300).to_bytes(2, "little")
    assert encode_blocks(values)[0].tobytes() == header + b"\xaa" * 16 + exception


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(wordwise, ids_of, texts):
    ids, sizes = wordwise([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == list(
        map(ids_of, texts)
    )


def test_selects_wordwise_encoder_only_for_plain_byte_level_tokenizer():
    assert select_encoder(Path(get_default_tokenizer()).read_text()) is WordwiseEncoder
    assert (
        select_encoder(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )
        is TextEncoder
    )


def test_edge_case_documents_round_trip_in_order_across_shards(spark, ids_of, tmp_path):
    long_text = " the" * 1_000_000
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, long_text),
        (2**40, generate_text(1, 300)),
    ]
    output_path = str(tmp_path / "tokens")
    write_token_shards(
        documents(spark, rows[::-1]),
        output_path,
        get_default_tokenizer(),
        end_id=7,
        shard_tokens=100,
    )
    actual = sorted(
        read_token_shards(spark, output_path).collect(), key=lambda row: row.start
    )

    expected = [
        (ids_of(" the") * 1_000_000 if text is long_text else ids_of(text)) + [7]
        for _, text in rows
    ]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    assert len(list(Path(output_path).glob("*.pfor"))) > 1
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), output_path, get_default_tokenizer())


def test_shard_reader_reads_range_and_rejects_truncated_shard(spark, ids_of, tmp_path):
    write_token_shards(
        documents(spark, [(1, generate_text(1, 400))]),
        str(tmp_path / "tokens"),
        get_default_tokenizer(),
    )
    (content,) = (file.read_bytes() for file in tmp_path.glob("tokens/*.pfor"))
    assert (
        ShardReader(pa.BufferReader(content)).ids(250, 513).tolist()
        == ids_of(generate_text(1, 400))[250:513]
    )
    with pytest.raises(ValueError, match="whole token shard"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path / "tokens"), get_default_tokenizer()
    )
    assert read_token_shards(spark, str(tmp_path / "tokens")).isEmpty()


def test_query_matches_reference_tokenizer(spark, folders, ids_of):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{folders['sf0.001']}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = np.array([*ids_of(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(pfor_token_shards(spark, folders["sf0.001"]).collect()) == expected
