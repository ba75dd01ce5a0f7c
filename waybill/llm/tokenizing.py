"""Batch tokenization using a tokenizer from the ``tokenizers`` library.

No special tokens are added, and special token strings in the input are encoded as ordinary text.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from waybill.llm.batches import MemoCache, to_binary_array, sizes_to_offsets

# Possible final bytes of a multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_LAST_BYTES = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)

_WORDS_PER_CALL = 32


def select_encoder(tokenizer_json: str) -> type[TextEncoder]:
    """Return the fastest encoder class that exactly reproduces the given tokenizer's output."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_byte_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", ()))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
    return WordwiseEncoder if is_plain_byte_bpe else TextEncoder


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. ``texts`` must be valid UTF-8."""
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


class WordwiseEncoder(TextEncoder):
    """Byte-level BPE encoder that splits texts at safe token boundaries and encodes each distinct piece once."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = MemoCache(pa.list_(pa.uint32()))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = _find_safe_token_boundaries(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids = self._pieces.get(
            to_binary_array(data, piece_offsets), self._encode_pieces
        )
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Batch pieces that cannot merge into shared tokenizer calls, then split the ids by token byte length."""
        piece_offsets = sizes_to_offsets(pc.binary_length(pieces).to_numpy())
        data = np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), np.uint8)
        is_batch_start = ~_find_safe_token_boundaries(data)[piece_offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = super().__call__(
            to_binary_array(data, piece_offsets[is_batch_start]).to_pylist()
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), piece_offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag interior offsets where a space or newline follows non-whitespace, or a comma or period follows a letter."""
    is_non_space = np.ones(256, bool)
    is_non_space[[*range(0x21), *_UNICODE_SPACE_LAST_BYTES]] = False
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    space_indices = np.flatnonzero((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    is_boundary[space_indices + 1] = is_non_space[prev_bytes[space_indices]]
    return is_boundary
