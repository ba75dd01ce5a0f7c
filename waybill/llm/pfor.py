"""Vectorized patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers.

Each block stores 128 values as deltas from the block minimum. All numbers are little-endian::

    header       minimum (4 bytes), width, number of exceptions, bytes per exception (1 byte each)
    packed       the low ``width`` bits of every delta, least significant bit first
    exceptions   for each delta wider than ``width``, its index in the block (1 byte) and its high bits
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waybill.llm.batches import sizes_to_offsets, expand_run_lengths

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as PFOR blocks and return the encoded bytes and each block's size in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. A partial final
    block is padded with its last value.
    """
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), "edge").reshape(
        -1, BLOCK_VALUES
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1] - minimum
    )
    deltas = blocks - minimum[:, None]
    high_bits = deltas >> width.astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(high_bits != 0)
    exception_counts = np.bincount(
        exception_indices // BLOCK_VALUES, minlength=len(blocks)
    )
    exception_bytes = 1 + (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8

    header = np.rec.fromarrays(
        [minimum, width, exception_counts, exception_bytes], dtype=_HEADER_DTYPE
    )
    sizes = (
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * width
        + exception_counts * exception_bytes
    )
    data = np.empty(sizes.sum(), np.uint8)
    starts = sizes_to_offsets(sizes)[:-1]
    _sliding_byte_view(data, _HEADER_DTYPE.itemsize)[starts] = np.frombuffer(
        header, np.uint8
    ).reshape(len(blocks), -1)
    for bits, indices in _group_indices_by_size(width):
        _sliding_byte_view(data, _BYTES_PER_BIT * bits)[
            starts[indices] + _HEADER_DTYPE.itemsize
        ] = _pack(deltas[indices], bits)
    entries = (
        (
            high_bits.ravel()[exception_indices].astype("<i8") << 8
            | exception_indices % BLOCK_VALUES
        )
        .view(np.uint8)
        .reshape(-1, 8)
    )
    _, offsets, lengths = _locate_exceptions(header, starts)
    for length, indices in _group_indices_by_size(lengths):
        _sliding_byte_view(data, length)[offsets[indices]] = entries[indices, :length]
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    header = (
        _sliding_byte_view(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    values = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for bits, indices in _group_indices_by_size(header["width"]):
        values[indices] = _unpack(
            _sliding_byte_view(data, _BYTES_PER_BIT * bits)[
                starts[indices] + _HEADER_DTYPE.itemsize
            ],
            bits,
        )
    block_ids, offsets, lengths = _locate_exceptions(header, starts)
    entries = np.zeros(len(block_ids), "<i8")
    for length, indices in _group_indices_by_size(lengths):
        entries.view(np.uint8).reshape(-1, 8)[indices, :length] = _sliding_byte_view(
            data, length
        )[offsets[indices]]
    values[block_ids, entries & 0xFF] |= (
        entries >> 8 << header["width"][block_ids]
    ).astype(np.uint32)
    values += header["minimum"][:, None]
    return values.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_byte_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding window view of ``length`` bytes at every offset."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _group_indices_by_size(sizes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return a (size, indices) pair for each distinct nonzero size."""
    return [
        (size, np.flatnonzero(sizes == size))
        for size in np.flatnonzero(np.bincount(sizes)).tolist()
        if size
    ]


def _locate_exceptions(
    header: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, byte offset and byte length of every exception."""
    block_ids, entry_indices = expand_run_lengths(header["exceptions"])
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * header["width"].astype(np.int64)
    )
    lengths = header["exception_bytes"][block_ids]
    return block_ids, section_starts[block_ids] + entry_indices * lengths, lengths


def _pack(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack ``blocks`` at ``bits`` bits per value.

    Each group of 32 values fills exactly ``bits`` words, so one shift positions the same lane in every group.
    """
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32((1 << bits) - 1)
    words = np.zeros((bits, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 32)
        words[word] |= values << shift
        if shift + bits > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.flatten().view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, bits).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * bits, 32)
        lanes[lane] = words[word] >> shift
        if shift + bits > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & np.uint32((1 << bits) - 1)).T.reshape(len(packed), -1)
