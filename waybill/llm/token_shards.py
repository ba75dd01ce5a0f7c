"""Read and write a tokenized corpus as binary shards of patched frame-of-reference (PFOR) blocks.

A dataset is a directory of shard files and a Parquet ``manifest`` that lists them in order. Each shard holds
complete documents, with their token ids stored contiguously. All numbers are little-endian::

    blocks       see :mod:`waybill.llm.pfor`
    block index  the offset of each block, then the end offset of the last (8 bytes each)
    documents    for each: id (8 bytes), null id flag (1 byte), token count (8 bytes)
    trailer      number of blocks, number of documents (8 bytes each), ``WBPFOR01``

Each task attempt writes its own files, and the manifest lists only those from attempts that Spark accepted.
Executor loss and speculative execution therefore cannot corrupt a dataset.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from waybill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_by_size,
    text_bytes,
    split_text_batches,
)
from waybill.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from waybill.llm.tokenizing import TextEncoder, select_encoder
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.staging import stage_and_count
from waybill.sources.folders import Folder

MAGIC = b"WBPFOR01"

_TRAILER_FORMAT = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_SHARD_SCHEMA = (
    "task BIGINT, number BIGINT, file STRING, n_documents BIGINT, n_tokens BIGINT"
)
_MANIFEST_SCHEMA = "file STRING, n_documents BIGINT, n_tokens BIGINT, start BIGINT"

_ENCODE_BYTES = 3 << 20
_DECODE_TOKENS = 1 << 19


def write_token_shards(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int = 0,
    order: Sequence[str | Column] = ("doc_id",),
    shard_tokens: int = 1 << 27,
    percentile: float = 90,
) -> None:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``end_id`` to each and write them sorted by ``order``.

    ``location`` must not exist yet, and must be on a file system that PyArrow can access from every executor.
    A shard is closed once it reaches ``shard_tokens``. Each block's bit width fits ``percentile`` percent of its ids.

    A null or empty text produces only ``end_id``, and long texts are never truncated. Null document ids sort
    first and stay null. Duplicate rows are all written; ties in ``order`` are broken by a hash of the
    text. Other columns are ignored, and empty input gives an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if folder.exists():
        raise FileExistsError(f"{location} already exists")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    folder.create()
    uri = folder.uri
    encoder_factory = select_encoder(tokenizer_json.value)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        task, (fs, path) = TaskContext.get(), FileSystem.from_uri(uri)
        chunks = _encode_batches(batches, encoder_factory(tokenizer_json.value), end_id)
        for index, first_chunk in enumerate(chunks):
            name = (
                f"shard-{task.partitionId():06}-{index:04}-{task.taskAttemptId()}.pfor"
            )
            with fs.open_output_stream(f"{path}/{name}") as stream:
                counts = _write_shard(
                    stream, chain([first_chunk], chunks), shard_tokens, percentile
                )
            yield pa.RecordBatch.from_pylist(
                [{"task": task.partitionId(), "number": index, "file": name, **counts}]
            )

    sort_key = F.struct(*order, xxhash64("text")).alias("place")
    keyed = documents.select(
        col("doc_id").cast("long"), text_bytes(make_valid_utf8("text")), sort_key
    )
    ordered = (
        keyed.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    )
    shards, n_shards = stage_and_count(
        ordered.mapInArrow(write_partition, _SHARD_SCHEMA).withColumn("whole", lit(0))
    )
    ends = (
        build_ordered_groups(shards, ["whole"], ["task", "number"], n_shards)
        .forward(end=running_sum("n_tokens"))
        .rows
    )
    ends.selectExpr(
        "file", "n_documents", "n_tokens", "end - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents of a dataset, using one task per shard.

    Returns ``doc_id``, ``start`` (the document's token offset in the dataset), ``n_tokens`` (including the end
    token) and ``ids``, packed as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, location)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    uri = folder.uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from ShardReader(file).documents(shard["start"])

    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


class ShardReader:
    """Random-access reader for an open shard file. Uses the block index to decode only the blocks it needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("this is not a whole token shard")
        n_blocks, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_bytes = 8 * (n_blocks + 1)
        table_bytes = _DOCUMENT_DTYPE.itemsize * n_documents
        self._file = file
        self._table = np.frombuffer(
            file.read_at(table_bytes, trailer_offset - table_bytes), _DOCUMENT_DTYPE
        )
        self._index = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - table_bytes - index_bytes), "<i8"
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids at positions ``[start, stop)``. Requires ``start < stop``."""
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        offsets = self._index[first_block : (stop - 1) // BLOCK_VALUES + 2]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[
            offset_in_block : offset_in_block + stop - start
        ]

    def documents(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        """Yield batches of :func:`read_token_shards` rows for a shard that begins at token offset ``shard_start``."""
        doc_offsets = sizes_to_offsets(self._table["n_tokens"])
        for row_slice in chunk_by_size(self._table["n_tokens"], _DECODE_TOKENS):
            table = self._table[row_slice]
            offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        table["doc_id"].copy(), mask=table["is_null"].copy()
                    ),
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        self.ids(offsets[0], offsets[-1]), 4 * (offsets - offsets[0])
                    ),
                }
            )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encode: TextEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document table entries and their token ids, encoding a few megabytes of text at a time."""
    for batch in split_text_batches(batches, _ENCODE_BYTES):
        ids, sizes = encode(batch["text"].to_pylist())
        doc_ids = batch["doc_id"]
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            sizes + 1,
        ]
        yield np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE), np.insert(
            ids, np.cumsum(sizes), end_id
        )


def _write_shard(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    shard_tokens: int,
    percentile: float,
) -> dict[str, int]:
    """Write chunks until the shard is full, leaving the rest in the iterator."""
    tables = []
    block_sizes = []
    n_tokens = 0
    buffer = np.zeros(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = encode_blocks(ids, percentile)
        stream.write(data)
        block_sizes.append(sizes)

    for table, ids in chunks:
        tables.append(table)
        n_tokens += len(ids)
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % BLOCK_VALUES]
        )
        write_blocks(full_blocks)
        if n_tokens >= shard_tokens:
            break
    write_blocks(buffer)
    index = sizes_to_offsets(np.concatenate(block_sizes)).astype("<i8")
    n_documents = sum(map(len, tables))
    stream.write(b"".join(part.tobytes() for part in (index, *tables)))
    stream.write(struct.pack(_TRAILER_FORMAT, len(index) - 1, n_documents, MAGIC))
    return {"n_documents": n_documents, "n_tokens": n_tokens}
