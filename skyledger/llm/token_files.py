"""Store a corpus as binary files of token ids, packed in patched frame-of-reference (PFOR) blocks.

Each range of document ids becomes one file, and a Parquet manifest lists the files in order. Files
are written as a stream with their indexes at the end, allowing random access to any token range:

    blocks          see `pfor`
    block index     start offset of each block, then the end offset of the last (8 bytes each)
    document index  token offset of each document, then the total token count (8 bytes each)
    document ids    8 bytes each, followed by a null mask of one byte each (1 = null)
    trailer         block index offset, block count, document count and magic bytes
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from skyledger.llm import pfor
from skyledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    slice_texts,
)
from skyledger.llm.tokenizing import TextEncoder
from skyledger.llm.workers import WorkerBroadcast, limit_batch_bytes
from skyledger.storage import qualify_path, list_names, make_folder, materialize

_MAGIC = b"SKYPFOR1"
_TRAILER_FORMAT = "<qqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_FILE_STATS_SCHEMA = "file string, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, start long"

_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 19


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new folder in `doc_id` order.

    A null or empty text produces only `end_id`, and texts are never truncated. All rows are
    written, including duplicates: null ids sort last, and ties on id are broken by a hash of the
    text. An empty table produces an empty manifest. Extra columns are ignored regardless of name.
    Each block is packed at the bit width that fits `percentile` percent of its values.

    The folder must be on a file system that PyArrow can access from the executors. Files are
    renamed into place once complete and task retries are idempotent, so the write tolerates
    executor loss. The manifest is written last.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = make_folder(spark, folder)
    limit_batch_bytes(spark)
    encoder = WorkerBroadcast(spark, TextEncoder(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.pfor"
        with _atomic_write(folder, file_name) as stream:
            writer = _TokenFileWriter(stream, percentile)
            for batch in chain([first_batch], batches):
                for chunk in slice_texts(batch["text"], _TEXT_BYTES_PER_BATCH):
                    token_ids, offsets = encoder.value.encode(batch["text"][chunk])
                    token_ids = np.insert(token_ids, offsets[1:], end_id)
                    writer.add(batch["doc_id"][chunk], token_ids, np.diff(offsets) + 1)
                    pa.default_memory_pool().release_unused()
            num_docs, num_tokens = writer.finish()
        yield pa.record_batch(
            {"file": [file_name], "n_documents": [num_docs], "n_tokens": [num_tokens]}
        )

    # Duplicate rows are interchangeable, so sorting by `origin` lets them be split across files.
    sort_keys = asc_nulls_last("doc_id"), "tie_break", "origin"
    file_stats = materialize(
        docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("tie_break")
        )
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    # An unpartitioned window is safe here: there is only one row per written partition.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = file_stats.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_files))
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Return each document's `doc_id`, global token offset (`start`) and token `ids`.

    The ids are an array of longs or, if `packed`, a binary of little-endian 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_token_file(f"{folder}/{entry['file']}") as file:
                yield from _iter_document_batches(file, entry["start"], packed)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<long>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_files, schema)


def _iter_document_batches(
    file: "TokenFile", base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_by_weight(np.diff(file.offsets), _TOKENS_PER_BATCH):
        offsets = file.offsets[chunk.start : chunk.stop + 1]
        token_ids = _build_ids_column(
            file.tokens(offsets[0], offsets[-1]), offsets - offsets[0], packed
        )
        starts = base_offset + offsets[:-1]
        yield pa.record_batch(
            {"doc_id": file.doc_ids[chunk], "start": starts, "ids": token_ids}
        )


def _build_ids_column(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return to_list_array(offsets, token_ids.astype(np.int64))
    buffers = map(
        pa.py_buffer,
        [(4 * offsets).astype(np.int32), token_ids.astype("<u4", copy=False)],
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


class TokenFile:
    """Token file reader. Document `doc_ids[i]` spans tokens `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, source: pa.NativeFile):
        trailer_offset = source.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := source.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        index_offset, num_blocks, num_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_bytes = source.read_at(trailer_offset - index_offset, index_offset)
        index_values = np.frombuffer(index_bytes, "<i8", num_blocks + 2 * num_docs + 2)
        self._source = source
        self._blocks, self.offsets, doc_ids = np.split(
            index_values, [num_blocks + 1, num_blocks + num_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index_bytes, bool, offset=index_values.nbytes)
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in `[start, end)`, reading only the blocks that contain them."""
        first_block = start // pfor.BLOCK_SIZE
        block_offsets = self._blocks[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._source.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        skipped_tokens = first_block * pfor.BLOCK_SIZE
        return pfor.decode(data, block_offsets[:-1] - block_offsets[0])[
            start - skipped_tokens : end - skipped_tokens
        ]


@contextmanager
def open_token_file(location: str) -> Iterator[TokenFile]:
    """Open a token file for random access, e.g. from a training loop."""
    file_system, path = _resolve_filesystem(location)
    with file_system.open_input_file(path) as source:
        yield TokenFile(source)


class _TokenFileWriter:
    """Streams complete blocks to the output and keeps only the indexes in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes = []
        self._counts = []
        self._doc_ids = []
        self._is_null = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().copy())
        self._is_null.append(doc_ids.is_null().to_numpy(zero_copy_only=False))
        self._counts.append(token_counts)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the indexes, and return the document and token counts."""
        self._write_blocks(self._waiting)
        block_offsets = lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_offsets = lengths_to_offsets(np.concatenate(self._counts))
        self._stream.write(
            np.concatenate([block_offsets, doc_offsets, *self._doc_ids]).astype("<i8")
        )
        self._stream.write(np.concatenate(self._is_null).tobytes())
        num_docs = len(doc_offsets) - 1
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                block_offsets[-1],
                len(block_offsets) - 1,
                num_docs,
                _MAGIC,
            )
        )
        return num_docs, int(doc_offsets[-1])

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, sizes = pfor.encode(token_ids, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(sizes)


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop-style path or URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe="/:@")
    )
