"""Store a corpus in blocks of a few megabytes and process it one block at a time.

Operators with roughly one key per word pre-aggregate within each block. The ``cells`` module then
aggregates or joins those keys across the corpus, and ``map_blocks`` passes the responses back to
the originating block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, shiftright

from plangauge.llm.arrays import from_binary_array
from plangauge.llm.documents import map_batches
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize, releasing_shuffles

# Parquet options for KB- to MB-sized rows: small row groups, no dictionary encoding.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
PRECOMPRESSED_WRITE_OPTIONS = {**LARGE_ROW_WRITE_OPTIONS, "compression": "uncompressed"}

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_NUMBERS_PER_TASK_BITS = 33

Columns = dict[str, object]


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(frozen: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(frozen, options=options).read_next_batch()


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays, which may differ in length, to one compressed binary value.

    Bytes are first grouped by significance (byte shuffling), so that small or ascending numbers
    compress well.
    """
    planes = {
        name: [_transpose_bytes(array, len(array), array.itemsize)]
        for name, array in arrays.items()
    }
    return serialize_batch(pa.record_batch(planes))


def deserialize_arrays(frozen: bytes) -> dict[str, np.ndarray]:
    """Deserialize arrays written by ``serialize_arrays``."""
    batch = deserialize_batch(frozen)
    planes = {name: batch[name].flatten().to_numpy() for name in batch.column_names}
    return {
        name: _transpose_bytes(array, array.itemsize, len(array))
        for name, array in planes.items()
    }


def store_blocks(
    texts: DataFrame,
    block_bytes: int,
    encode_block: Callable[[pa.RecordBatch], Columns] = lambda batch: {
        "documents": serialize_batch(batch)
    },
    schema: str = "documents binary",
) -> DataFrame:
    """Materialize one row per block, with a ``block`` ID and the columns from ``encode_block``.

    By default, each row holds the block's serialized documents.
    """

    def to_block_row(batch: pa.RecordBatch) -> Columns:
        return {name: [value] for name, value in encode_block(batch).items()}

    blocks = map_batches(texts, to_block_row, schema, block_bytes)
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    return materialize(blocks_with_id, PRECOMPRESSED_WRITE_OPTIONS)


def store_and_release(rows: DataFrame) -> DataFrame:
    """Materialize rows of packed vectors in the shared directory and release upstream shuffles."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, LARGE_ROW_WRITE_OPTIONS)


def map_blocks(
    blocks: DataFrame,
    work: Callable[..., Columns],
    schema: str,
    answers: Sequence[DataFrame] = (),
) -> DataFrame:
    """Call ``work(block, *values)`` on each block row, with one array per DataFrame in ``answers``.

    Blocks are partitioned by the ``store_blocks`` task that created them, so tasks are as balanced
    and bounded in size as the input splits. Hash partitioning so few, large rows would cause skew.
    """

    def process_batches(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield pa.record_batch(work(batch[i : i + 1].to_pylist()[0]))

    def process_cogroup(block: pa.Table, cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("bucket")
        masks = (
            cells["question"].to_numpy() == request_id
            for request_id in range(n_requests)
        )
        values = (
            from_binary_array(cells["values"].filter(mask), np.int64)[0]
            for mask in masks
        )
        return pa.table(work(block.to_pylist()[0], *values))

    n_requests = len(answers)
    if not n_requests:
        return blocks.mapInArrow(process_batches, schema)
    responses = union_by_name(
        [cells.withColumn("question", lit(i)) for i, cells in enumerate(answers)]
    )
    partition_id = shiftright("block", _NUMBERS_PER_TASK_BITS).cast("int")
    n_partitions = (blocks.agg(F.max(partition_id)).first()[0] or 0) + 1
    grouped_blocks, grouped_responses = (
        df.withColumn("maker", partition_id)
        .repartitionById(n_partitions, "maker")
        .groupBy("maker", "block")
        for df in (blocks, responses)
    )
    return grouped_blocks.cogroup(grouped_responses).applyInArrow(
        process_cogroup, schema
    )


def _transpose_bytes(values: np.ndarray, rows: int, columns: int) -> np.ndarray:
    byte_matrix = np.ascontiguousarray(values).view(np.uint8).reshape(rows, columns)
    return byte_matrix.T.flatten().view(values.dtype)
