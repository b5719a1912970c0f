"""Read and write a corpus as one Huffman-coded stream of token ids, sorted by ``doc_id``.

The output directory contains three Parquet tables, so Spark can commit them on any storage:

* ``code``: each ``id`` that occurs and the ``length`` of its canonical code, from global counts.
* ``frames``: batches of whole documents. ``bits`` holds the encoded ids, and ``checkpoints`` the bit
  offset of every ``block_ids``-th id, from which decoding can start. ``doc_ids`` and ``n_tokens``
  identify and delimit the documents. ``first`` is the frame's token offset within its ``shard``.
* ``shards``: the ``start`` offset of each ``shard`` in the stream. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from plangauge.llm.arrays import lengths_to_offsets, to_binary_array
from plangauge.llm.blocks import (
    PRECOMPRESSED_WRITE_OPTIONS,
    serialize_batch,
    store_and_release,
    deserialize_batch,
)
from plangauge.llm.documents import small_transfers, select_texts
from plangauge.llm.huffman import CanonicalCode, compute_code_lengths
from plangauge.llm.tokens import END_ID, ID_TYPE, map_token_ids
from plangauge.operators.joins import join_parents
from plangauge.runtime.shipping import ship_library
from plangauge.runtime.workspace import temporary_stages

MAX_CODE_BITS = 20
IDS_PER_BLOCK = 512

_CODE_SCHEMA = "id int, length int"
_SHARDS_SCHEMA = "shard int, start long"
_FRAMES_SCHEMA = (
    "shard int, first long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
    "block_ids int, checkpoints array<long>, bits binary"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = END_ID,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize every row as ``tokenize`` does and write the token ids to a new directory.

    Null and empty texts produce only ``eos_id``. Null document ids sort first, and ties are ordered
    by ``shard_documents``. Empty input produces files with no documents.
    """
    spark = documents.sparkSession
    with temporary_stages(spark):
        runs = _tokenize_runs(documents, tokenizer_path, eos_id)
        token_counts = (
            runs.select(inline("counts")).groupBy("id").agg(F.sum("count")).toArrow()
        )
        code = CanonicalCode(
            compute_code_lengths(_to_dense_array(token_counts), max_code_bits)
        )
        used_ids = np.flatnonzero(code.lengths).astype(np.int32)
        code_lengths = pa.table(
            {"id": used_ids, "length": code.lengths[used_ids].astype(np.int32)}
        )
        spark.createDataFrame(code_lengths).coalesce(1).write.parquet(f"{path}/code")

        encode = partial(_encode_frames, code=code, block_ids=block_ids)
        frames = runs.drop("counts").mapInArrow(encode, _FRAMES_SCHEMA)
        frames.write.options(**PRECOMPRESSED_WRITE_OPTIONS).parquet(f"{path}/frames")
        shard_sizes = runs.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
        shard_sizes.select("shard", start.alias("start")).write.parquet(
            f"{path}/shards"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and decoded ``ids``."""
    code = _read_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_rows(batches):
            ids = _decode_frame(frame, code, 0, frame["n_ids"].as_py())
            offsets = lengths_to_offsets(frame["n_tokens"].values.to_numpy())
            columns = {
                "doc_id": frame["doc_ids"].values,
                "start": frame["start"].as_py() + offsets[:-1],
                "n_tokens": frame["n_tokens"].values,
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_frames(spark, path).mapInArrow(decode, schema)


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read tokens in ``[start, end)`` as ``start, ids`` rows, decoding only overlapping blocks."""
    code = _read_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_rows(batches):
            frame_start = frame["start"].as_py()
            local_start = max(start - frame_start, 0)
            local_end = min(end - frame_start, frame["n_ids"].as_py())
            ids = _decode_frame(frame, code, local_start, local_end)
            yield pa.record_batch(
                {"start": [frame_start + local_start], "ids": [ids.tobytes()]}
            )

    frames = _read_frames(spark, path).filter(
        _build_range_filter(spark, path, max(start, 0), end)
    )
    overlapping_frames = frames.filter(
        f"greatest(start, {start}) < least(start + n_ids, {end})"
    )
    return overlapping_frames.mapInArrow(decode, "start long, ids binary")


def shard_documents(documents: DataFrame) -> DataFrame:
    """Range-partition and sort the texts by ``doc_id``, then by their signed XXH64 hash.

    Identical rows are interchangeable, so the input partition id is used to split them across shards.
    """
    tiebreakers = {"text_hash": xxhash64("text"), "reader": spark_partition_id()}
    shards = (
        select_texts(documents)
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
    )
    return shards.sortWithinPartitions("doc_id", "text_hash").drop(*tiebreakers)


def _tokenize_runs(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Tokenize the sorted corpus once and materialize unencoded frames with their token ``counts``."""

    def build_run(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> dict:
        counts = np.bincount(ids)
        used_ids = np.flatnonzero(counts)
        downcast_ids = ids.astype(np.min_scalar_type(len(counts)))
        return {
            "n_ids": [len(ids)],
            "doc_ids": _to_single_list_array(doc_ids),
            "n_tokens": _to_single_list_array(np.diff(offsets)),
            "ids": [serialize_batch(pa.record_batch({"id": downcast_ids}))],
            "counts": _to_single_list_array(
                pa.StructArray.from_arrays(
                    [used_ids, counts[used_ids]], ["id", "count"]
                )
            ),
        }

    schema = (
        "n_ids long, doc_ids array<long>, n_tokens array<long>, ids binary, "
        "counts array<struct<id: long, count: long>>"
    )
    runs = map_token_ids(
        shard_documents(documents), build_run, schema, tokenizer_path, eos_id
    ).withColumns({"shard": spark_partition_id(), "run": monotonically_increasing_id()})
    with small_transfers(documents.sparkSession):
        runs = store_and_release(runs)
    run_offset = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("run")) - col(
        "n_ids"
    )
    return join_parents(
        runs, store_and_release(runs.select("run", run_offset.alias("first"))), "run"
    )


def _encode_frames(
    batches: Iterator[pa.RecordBatch], code: CanonicalCode, block_ids: int
) -> Iterator[pa.RecordBatch]:
    for run in _iter_rows(batches):
        bits, checkpoints = code.encode(
            deserialize_batch(run["ids"].as_py())["id"].to_numpy(), block_ids
        )
        passthrough_columns = "shard", "first", "n_ids", "doc_ids", "n_tokens"
        frame = {
            **{name: pa.repeat(run[name], 1) for name in passthrough_columns},
            "block_ids": pa.array([block_ids], pa.int32()),
            "checkpoints": _to_single_list_array(checkpoints),
            "bits": [bits],
        }
        yield pa.record_batch(frame)


def _decode_frame(
    frame: dict[str, pa.Scalar], code: CanonicalCode, start: int, end: int
) -> np.ndarray:
    """Return a frame's token ids in ``[start, end)``, decoding only the overlapping blocks."""
    block_ids = frame["block_ids"].as_py()
    checkpoints = frame["checkpoints"].values.to_numpy()[
        start // block_ids : -(-end // block_ids)
    ]
    ids = code.decode(frame["bits"].as_py(), checkpoints, block_ids)
    return ids[start % block_ids :][: end - start].astype(ID_TYPE, copy=False)


def _read_code(spark: SparkSession, path: str) -> CanonicalCode:
    return CanonicalCode(
        _to_dense_array(
            spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
        )
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read the frames and add each one's global token offset as ``start``."""
    ship_library(spark)
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    return join_parents(frames, shards, "shard").withColumn(
        "start", expr("start + first")
    )


def _build_range_filter(spark: SparkSession, path: str, start: int, end: int) -> Column:
    """Build a frame filter for a range, comparing stored columns to literals for predicate pushdown."""
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    boundary_exprs = (
        f"max(struct(shard, start)) FILTER (WHERE start <= {offset})"
        for offset in (start, end - 1)
    )
    first_shard, last_shard = shards.selectExpr(*boundary_exprs).first()
    if first_shard is None or last_shard is None:
        return lit(False)
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    leading_frames = frames.filter(
        f"shard = {first_shard.shard} AND first <= {start - first_shard.start}"
    )
    (first_frame_offset,) = leading_frames.agg(F.max("first")).first()
    return expr(
        f"shard BETWEEN {first_shard.shard} AND {last_shard.shard}"
        f" AND (shard > {first_shard.shard} OR first >= {first_frame_offset})"
        f" AND (shard < {last_shard.shard} OR first < {end - last_shard.start})"
    )


def _to_dense_array(table: pa.Table) -> np.ndarray:
    """Convert an (id, value) table, bounded by the vocabulary size, to an array indexed by id."""
    ids, values = (column.to_numpy() for column in table.columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row] for name in batch.column_names}
