"""Write and read the token ids of a corpus, compressed and in document order.

A token directory contains two Parquet tables, so that Spark can commit, split and read it on any
file system:

``frames``
    One row per group of consecutive whole documents: ``blocks``, the range-coded ids (see
    :mod:`linkcorpus.llm.range_coder`); ``doc_ids`` and ``lengths``, which index them; and
    ``shard`` and ``start``, the frame's token offset within its shard. Files sort by shard.
``shards``
    ``shard`` and ``shard_start``, the number of tokens in all earlier shards. This table is
    written last, so its presence marks the directory as complete.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkcorpus.llm.arrays import Ragged, mark_run_starts
from linkcorpus.llm.range_coder import CorruptBlockError, decode_block, encode_block
from linkcorpus.llm.tasks import CHUNK_SIZE, iter_chunks, map_batches
from linkcorpus.llm.token_ids import encode_texts
from linkcorpus.runtime.sizes import get_shuffle_partitions

_FRAMES_SCHEMA = "shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
_SHARDS_SCHEMA = "shard int, shard_start bigint"

_FRAMES_PER_FILE = 32
_TEXT_CHUNK_BYTES = 512 << 10


def _build_frame(
    shard: int, start: int, doc_ids: list[int | None], ids: Ragged, block_ids: int
) -> pa.RecordBatch:
    blocks = np.array_split(ids.values, max(len(ids.values) // block_ids, 1))
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "start": [start],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [ids.lengths],
            "blocks": [[encode_block(block) for block in blocks]],
        }
    )


def _write_frames(
    tokenizer_file: str, end_id: int, block_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize the sorted documents of one shard and yield them as compressed frames."""
    doc_ids = []
    buffer = []
    start = 0
    buffered_tokens = 0
    for batch in iter_chunks(batches, size=min(_TEXT_CHUNK_BYTES, block_ids)):
        shard = batch["shard"][0].as_py()
        ids = encode_texts(batch["text"], tokenizer_file)
        buffer.append(
            Ragged.from_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
        )
        doc_ids += batch["doc_id"].to_pylist()
        buffered_tokens += len(buffer[-1].values)
        if buffered_tokens >= block_ids:
            yield _build_frame(
                shard, start, doc_ids, Ragged.concatenate(buffer), block_ids
            )
            doc_ids = []
            buffer = []
            start = start + buffered_tokens
            buffered_tokens = 0
    if buffer:
        yield _build_frame(shard, start, doc_ids, Ragged.concatenate(buffer), block_ids)


def _partition_into_shards(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id, one shard per shuffle partition, with null ids in the last.

    Calling ``repartitionByRange`` on the full rows would re-read all texts just to sample the ids.
    """
    num_shards = get_shuffle_partitions(docs.sparkSession)
    id_ranges = docs.select("doc_id").dropna().repartitionByRange(num_shards, "doc_id")
    bounds = sorted(
        max_id
        for _, max_id in id_ranges.groupBy(F.spark_partition_id()).max().collect()
    )
    docs = docs.withColumn(
        "bounds", F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    )
    # Binary search for the number of bounds below the id.
    steps = ", ".join(str(1 << bit) for bit in reversed(range(num_shards.bit_length())))
    step_expr = "IF(get(bounds, n + step - 1) < doc_id, n + step, n)"
    search_expr = f"aggregate(array({steps}), 0, (n, step) -> {step_expr})"
    shard = F.expr(f"IF(doc_id IS NULL, {num_shards - 1}, {search_expr})")
    return (
        docs.withColumn("shard", shard)
        .drop("bounds")
        .repartitionById(num_shards, "shard")
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids by ascending ``doc_id``.

    The ids match those of the ``tokenizers`` library without added special tokens; executors must
    be able to open ``tokenizer_file``. Ids are compressed in blocks of at most ``2 * block_ids``.
    ``path`` must not exist yet.

    A null or empty text is encoded as just ``end_id``. Every row is written: rows with the same
    ``doc_id`` are ordered by text, and null ids come last. Other columns are ignored.
    """
    spark = docs.sparkSession
    sharded_docs = _partition_into_shards(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    sorted_docs = sharded_docs.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
    frames = map_batches(
        sorted_docs,
        partial(_write_frames, tokenizer_file, end_id, block_ids),
        _FRAMES_SCHEMA,
    )
    writer = frames.write.options(
        maxRecordsPerFile=_FRAMES_PER_FILE, compression="none"
    )
    writer.option("parquet.enable.dictionary", False).parquet(f"{path}/frames")

    shard_sizes = (
        spark.read.schema(_FRAMES_SCHEMA)
        .parquet(f"{path}/frames")
        .groupBy("shard")
        .agg(
            F.expr(
                "sum(aggregate(lengths, 0L, (total, length) -> total + length)) AS size"
            )
        )
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def _read_frames(
    present: Callable[[Ragged], pa.Array], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame_start, doc_ids, lengths, blocks in zip(*batch.columns):
            values = np.concatenate(
                [decode_block(block.as_py()) for block in blocks.values]
            )
            ids = Ragged.from_lengths(values, lengths.values.to_numpy())
            if ids.offsets[-1] != len(values):
                raise CorruptBlockError("the blocks of a frame do not match its index")
            bounds = [
                *np.flatnonzero(mark_run_starts(ids.offsets[:-1] // CHUNK_SIZE)),
                len(ids),
            ]
            for start, stop in zip(bounds, bounds[1:]):
                chunk = ids.part(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[start:stop],
                        "start": frame_start.as_py() + ids.offsets[start:stop],
                        "n_tokens": chunk.lengths,
                        "ids": present(chunk),
                    }
                )


def read_token_files(
    spark: SparkSession,
    path: str,
    present: Callable[[Ragged], pa.Array] = Ragged.to_lists,
    data_type: str = "array<int>",
) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the number of tokens in all earlier documents. Each block is verified against its
    checksum, and a corrupt block fails the job. To reduce the size of the task output, pass a
    ``present`` function that maps rows of ids to values of ``data_type``.
    """
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{path}/frames")
    # Safe to broadcast: the table has one small row per write task.
    shards = F.broadcast(spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"))
    frames_with_offsets = frames.join(shards, "shard").selectExpr(
        "shard_start + start AS start", "doc_ids", "lengths", "blocks"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {data_type}"
    return map_batches(frames_with_offsets, partial(_read_frames, present), schema)
