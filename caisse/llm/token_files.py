"""Token ids as ORC files for training readers.

Documents are written in ascending ``doc_id`` order over range-partitioned
files.  ORC stores the ids with its run-length integer encoding and keeps
minimum, maximum and a Bloom filter of ``doc_id`` per row group, so a reader
can take stripes in parallel and skip those without the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.llm.batches import blocks, in_small_batches
from caisse.llm.tokens import encoder

#: Rows between two entries of the row index.
INDEX_STRIDE = 1000
#: Distinct pieces each worker remembers, about 200 MB; this job needs little other memory.
REMEMBERED = 1_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode whole texts, end each with ``end_id`` and write them to ``path`` in ``doc_id`` order.

    Each row also holds its file's number (``shard``) and how many ids stand
    before it there (``shard_start``).  A null text counts as empty; a null
    ``doc_id`` sorts first; repeated ids are kept, next to each other.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer, REMEMBERED).encode
        for batch in batches:
            for block in blocks(batch.column(1), 4 << 20):
                ids, counts = encode(block)
                ids = np.insert(ids.astype(np.int32), np.cumsum(counts), end_id)
                counts = counts + 1
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.record_batch([
                    batch.column(0).slice(block.first, block.rows),
                    pa.array(np.full(block.rows, shard), pa.int32()),
                    pa.array(written + ends - counts), lists], ["doc_id", "shard", "shard_start", "ids"])
                written += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, f"doc_id {kind}, shard int, shard_start bigint, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", INDEX_STRIDE)
     .option("compression", "zstd").orc(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream of the files at ``path``.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), all
    computed from the ids read back.
    """
    files = spark.read.orc(path)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            edges = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.diff(edges).astype(np.int64)),
                                   pa.array(crc, pa.int64())],
                                  ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    kind = files.schema["doc_id"].dataType.simpleString()
    rows = files.select("doc_id", "shard", "shard_start", "ids").mapInArrow(
        checked, f"doc_id {kind}, shard int, shard_start bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = files.groupBy("shard").agg(F.sum(F.size("ids").cast("bigint")).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file, so the window and the broadcast stay small
    before = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
