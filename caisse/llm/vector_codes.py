"""Compressing vectors to short codes (product quantization) in exact integer arithmetic.

Vectors are cut into equal parts.  Each part position has a codebook, fitted by
rounds that assign every part to its nearest entry and move the entries to the
mean of their parts.

The parts are laid out once, in flat blocks that are sorted along a Hilbert curve
and keep their bounding box and sum.  In each round the distances from a box to the
entries leave a short list of entries that can be nearest to anything inside.  A
block with one such entry hands over its sum as a whole; the parts of other blocks
are compared with their short list only.  The results equal a plain comparison with
all entries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.sizes import broadcast_if_small, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down to integers.
SCALE = 4096
#: Parts in one flat block.
BLOCK = 32
#: Components that are sorted and written together; bounds the memory of a task.
CHUNK = 1 << 20


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor holds null, NaN or infinite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad)


def _integers(values: np.ndarray, dims: int) -> np.ndarray:
    """Vectors as rows of integers; their squared distances must fit 64 bits."""
    whole = np.floor(values.astype(np.float64) * SCALE)
    if whole.size and np.abs(whole).max() > math.isqrt((1 << 63) // dims) // 2 - 1:
        raise ValueError("components are too large for exact 64-bit distances")
    return whole.astype(np.int64).reshape(-1, dims)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each point along a Hilbert curve through the points' bounding box."""
    n_dims = min(points.shape[1], 63)
    bits = min(8, 63 // n_dims)
    low = points.min(0)[:n_dims]
    span = np.maximum(points.max(0)[:n_dims] - low, 1).astype(np.float64)
    x = ((points[:, :n_dims] - low) / span * ((1 << bits) - 1)).astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # turn and mirror the cells of each level
        below = (1 << bit) - 1
        for axis in x:
            inside = (axis >> bit & 1).astype(bool)
            swapped = np.where(inside, 0, (x[0] ^ axis) & below)
            axis ^= swapped
            x[0] ^= np.where(inside, below, swapped)
    for k in range(1, n_dims):
        x[k] ^= x[k - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def flat_blocks(vectors: DataFrame, dims: int, parts: int = PARTS) -> DataFrame:
    """Chunks of vectors, laid out for the rounds and written once.

    A row holds the ids and labels of a chunk and, for every part position, the
    order of its parts along the Hilbert curve, the parts in that order, and the
    box (lowest and highest components) and sum of each block.
    """
    width = dims // parts

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(BLOCK, CHUNK // dims)
            for batch in (whole.slice(at, step) for at in range(0, whole.num_rows, step)):
                flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)
                if len(flat) != batch.num_rows * dims:
                    raise ValueError("vectors differ in length")
                rows = _integers(flat, dims)
                starts = np.arange(0, len(rows), BLOCK)
                orders, values, boxes = [], [], []
                for part in np.split(rows, parts, axis=1):
                    order = np.argsort(hilbert_keys(part), kind="stable")
                    part = part[order]
                    orders.append(order)
                    values.append(part)
                    boxes.append([f.reduceat(part, starts) for f in (np.minimum, np.maximum, np.add)])
                columns = [np.array(orders, np.int32), np.array(values, np.int64), np.array(boxes, np.int64)]
                yield pa.record_batch(
                    [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([batch.column(1).to_pylist()], pa.list_(batch.schema.field(1).type)),
                     *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                    ["ids", "labels", "orders", "parts", "boxes"])

    if dims % parts or not width:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    kind = vectors.schema["label"].dataType.simpleString()
    return stored(vectors.select("vec_id", "label", "embedding").mapInArrow(
        laid_out, f"ids array<bigint>, labels array<{kind}>, orders binary, parts binary, boxes binary"), "vector-blocks")


def nearest_entries(values: np.ndarray, low: np.ndarray, high: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part (ties: the first), and which blocks have it in common by their box alone."""
    below, above = low[:, None] - entries, entries - high[:, None]
    closest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    listed = closest <= farthest.min(1)[:, None]
    sizes = listed.sum(1)
    nearest = np.repeat(listed.argmax(1), BLOCK)
    for size in np.unique(sizes[sizes > 1]).tolist():
        blocks = np.flatnonzero(sizes == size)
        short = np.nonzero(listed[blocks])[1].reshape(-1, size)
        at = np.minimum(blocks[:, None] * BLOCK + np.arange(BLOCK), len(values) - 1)
        distance = np.zeros((len(blocks), BLOCK, size), np.int64)
        for k in range(values.shape[1]):
            distance += (values[at, k][:, :, None] - entries[short, k][:, None, :]) ** 2
        best = np.take_along_axis(short, distance.argmin(2), 1)
        nearest.reshape(-1, BLOCK)[blocks] = best
    return nearest[:len(values)], sizes == 1


def _unpacked(batch: pa.RecordBatch, row: int, parts: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Order, values, lowest, highest and sums of each part position of a chunk."""
    orders, values, boxes = (np.frombuffer(batch.column(name)[row].as_py(), kind)
                             for name, kind in (("orders", np.int32), ("parts", np.int64), ("boxes", np.int64)))
    n = len(orders) // parts
    width = len(values) // len(orders)
    blocks = -(-n // BLOCK)
    yield from ((order, part, *box) for order, part, box in zip(
        orders.reshape(parts, n), values.reshape(parts, n, width), boxes.reshape(parts, 3, blocks, width)))


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move every entry to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for p, (_, values, low, high, sums) in enumerate(_unpacked(batch, row, parts)):
                    nearest, common = nearest_entries(values, low, high, codebooks[p])
                    count[p] += np.bincount(nearest, minlength=entries)
                    np.add.at(total[p], nearest[::BLOCK][common], sums[common])
                    loose = ~np.repeat(common, BLOCK)[:len(values)]
                    np.add.at(total[p], nearest[loose], values[loose])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel()),
                               pa.array(np.repeat(count.ravel(), width))], ["place", "total", "n"])

    sums = (blocks.select("orders", "parts", "boxes").mapInArrow(summed, "place bigint, total bigint, n bigint")
            .groupBy("place").agg(F.sum("total"), F.sum("n")).collect())  # one row per codebook component
    moved = codebooks.copy().ravel()
    for place, total, n in sums:
        if n:
            moved[place] = total // n
    return moved.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array (part, entry, component), begun with the vectors of the smallest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    start = _integers(np.array([row[0] for row in first]), len(first[0][0]))
    codebooks = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)
    return codebooks


def encode_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error``, the squared distance to the coded vector."""
    parts = len(codebooks)
    kind = blocks.schema["labels"].dataType.elementType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch.column(name)[row].values for name in ("ids", "labels"))
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for p, (order, values, low, high, _) in enumerate(_unpacked(batch, row, parts)):
                    nearest, _ = nearest_entries(values, low, high, codebooks[p])
                    codes[order, p] = nearest
                    error[order] += ((values - codebooks[p][nearest]) ** 2).sum(1)
                edges = np.arange(len(ids) + 1, dtype=np.int32) * parts
                code = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges), pa.py_buffer(codes)])
                yield pa.record_batch([ids, labels, code, pa.array(error)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encoded, f"vec_id bigint, label {kind}, code binary, error bigint")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors of ``vec_id, embedding, label``, and the codebooks.

    Repeated rows and null ids or labels are coded like others; other columns are
    ignored.  All vectors need the same length, a multiple of ``PARTS``; another length
    is an error.  Without usable vectors, both results are empty.
    """
    vectors = usable_vectors(vectors)
    first = vectors.select(F.size("embedding")).first()
    if first is None:
        kind = vectors.schema["label"].dataType.simpleString()
        return (vectors.sparkSession.createDataFrame([], f"vec_id bigint, label {kind}, code binary, error bigint"),
                np.zeros((PARTS, 0, 0), np.int64))
    blocks = flat_blocks(vectors, first[0])
    codebooks = fit_codebooks(vectors, blocks)
    return encode_vectors(blocks, codebooks), codebooks


def code_report(vectors: DataFrame) -> DataFrame:
    """Each vector's code in hexadecimal, its error, the error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(vectors)
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = broadcast_if_small(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
