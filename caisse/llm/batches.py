"""Vectorized text handling inside Arrow batches.

Spark hands a Python task its rows as Arrow batches.  The helpers here view the
text column of a batch as one byte array and find words, lines and their hashes
for all rows at once.  Work is done in blocks of about one megabyte, so memory
does not depend on the batch size; a longer text forms a block of its own.

Words are maximal runs of bytes other than space and the controls 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
#: Whole texts are long, so tasks get them in smaller batches than Spark's default of 10,000 rows.
BATCH_ROWS = 2_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Polynomial hashing modulo 2**64: random byte values, an odd base and its inverse.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) <= 4 * BLOCK_BYTES:  # a huge text must not keep its table alive
            _powers[kind] = table
    return table[:n]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after making sure that its session hands at most ``BATCH_ROWS`` rows at a time to Python."""
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    return docs


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def binary_column(column: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """A text or binary column with nulls read as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    elif pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    return column.fill_null(b"").cast(pa.large_binary())


class Block:
    """Consecutive rows ``first..last`` of a batch as bytes; ``offsets`` has one more entry than rows."""

    def __init__(self, first: int, last: int, data: np.ndarray, offsets: np.ndarray) -> None:
        self.first, self.last, self.data, self.offsets = first, last, data, offsets
        self.rows = last - first
        self._prefix: np.ndarray | None = None

    def starts_of_rows(self) -> np.ndarray:
        """Flags of the bytes that begin a row."""
        flags = np.zeros(len(self.data), bool)
        begins = self.offsets[:-1]
        flags[begins[begins < self.offsets[1:]]] = True
        return flags

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word."""
        inside = ~_SPACE[self.data]
        if not len(inside):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        cut = self.starts_of_rows()
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | cut[1:]
        closes[:-1] &= ~inside[1:] | cut[1:]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end byte of every line (split at line feeds; each row has at least one)."""
        feeds = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([self.offsets[1:], feeds])
        rows = np.concatenate([np.arange(self.rows), self.row_of(feeds)])
        order = np.lexsort((starts, rows))
        by_end = np.lexsort((ends, rows))
        return rows[order], starts[order], ends[by_end]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span, equal for equal bytes wherever they stand."""
        if self._prefix is None:
            n = len(self.data)
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _power_table("up", n), out=self._prefix[1:])
        raw = (self._prefix[ends] - self._prefix[starts]) * _power_table("down", len(self.data) + 1)[starts]
        return mix(raw ^ (ends - starts).astype(np.uint64))


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of whole rows."""
    column = binary_column(column)
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        low, high = offsets[first], offsets[last]
        yield Block(first, last, data[low:high], offsets[first:last + 1] - low)
        first = last
    pa.default_memory_pool().release_unused()  # else every worker keeps what its largest batches took


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` words that stays in one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    whole = np.flatnonzero(rows[:n] == rows[size - 1:])
    return whole, mix(total[whole])


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Positions where a run of equal keys begins, in rows sorted by the keys."""
    n = len(keys[0])
    new = np.zeros(n, bool)
    if n:
        new[0] = True
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def whole_groups(batches, key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches of rows sorted by ``key`` so that no run of equal keys is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(key))
        if held and column[0] == held[0].column(batch.schema.get_field_index(key))[-1] == column[-1]:
            held.append(batch)  # the run goes on through this batch
            continue
        values = column.to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
        ready = [*held, batch.slice(0, last)] if last else held
        if ready:
            yield _joined(ready)
        held = [batch.slice(last)]
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(parts) == 1:
        return parts[0]
    table = pa.Table.from_batches(parts).combine_chunks()
    return table.to_batches()[0]
