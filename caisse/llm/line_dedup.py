"""Removing lines that occurred before, up to two edits.

Equal lines are found by their hash.  For lines that differ a little, each line is
split into ``EDITS`` + 1 segments.  Two lines within ``EDITS`` edits share at least
one segment at nearly the same place, so every line looks up its substrings among
the segments of lines of equal or slightly smaller length.  Lines that meet are
compared with an edit-distance automaton that keeps one bit per diagonal of the
band around the main diagonal.

Edits are counted in bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.batches import Block, binary_column, blocks, group_starts, in_small_batches, mix, whole_groups
from caisse.llm.sizes import broadcast_if_small
from caisse.session import fresh_path

EDITS = 2
#: Shorter lines (in bytes) are always kept: they are marks, numbers and short headings.
MIN_BYTES = 10
#: Shorter lines must be equal to count as repeated.
MIN_NEAR_BYTES = 20
#: Lines of one bucket that are compared in one unit of work.
BLOCK = 512
#: Bytes of text whose lines are hashed together; each takes some 40 bytes of memory meanwhile.
TEXT_BYTES = 1 << 18


def _long_lines(block: Block, least: int) -> tuple[np.ndarray, ...]:
    """Row, start, end and hash of the lines with at least ``least`` bytes."""
    rows, starts, ends = block.lines()
    kept = ends - starts >= least
    rows, starts, ends = rows[kept], starts[kept], ends[kept]
    return rows, starts, ends, block.hashes(starts, ends)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct line."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in blocks(batch.column(1), TEXT_BYTES):
            rows, _, _, hashes = _long_lines(block, MIN_BYTES)
            order = np.lexsort((hashes, rows))
            first = order[group_starts(rows[order], hashes[order])]
            yield pa.record_batch([pa.array(ids[block.first + rows[first]]), pa.array(hashes[first].view(np.int64))],
                                  ["doc_id", "line"])


def _segment_bounds(length: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment; the last segments take the remainder."""
    size, more = np.divmod(length, EDITS + 1)
    longer = np.maximum(0, more - (EDITS + 1 - number))
    return size * number + longer, size + (number >= EDITS + 1 - more)


def segment_keys(block: Block, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``(lines, keys, own)`` for every lookup: ``own`` marks the segments of the line itself."""
    length = ends - starts
    for shorter in range(EDITS + 1):  # look among lines that are this much shorter
        other = length - shorter
        for number in range(EDITS + 1):
            at, size = _segment_bounds(other, number)
            low = max(-number, shorter - (EDITS - number))
            high = min(number, shorter + (EDITS - number))
            for shift in range(low, high + 1):
                fits = np.flatnonzero((at + shift >= 0) & (at + shift + size <= length))
                begin = starts[fits] + at[fits] + shift
                place = (other[fits] * (EDITS + 1) + number).astype(np.uint64)
                keys = mix(block.hashes(begin, begin + size[fits]) + mix(place + np.uint64(1)))
                yield fits, keys, shorter == 0 and shift == 0


def _lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = np.empty(0, np.uint64)
        for block in blocks(batch.column(0), TEXT_BYTES):
            _, starts, ends, hashes = _long_lines(block, MIN_NEAR_BYTES)
            _, first = np.unique(hashes, return_index=True)
            first = first[~np.isin(hashes[first], seen)]
            seen = np.append(seen, hashes[first])
            starts, ends, hashes = starts[first], ends[first], hashes[first].view(np.int64)
            for lines, keys, own in segment_keys(block, starts, ends):
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(hashes[lines]),
                                       pa.array(np.full(len(lines), own))], ["bucket", "line", "own"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop lookups of buckets that hold one line only, or no segment of a line itself."""
    for batch in whole_groups(batches, "bucket"):
        bucket, line = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        own = batch.column(2).to_numpy(zero_copy_only=False)
        starts = group_starts(bucket)
        sizes = np.diff(np.append(starts, len(bucket)))
        useful = ((np.minimum.reduceat(line, starts) != np.maximum.reduceat(line, starts))
                  & np.maximum.reduceat(own, starts)) if len(starts) else np.empty(0, bool)
        kept = np.flatnonzero(np.repeat(useful, sizes))
        if len(kept):
            yield batch.take(pa.array(kept))


def _texts_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in blocks(batch.column(1), TEXT_BYTES):
            rows, starts, ends, hashes = _long_lines(block, MIN_NEAR_BYTES)
            order = np.lexsort((starts, hashes, rows))
            first = order[group_starts(rows[order], hashes[order])]
            data = block.data.tobytes()
            yield pa.record_batch([
                pa.array(ids[block.first + rows[first]]), pa.array(hashes[first].view(np.int64)),
                pa.array(starts[first] - block.offsets[rows[first]]),
                pa.array([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary())],
                ["doc_id", "line", "place", "content"])


def _trimmed(a: bytes, b: bytes) -> tuple[bytes, bytes]:
    """Two strings without their common beginning and end, which cost no edits."""
    n = min(len(a), len(b))
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    differ = x[:n] != y[:n]
    head = int(differ.argmax()) if differ.any() else n
    a, b, n = a[head:], b[head:], n - head
    if n:
        differ = x[len(x) - n:] != y[len(y) - n:]
        tail = int(differ[::-1].argmax()) if differ.any() else n
        a, b = a[:len(a) - tail], b[:len(b) - tail]
    return a, b


def within_edits(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Whether each two strings are at most ``EDITS`` edits apart.

    ``state[e]`` has a bit for every diagonal of the band: set if the part of the
    left string that ends there equals the part read of the right one with at
    most ``e`` edits.  All pairs advance together, by one byte a step.
    """
    pairs = [_trimmed(a, b) for a, b in zip(left, right)]
    result = np.zeros(len(pairs), bool)
    sizes = np.array([max(len(a), len(b)) for a, b in pairs], np.int64)
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        count = 1
        while at + count < len(order) and count < 4096 and (count + 1) * sizes[order[at + count]] < 4 << 20:
            count += 1
        live = order[at:at + count]
        at += count
        width = int(sizes[live].max()) + EDITS
        first = np.zeros((len(live), width + 2 * EDITS + 1), np.uint8)
        second = np.zeros((len(live), width + 1), np.uint8)
        for k, p in enumerate(live.tolist()):
            a, b = pairs[p]
            first[k, EDITS:EDITS + len(a)] = np.frombuffer(a, np.uint8)
            second[k, :len(b)] = np.frombuffer(b, np.uint8)
        ends = np.array([len(pairs[p][1]) for p in live.tolist()])
        goal = np.array([len(pairs[p][0]) - len(pairs[p][1]) + EDITS for p in live.tolist()])
        state = [np.full(len(live), ((2 << e) - 1) << EDITS, np.uint8) for e in range(EDITS + 1)]
        band, step = (1 << (2 * EDITS + 1)) - 1, 0
        while len(live):
            done = ends == step
            if done.any():
                ok = (goal[done] >= 0) & (goal[done] <= 2 * EDITS)
                result[live[done]] = ok & (state[EDITS][done] >> np.clip(goal[done], 0, 2 * EDITS) & 1 > 0)
            if step % 8 == 0 or done.any():
                stay = ~done & (state[EDITS] > 0)
                if not stay.all():
                    live, ends, goal, first, second = live[stay], ends[stay], goal[stay], first[stay], second[stay]
                    state = [s[stay] for s in state]
                    if not len(live):
                        break
            equal = np.zeros(len(live), np.uint8)
            for d in range(2 * EDITS + 1):
                equal |= (first[:, step + d] == second[:, step]).astype(np.uint8) << d
            new = [state[0] & equal]
            for e in range(1, EDITS + 1):
                new.append(((state[e] & equal) | state[e - 1] | state[e - 1] >> 1 | new[e - 1] << 1) & band)
            state, step = new, step + 1
    return result


def _profiles(content: pa.Array) -> np.ndarray:
    """How often each of 32 classes of bytes stands in each string; an edit changes two of the counts by one at most."""
    data = binary_column(content)
    lengths = pc.binary_length(data).to_numpy()
    row = np.repeat(np.arange(len(data)), lengths)
    values = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
    return np.bincount(row * 32 + values % 32, minlength=len(data) * 32).reshape(-1, 32).astype(np.int32)


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that have a near one earlier in the corpus, of those that meet in a unit."""
    for batch in whole_groups(batches, "unit"):
        unit, line = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        own, side = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy()
        owner, place, content = batch.column(4).to_numpy(), batch.column(5).to_numpy(), batch.column(6)
        size, profile = pc.binary_length(content).to_numpy(), _profiles(content)
        repeated: set[int] = set()
        apart = 1
        while len(a := np.flatnonzero(unit[apart:] == unit[:-apart])):
            b = a + apart
            later = np.where((owner[a] < owner[b]) | ((owner[a] == owner[b]) & (place[a] < place[b])), line[b], line[a])
            wanted = ((line[a] != line[b]) & (own[a] | own[b]) & ((side[a] != side[b]) | (side[a] == 0))
                      & (np.abs(size[a] - size[b]) <= EDITS)
                      & ~np.isin(later, np.fromiter(repeated, np.int64, len(repeated))))
            a, b, later = a[wanted], b[wanted], later[wanted]
            alike = np.abs(profile[a] - profile[b]).sum(1) <= 2 * EDITS
            a, b, later = a[alike], b[alike], later[alike]
            if len(a):
                near = within_edits(content.take(pa.array(a)).to_pylist(), content.take(pa.array(b)).to_pylist())
                repeated.update(later[near].tolist())
            apart += 1
        yield pa.record_batch([pa.array(np.fromiter(repeated, np.int64, len(repeated)))], ["line"])


def near_repeats(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Lines within ``EDITS`` edits of an earlier, different line; ``owners`` has the first document of each."""
    met = (docs.select("text").mapInArrow(_lookups, "bucket bigint, line bigint, own boolean")
           .repartition("bucket").sortWithinPartitions("bucket")
           .mapInArrow(_meetings, "bucket bigint, line bigint, own boolean")
           .groupBy("bucket", "line").agg(F.max("own").alias("own")).checkpoint())
    wanted = broadcast_if_small(met.select("line").distinct().join(owners, "line"))
    texts = (docs.select("doc_id", "text")
             .mapInArrow(_texts_of_lines, "doc_id bigint, line bigint, place bigint, content binary")
             .join(wanted.withColumnRenamed("owner", "doc_id"), ["line", "doc_id"])
             .dropDuplicates(["line"]))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    sizes = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    block, other = F.pmod(F.xxhash64("line"), parts).cast("int"), F.col("other")
    units = (met.join(sizes, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("unit", F.xxhash64("bucket", F.least("block", other), F.greatest("block", other)))
             .withColumn("side", F.when(F.col("block") == other, 0).when(F.col("block") < other, 1).otherwise(2)))
    return (units.join(texts, "line").select("unit", "line", "own", "side", "doc_id", "place", "content")
            .repartition("unit").sortWithinPartitions("unit").mapInArrow(_later_lines, "line bigint").distinct())


def _rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the listed lines of each text and those that the text itself repeats."""
    for batch in batches:
        lists, texts = batch.column(batch.num_columns - 1), batch.column(batch.num_columns - 2)
        edges = lists.offsets.to_numpy()
        listed = lists.values.to_numpy(zero_copy_only=False)
        filled = lists.is_valid().to_numpy(zero_copy_only=False)
        out, totals, removed = [], [], []
        for block in blocks(texts, TEXT_BYTES):
            rows, starts, ends = block.lines()
            hashes = block.hashes(starts, ends).view(np.int64)
            size = ends - starts
            own = np.arange(block.first, block.last)
            counts = np.where(filled[own], edges[own + 1] - edges[own], 0)
            gone = np.concatenate([listed[edges[k]:edges[k + 1]] for k in own[counts > 0].tolist()] or [listed[:0]])
            salt = lambda r: r.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            keys = mix(hashes.view(np.uint64) ^ salt(rows))
            elsewhere = np.isin(keys, mix(gone.astype(np.int64).view(np.uint64)
                                          ^ salt(np.repeat(np.arange(block.rows), counts))))
            elsewhere &= size >= MIN_BYTES
            order = np.argsort(keys, kind="stable")
            again = np.ones(len(keys), bool)
            again[order[group_starts(keys[order])]] = False
            drop = elsewhere | (again & (size >= MIN_BYTES))
            data = block.data.tobytes()
            row_edges = np.searchsorted(rows, np.arange(block.rows + 1))
            changed = np.bincount(rows, drop, block.rows) > 0
            for k, (a, b) in enumerate(zip(row_edges[:-1].tolist(), row_edges[1:].tolist())):
                if changed[k]:
                    out.append(b"\n".join(data[starts[i]:ends[i]] for i in range(a, b) if not drop[i]))
                else:
                    out.append(data[block.offsets[k]:block.offsets[k + 1]])
            totals.append(np.bincount(rows, minlength=block.rows))
            removed.append(np.bincount(rows, drop, block.rows).astype(np.int64))
        text = pa.array(out, pa.binary()).cast(pa.string())
        whole = texts.is_valid()
        yield pa.record_batch([
            *batch.columns[:-2], pc.if_else(whole, text, pa.scalar(None, pa.string())),
            pa.array(np.concatenate(totals or [[]]).astype(np.int64)),
            pa.array(np.concatenate(removed or [[]]).astype(np.int64))],
            [*batch.schema.names[:-2], "text", "n_lines", "n_removed"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_removed``.

    A line is repeated if an equal one stands earlier, or one within ``EDITS``
    edits; earlier means in a document with a smaller ``doc_id`` or before it in the
    same text.  Lines are judged on the input, whether or not the earlier one is
    kept.

    Null and empty texts stay as they are.  ``doc_id`` is an integer; rows with a
    null id only lose the lines that they repeat themselves.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "lines")
    known = in_small_batches(docs).where(F.col("doc_id").isNotNull())
    known.select("doc_id", "text").mapInArrow(_occurrences, "doc_id bigint, line bigint").write.parquet(path)
    lines = spark.read.parquet(path)
    owners = lines.groupBy("line").agg(F.min("doc_id").alias("owner"))
    near = near_repeats(known, owners).withColumn("near", F.lit(True))
    judged = owners.join(near, "line", "left")
    listed = (lines.join(judged, "line").where(F.col("near") | (F.col("doc_id") != F.col("owner")))
              .groupBy("doc_id").agg(F.collect_set("line").alias("repeated")))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    schema = docs.select(*others).schema.add("text", "string").add("n_lines", "long").add("n_removed", "long")
    mark = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    listed = listed.toDF(f"{mark}id", f"{mark}lines")
    joined = docs.select(*others, "text").join(listed, F.col("doc_id") == F.col(f"{mark}id"), "left").drop(f"{mark}id")
    return (joined.mapInArrow(_rebuilt, schema)
            .select(*docs.columns, *[c for c in ("n_lines", "n_removed") if c not in docs.columns]))
