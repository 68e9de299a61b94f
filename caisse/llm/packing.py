"""Packing tokenized documents into as few fixed-length training sequences as possible.

Sequences hold ``capacity`` tokens.  What decides a packing is only how many
pieces there are of each length, a table of at most ``capacity`` rows whatever
the corpus.  The plan is made from that table by bin completion: take the
longest piece left, enumerate the fillings of the remaining room that no other
filling dominates, and go on with the fullest.  A filling is used as often as
its lengths allow.  Other fillings are tried by branch and bound: a branch ends
once its unused room shows that it can't beat the best plan so far, which is
best-fit decreasing at first.  Pieces then look up their place by their rank
among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.llm.batches import blocks, in_small_batches
from caisse.llm.tokens import encoder
from caisse.session import fresh_path

#: Bin completions that the search may try.
SEARCH_STEPS = 10_000
#: Levels of the search that keep their list of fillings; bounds its memory.
OPEN = 50

Plan = list[tuple[tuple[int, ...], int]]


def _largest_at_most(counts: np.ndarray) -> np.ndarray:
    """For every room 0..capacity, the largest length in stock that fits (0: none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def best_fit_decreasing(counts: np.ndarray) -> Plan:
    """The incumbent: each opened sequence takes the longest piece that fits, again and again."""
    left, plan = counts.copy(), []
    capacity = len(counts) - 1
    while left.any():
        fits = _largest_at_most(left)
        room, filling, used = capacity, [], np.zeros_like(left)
        while room:
            length = int(fits[room])
            while length and used[length] >= left[length]:
                length = int(fits[length - 1])
            if not length:
                break
            filling.append(length)
            used[length] += 1
            room -= length
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        plan.append((tuple(filling), times))
    return plan


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound: pieces over half the capacity can't share a sequence, and the rest must fit beside them."""
    capacity = len(counts) - 1
    lengths, half = np.arange(capacity + 1), capacity // 2
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    least = np.arange(half + 1)  # shorter pieces are left out
    beside = number[capacity - least] - number[half]
    room = capacity * beside - (tokens[capacity - least] - tokens[half])
    short = tokens[half] - np.append(0, tokens)[least]
    return int((number[-1] - number[half] + np.maximum(0, -(-(short - room) // capacity))).max())


def fillings(left: np.ndarray, room: int, spare: int) -> Iterator[tuple[tuple[int, ...], bool]]:
    """All fillings of ``room`` that leave at most ``spare`` of it unused, fullest first, longer pieces first.

    The flag tells that another filling dominates it: a piece in stock fits into the
    unused room, or in place of one or two pieces of the filling that are no longer.
    """
    lengths = [n for n in np.flatnonzero(left[:room + 1])[::-1].tolist() if n]
    most = [min(int(left[n]), room // n) for n in lengths]
    sums = [1]  # bit t: some of the shorter pieces add up to t
    for length, times in zip(reversed(lengths), reversed(most)):
        reach = sums[-1]
        for _ in range(times):
            reach |= reach << length
        sums.append(reach & ((2 << room) - 1))
    sums.reverse()

    def exact(at: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        while sums[at] >> total & 1:
            length = lengths[at]
            at += 1
            for times in range(min(most[at - 1], total // length), 0, -1):
                if sums[at] >> (total - times * length) & 1:
                    for tail in exact(at, total - times * length):
                        yield (length,) * times + tail

    def dominated(filling: tuple[int, ...], unused: int) -> bool:
        used = Counter(filling)
        pairs = {a + b for a in used for b in used if a != b or used[a] > 1}
        free = [n for n, times in zip(lengths, most) if times > used[n]]
        return any(any(part < n <= part + unused for part in (0, *used)) or any(part <= n <= part + unused for part in pairs)
                   for n in free)

    for total in range(room, max(room - spare, 0) - 1, -1):
        if sums[0] >> total & 1:
            for filling in exact(0, total):
                yield filling, dominated(filling, room - total)


def complete_bins(counts: np.ndarray, steps: int = SEARCH_STEPS) -> Plan:
    """A plan ``[(lengths of one sequence, number of such sequences)]`` for ``counts[length]`` pieces.

    The search ends when the plan reaches the lower bound, when no better one exists,
    or after ``steps`` fillings.
    """
    capacity = len(counts) - 1
    total = int((counts * np.arange(capacity + 1)).sum())
    best = best_fit_decreasing(counts)
    fewest, least = sum(times for _, times in best), fewest_sequences(counts)

    def completions(left: np.ndarray, spare: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Sequences with the longest piece left, as often as the stock allows and once."""
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        for filling, dominated in fillings(rest, capacity - longest, spare):
            lengths = (longest, *filling)
            if dominated:
                yield lengths, 0
                continue
            need = np.bincount(lengths, minlength=capacity + 1)
            times = int((left[need > 0] // need[need > 0]).min())
            yield lengths, times
            if times > 1:
                yield lengths, 1

    plan: Plan = []
    allowed = (fewest - 1) * capacity - total  # unused room in a better plan
    stack = [[counts, 0, allowed, 0]]  # pieces left, unused room so far and from here on, options tried
    opened: dict[int, Iterator[tuple[tuple[int, ...], int]]] = {}
    while stack and fewest > least and steps > 0:
        depth = len(stack)
        left, waste, spare, tried = stack[-1]
        del plan[depth - 1:]
        if depth not in opened:
            opened[depth] = islice(completions(left, spare), tried, None)
            opened.pop(depth - OPEN, None)  # made again if the search comes back to it
        option = next(opened[depth], None)
        if option is None:
            stack.pop()
            del opened[depth]
            continue
        stack[-1][3] += 1
        steps -= 1
        lengths, times = option
        waste += (capacity - sum(lengths)) * times
        if not times or waste > allowed:
            continue
        plan.append(option)
        left = left - times * np.bincount(lengths, minlength=capacity + 1)
        if left.any():
            stack.append([left, waste, allowed - waste, 0])
        else:
            best, fewest = list(plan), sum(times for _, times in plan)
            allowed = (fewest - 1) * capacity - total
    return best


def cut_and_count(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut only those longer than ``capacity``.

    Longer documents are cut into pieces of ``capacity`` tokens; the first piece
    may be shorter.  ``part`` and ``place`` number the pieces of one length
    inside the task that made them.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        encode = encoder(tokenizer).encode
        end = np.array([end_id], "<u4")
        for batch in batches:
            for block in blocks(batch.column(1), 2 << 20):
                ids, counts = encode(block)
                ends = np.cumsum(counts)
                source, number, start, length, crc = [], [], [], [], []
                for row, (last, n) in enumerate(zip(ends.tolist(), counts.tolist())):
                    whole = np.concatenate([ids[last - n:last], end]).astype("<u4")
                    head = len(whole) % capacity or capacity
                    edges = [0, *range(head, len(whole) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        source.append(row)
                        number.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(whole[a:b]))
                length = np.array(length, np.int64)
                order = np.argsort(length, kind="stable")
                held = np.bincount(length, minlength=capacity + 1)
                place = np.empty(len(length), np.int64)
                place[order] = (np.arange(len(length)) - np.repeat(np.cumsum(held) - held, held)
                                + seen[length[order]])
                seen += held
                yield pa.record_batch([
                    batch.column(0).slice(block.first, block.rows).take(pa.array(source)),
                    pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length),
                    pa.array(crc, pa.int64()), pa.array(np.full(len(length), part), pa.int32()),
                    pa.array(place)], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint")


def _places(plan: Plan) -> tuple[np.ndarray, ...]:
    """Sorted intervals of (length, rank): first rank, sequence of that rank and offset in it."""
    rows, sequence = [], 0
    used: dict[int, int] = {}
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return tuple(np.array(column, np.int64) for column in zip(*sorted(rows)))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is one piece holding only the end id.  Equal ids or
    repeated rows are packed as separate documents; an empty table gives an
    empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "packing-pieces")
    cut_and_count(docs, tokenizer, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["n"]
    if not counts.any():
        plan: Plan = [((capacity,), 0)]
    else:
        plan = complete_bins(counts)
    lengths, ranks, sequences, offsets = _places(plan)
    keys = (lengths << 44) + ranks

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(5).to_numpy() + batch.column(6).to_numpy()
            at = np.searchsorted(keys, (batch.column(3).to_numpy() << 44) + rank, "right") - 1
            yield pa.record_batch([*batch.columns[:5], pa.array(sequences[at] + rank - ranks[at]),
                                   pa.array(offsets[at])],
                                  [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pieces.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place", "before")
            .mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                               "sequence_id bigint, offset bigint"))
