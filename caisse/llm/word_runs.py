"""Finding stretches of a text that repeat one group of words again and again.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p``
apart are equal), at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words long, that
can't be extended.

Words are read in order.  Every block of ``2**k`` words that has been completed gets
a catcher.  The catcher compares the last ``2**k`` words with its block as further
words arrive, up to ``2**k`` of them.  If they are equal, a square has been found: a
group of words that stands twice in a row.  A run with a period from ``2**(k-1) + 1`` to
``2**k`` holds a whole block and its neighbour copy, so some catcher meets it.  Squares of
one period that touch merge into a run, which is then extended word by word.

The comparisons of all catchers of one size are made together, on the hashes of all
stretches of that size; those of double size follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.batches import blocks, group_starts, in_small_batches, mix

MIN_REPEATS = 4
MIN_WORDS = 6

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _caught(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)``: the ``size`` words from ``start`` on stand again ``period`` words later.

    Each block of ``size`` words is compared with the stretches that begin more than
    half a block before or behind it, up to a whole block; the nearest match counts.
    """
    rows = np.concatenate([hashes, np.zeros(-len(hashes) % size, np.uint64)]).reshape(-1, size)
    half, own = size // 2, rows[:, :1]
    block, place = np.nonzero(rows[:, half + 1:] == own)
    first = group_starts(block)
    starts, periods = [block[first] * size], [place[first] + half + 1]
    block, place = np.nonzero(rows[:-1, :half] == own[1:])
    last = np.append(group_starts(block)[1:], len(block)) - 1 if len(block) else block
    starts.append(block[last] * size + place[last])
    periods.append(size - place[last])
    block = np.flatnonzero(rows[1:, 0] == rows[:-1, 0])
    starts.append(block * size)
    periods.append(np.full(len(block), size))
    return np.concatenate(starts), np.concatenate(periods)


def _equal_words(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, way: int) -> np.ndarray:
    """How many words from ``at`` on, going ``way`` (1 or -1), equal those ``period`` later."""
    total, active = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(active):
        place = (at[active] + way * total[active])[:, None] + way * np.arange(step)
        later = place + period[active][:, None]
        inside = (place >= 0) & (later < len(words))
        equal = inside & (words[np.where(inside, place, 0)] == words[np.where(inside, later, 0)])
        count = np.where(equal.all(1), step, equal.argmin(1))
        total[active] += count
        active = active[count == step]
    return total


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``(start, length, period)`` of every run, by start and period.

    ``words`` holds hashes of the words of one or several texts of at most ``longest``
    words; between texts stands a value that occurs nowhere else.
    """
    found = [np.empty((0, 3), np.int64)]
    hashes, size = words, 1
    while MIN_REPEATS * (size // 2 + 1) <= longest:
        start, period = _caught(hashes, size)
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            new = np.ones(len(start), bool)
            new[1:] = (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size)
            first = np.flatnonzero(new)
            end = start[np.append(first[1:], len(start)) - 1] + size
            start, period = start[first], period[first]
            step = max(size, 8)
            end = end + _equal_words(words, end, period, step, 1) + period
            start = start - _equal_words(words, start - 1, period, step, -1)
            long = end - start >= np.maximum(MIN_REPEATS * period, MIN_WORDS)
            found.append(np.stack([start, end - start, period], 1)[long])
        hashes = mix(hashes[:-size] * _FACTOR + mix(hashes[size:]))
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[group_starts(runs[:, 0], runs[:, 1])]  # the same stretch also has multiples of its period
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            data, edges = block.data.tobytes(), block.offsets.tolist()
            texts = [data[a:b].split() for a, b in zip(edges, edges[1:])]  # splits at the same bytes as Block.words
            counts = np.array([len(t) for t in texts])
            begin = np.cumsum(counts + 1) - counts - 1
            words = mix(np.arange(int(counts.sum()) + len(texts), dtype=np.uint64) + _FACTOR)
            inside = np.ones(len(words), bool)
            inside[begin + counts] = False
            words[inside] = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, int(counts.sum())).view(np.uint64)
            runs = find_runs(words, int(counts.max()))
            owner = np.searchsorted(begin, runs[:, 0], "right") - 1
            runs[:, 0] -= begin[owner]
            per_text = np.searchsorted(owner, np.arange(block.rows + 1))
            for k in np.unique(owner).tolist():
                kept = np.ones(counts[k], bool)
                for start, length, period in runs[per_text[k]:per_text[k + 1]].tolist():
                    kept[start + period:start + length] = False
                texts[k] = list(compress(texts[k], kept.tolist()))
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
            yield pa.record_batch([
                batch.column(0).slice(block.first, block.rows), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), fields),
                pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed``, the words left joined by single spaces.

    ``runs`` lists start, length and period by start, then period.  Of each run the
    first period stays; a word goes if any run repeats it.  Null and empty texts have no
    words.  Repeated rows and null ids are treated like others; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        _runs_of_texts, f"doc_id {kind}, n_words bigint, "
                        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each text, its most repetitive run, and digests of all runs and of the collapsed text."""
    def more_repeats(best, run):
        ahead = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(ahead, run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = F.col("best")
    return collapse_runs(docs).withColumn("best", F.aggregate("runs", none, more_repeats)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
