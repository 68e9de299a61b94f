"""Removing passages that occurred before, wherever they begin, over the whole corpus.

Every byte that lies in a ``MATCH``-byte string which also starts earlier is removed.
Sorting all suffixes of a corpus to find such strings costs many times its size on
disk.  Only a sample of the suffixes is sorted here, chosen by content as induced
sorting does: in every ``MATCH`` bytes, the suffix whose first ``GRAM`` bytes hash
lowest.  Equal strings choose equal suffixes, so what holds for the others follows
from the sample.

1. Tuples of each sampled suffix (its first bytes, its context, document, position) go
   through one external sort, spilled to disk by Spark.  Neighbours with equal contexts
   repeat each other over the whole context.
2. Suffixes that begin alike but differ within their context meet again with the bytes
   around them, which tells how far each one agrees with an earlier one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.llm.batches import Block, blocks, group_starts, in_small_batches, mix, whole_groups
from caisse.llm.sizes import MOST_ROWS, broadcast_if_small, stored

MATCH = 100
GRAM = 50
SPAN = MATCH - GRAM  # bytes before a sampled suffix that a string through it can reach
#: Differing contexts of one suffix beginning that are compared in one task; more are compared by joins.
CROWDED = 5_000


def sampled_suffixes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the sampled suffixes of a block, and hashes of their first ``GRAM`` bytes."""
    n = len(block.data) - MATCH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = n + SPAN
    at = np.arange(grams)
    hashes = block.hashes(at, at + GRAM)
    # the hash decides, then the position: the leftmost of equal ones is taken
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= SPAN + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SPAN + 1 - width
    least = np.minimum(least[:n], least[rest:rest + n])
    starts = np.arange(n)
    whole = block.row_of(starts) == block.row_of(starts + MATCH - 1)
    chosen = np.unique(least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return chosen, hashes[chosen]


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            chosen, keys = sampled_suffixes(block)
            rows = block.row_of(chosen)
            low = np.maximum(chosen - SPAN, block.offsets[rows])
            high = np.minimum(chosen + MATCH, block.offsets[rows + 1])
            context = mix(block.hashes(low, high) + (chosen - low).astype(np.uint64))
            yield pa.record_batch([
                pa.array(keys.view(np.int64)), pa.array(context.view(np.int64)), pa.array(ids[block.first + rows]),
                pa.array(chosen - block.offsets[rows]),
                pa.array(((chosen - low) * 256 + high - chosen).astype(np.int32))],
                ["key", "context", "doc_id", "place", "reach"])


_FOUND = "doc_id bigint, first bigint, past bigint, key bigint"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the sorted tuples: passages repeated over their whole context, and suffixes to look at again.

    The latter have a ``key``.  They are the first suffix with each context, where
    contexts differ or where the tuples of a key may continue in another task.
    """
    held, last_key, last_context, opening = None, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, context, doc, place, reach = (c.to_numpy() for c in batch.columns)
        before_key = np.append(key[:1] if last_key is None else last_key, key[:-1])
        before_context = np.append(~context[:1] if last_context is None else last_context, context[:-1])
        same_key = key == before_key
        if last_key is None:
            same_key[0], opening = False, key[0]
        repeat = same_key & (context == before_context)
        first, past = place - reach // 256, place + reach % 256
        gone = repeat & (past - first >= MATCH)
        # the first suffix of a key is held back until another context of the key turns up
        heads = np.flatnonzero(~repeat)
        other = same_key[heads]
        follows = np.append(other[1:], False)
        again = heads[other | follows | (key[heads] == opening)]
        if held is not None and len(heads) and other[0]:
            yield pa.record_batch([pa.array([v], pa.int64()) for v in held], ["doc_id", "first", "past", "key"])
        if len(heads):
            k = heads[-1]
            held = None if k in again[-1:] else (doc[k], place[k], reach[k], key[k])
        yield pa.record_batch([
            pa.array(np.concatenate([doc[gone], doc[again]])), pa.array(np.concatenate([first[gone], place[again]])),
            pa.array(np.concatenate([past[gone], reach[again].astype(np.int64)])),
            pa.array(np.concatenate([key[gone], key[again]]),
                     mask=np.arange(gone.sum() + len(again)) < gone.sum())], ["doc_id", "first", "past", "key"])
        last_key, last_context = key[-1], context[-1]
    if held is not None:  # the key may go on in the next task
        yield pa.record_batch([pa.array([v], pa.int64()) for v in held], ["doc_id", "first", "past", "key"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each suffix to look at again."""
    for batch in batches:
        ids, lists = batch.column(0), batch.column(2)
        edges = lists.offsets.to_numpy()
        place, reach, key, alike = (c.to_numpy(zero_copy_only=False) for c in lists.values.flatten())
        for block in blocks(batch.column(1)):
            data = block.data.tobytes()
            a, b = edges[block.first], edges[block.last]
            rows = np.repeat(np.arange(block.rows), np.diff(edges[block.first:block.last + 1]))
            at = block.offsets[rows] + place[a:b]
            low, high = at - reach[a:b] // 256, at + reach[a:b] % 256
            yield pa.record_batch([
                pa.array(key[a:b]), ids.take(pa.array(block.first + rows)), pa.array(place[a:b]),
                pa.array(at - low), pa.array([data[i:j] for i, j in zip(low.tolist(), high.tolist())], pa.binary()),
                pa.array(alike[a:b])], ["key", "doc_id", "place", "left", "content", "n"])


def _window_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, hashes of the ``SPAN`` + 1 strings through it, and whether the text holds them."""
    block = next(blocks(batch.column(4), 1 << 62))
    begin = (block.offsets[:-1] + batch.column(3).to_numpy())[:, None] - np.arange(SPAN + 1)
    held = (begin >= block.offsets[:-1, None]) & (begin + MATCH <= block.offsets[1:, None])
    safe = np.where(held, begin, 0)
    ends = np.where(held, begin + MATCH, 0)
    return block.hashes(safe.ravel(), ends.ravel()).reshape(begin.shape), held


def _agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings through suffixes of one key that an earlier suffix has too."""
    for batch in whole_groups(batches, "key"):
        order = np.lexsort((batch.column(2).to_numpy(), batch.column(1).to_numpy(), batch.column(0).to_numpy()))
        batch = batch.take(pa.array(order))
        hashes, held = _window_hashes(batch)
        key, doc, place = (batch.column(k).to_numpy() for k in range(3))
        found_doc, found_first = [], []
        for back in range(SPAN + 1):
            rows = np.flatnonzero(held[:, back])
            value = mix(hashes[rows, back] ^ key[rows].view(np.uint64))
            by_value = np.argsort(value, kind="stable")  # earlier suffixes stay first
            again = np.ones(len(rows), bool)
            again[by_value[group_starts(value[by_value])]] = False
            found_doc.append(doc[rows[again]])
            found_first.append(place[rows[again]] - back)
        first = np.concatenate(found_first)
        yield pa.record_batch([pa.array(np.concatenate(found_doc)), pa.array(first), pa.array(first + MATCH)],
                              ["doc_id", "first", "past"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string through a suffix of a crowded key."""
    for batch in batches:
        for low in range(0, batch.num_rows, 2000):
            part = batch.slice(low, 2000)
            hashes, held = _window_hashes(part)
            rows, back = np.nonzero(held)
            yield pa.record_batch([pa.array(hashes[held].view(np.int64)), part.column(1).take(pa.array(rows)),
                                   pa.array(part.column(2).to_numpy()[rows] - back)], ["string", "doc_id", "first"])


def repeated_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, first, past``: byte ranges that together cover every repeated string of ``docs``."""
    tuples = docs.select("doc_id", "text").mapInArrow(
        _tuples, "key bigint, context bigint, doc_id bigint, place bigint, reach int")
    order = ["key", "context", "doc_id", "place"]
    found = stored(tuples.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, _FOUND),
                   "sorted-suffixes")
    open_ends = found.where(F.col("key").isNotNull())
    alike = open_ends.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    asked = stored(open_ends.join(alike, "key").select("doc_id", F.col("first").alias("place"),
                                                       F.col("past").alias("reach"), "key", "n"), "open-suffixes")
    by_doc = asked.groupBy("doc_id").agg(F.collect_list(F.struct("place", "reach", "key", "n")).alias("suffixes"))
    if asked.count() <= MOST_ROWS:
        by_doc = F.broadcast(by_doc)
    around = stored(docs.select("doc_id", "text").join(by_doc, "doc_id").mapInArrow(
        _contexts, "key bigint, doc_id bigint, place bigint, left bigint, content binary, n bigint"), "contexts")
    compared = (around.where(F.col("n") <= crowded).drop("n").repartition("key").sortWithinPartitions("key")
                .mapInArrow(_agreements, "doc_id bigint, first bigint, past bigint"))
    strings = (around.where(F.col("n") > crowded).drop("n")
               .mapInArrow(_strings, "string bigint, doc_id bigint, first bigint")
               .withColumn("order", F.col("doc_id").cast("decimal(38,0)") * F.lit(1 << 40).cast("decimal(13,0)")
                           + F.col("first")))
    earliest = strings.groupBy("string").agg(F.min("order").alias("earliest"))
    spread = (strings.join(earliest, "string").where(F.col("order") > F.col("earliest"))
              .select("doc_id", "first", (F.col("first") + MATCH).alias("past")))
    return found.where(F.col("key").isNull()).select("doc_id", "first", "past").union(compared).union(spread)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping and touching passages of each document."""
    for batch in batches:
        lists = batch.column(1)
        edges = lists.offsets.to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(edges))
        first, past = (c.to_numpy()[edges[0]:edges[-1]] for c in lists.values.flatten())
        order = np.lexsort((first, row))
        row, first, past = row[order], first[order], past[order]
        shift = row * (int(past.max(initial=0)) + 2)  # keeps the passages of different rows apart
        reached = np.maximum.accumulate(past + shift)
        new = np.append(True, first[1:] + shift[1:] > reached[:-1])[:len(row)]
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(row)) - 1
        spans = pa.StructArray.from_arrays([pa.array(first[starts]), pa.array(reached[ends] - shift[ends])],
                                           ["first", "past"])
        counts = np.append(0, np.cumsum(np.bincount(row[starts], minlength=batch.num_rows)))
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)],
                              ["doc_id", "passages"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the covered bytes of each text."""
    for batch in batches:
        lists, copy = batch.column(2), batch.column(3).to_numpy(zero_copy_only=False)
        edges = lists.offsets.to_numpy()
        first, past = (c.to_numpy(zero_copy_only=False) for c in lists.values.flatten())
        out: list[list] = [[], [], [], [], []]
        for block in blocks(batch.column(1)):
            for k in range(block.rows):
                row = block.first + k
                text = block.data[block.offsets[k]:block.offsets[k + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if lists[row].is_valid:
                    np.add.at(change, first[edges[row]:edges[row + 1]], 1)
                    np.add.at(change, past[edges[row]:edges[row + 1]], -1)
                gone = np.cumsum(change[:-1]) > 0 if not copy[row] else np.ones(len(text), bool)
                kept = text[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                for column, value in zip(out, (len(text), len(text) - len(kept), spans,
                                               hashlib.sha256(kept).hexdigest(), kept)):
                    column.append(value)
        yield pa.record_batch([
            batch.column(0), *(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.string()),
            pa.array(out[4], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _same_text(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), F.octet_length(text).alias("size")]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    A byte is removed if it lies in a string of ``MATCH`` bytes of its text that also
    starts earlier: in a document with a smaller ``doc_id``, or before it in the same
    text.  Strings are judged on the input.  ``kept`` holds the remaining bytes, which
    may begin or end inside a character.  A null text counts as empty.  ``doc_id`` is a
    unique integer; rows without one are left out.
    """
    texts = (in_small_batches(docs).where(F.col("doc_id").isNotNull())
             .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # Whole copies are repeats from end to end; only the first of them is searched.
    signed = texts.select("doc_id", *_same_text(F.col("text"))).where(F.col("size") >= MATCH)
    firsts = signed.groupBy("h1", "h2", "size").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = broadcast_if_small(signed.join(firsts.where(F.col("n") > 1), ["h1", "h2", "size"])
                                .where(F.col("doc_id") != F.col("first_id")).select("doc_id"))
    found = (repeated_passages(texts.join(copies, "doc_id", "left_anti")).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "past")).alias("passages"))
             .mapInArrow(_merged, "doc_id bigint, passages array<struct<first:bigint,past:bigint>>")
             .withColumn("copy", F.lit(False)))
    nothing = F.lit(None).cast("array<struct<first:bigint,past:bigint>>")
    marked = found.union(copies.select("doc_id", nothing.alias("passages"), F.lit(True).alias("copy")))
    return (texts.join(broadcast_if_small(marked, MOST_ROWS // 2), "doc_id", "left")
            .select("doc_id", "text", "passages", F.coalesce("copy", F.lit(False)).alias("copy"))
            .mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                              "kept_sha256 string, kept binary"))
