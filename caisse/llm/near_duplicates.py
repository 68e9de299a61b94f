"""Documents that share most of their five-word shingles.

Documents with the same words form a class and are compared once.  Class
representatives get MinHash signatures and meet in buckets, one for each band of
the signature.  Inside a bucket the signatures of two texts are compared a few
values at a time; a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below ``TOLERANCE``.  The groups that the
remaining pairs form are then compared exactly, on whole texts.

Pairs never leave the task that compares them: it returns how many links each
text has and which texts belong together.  Buckets and groups of over ``BLOCK``
texts are split into blocks, and each pair of blocks is a unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.batches import blocks, group_starts, in_small_batches, mix, whole_groups, windows
from caisse.llm.sizes import broadcast_if_small, stored
from caisse.plans.graph import components_of_pairs
from caisse.session import fresh_path

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4  # a pair at the threshold shares no bucket with probability 0.00003
STEP = 16      # signature values compared before the next look at the posterior
TOLERANCE = 1e-5
BLOCK = 256

_SIGNATURE = BANDS * BAND_ROWS
_FACTORS = np.random.default_rng(11).integers(1, 2**63, _SIGNATURE, dtype=np.uint64) | np.uint64(1)


def shingles(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every shingle, and two hashes of each row's word sequence (0: no words).

    A text of fewer than ``SHINGLE`` words has one shingle, all its words.
    """
    starts, ends = block.words()
    rows, words = block.row_of(starts), block.hashes(starts, ends)
    first, hashes = windows(words, rows, SHINGLE)
    at = np.arange(len(words), dtype=np.uint64)
    counts = np.bincount(rows, minlength=block.rows)
    edge = np.append(0, np.cumsum(counts))
    place = at - edge[rows].astype(np.uint64) if len(words) else at
    sums = []
    for salt in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)):
        total = np.append(np.uint64(0), np.cumsum(mix(words * salt + place), dtype=np.uint64))
        sums.append(total[edge[1:]] - total[edge[:-1]])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    shingle_rows = np.concatenate([rows[first], short])
    order = np.argsort(shingle_rows, kind="stable")
    return shingle_rows[order], np.concatenate([hashes, mix(sums[0][short])])[order], sums[0], sums[1]


def _signatures(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """16 bits of each of ``_SIGNATURE`` minimum hashes, for every row that has shingles."""
    signature = np.zeros((n, _SIGNATURE), np.uint16)
    if len(rows):
        starts = group_starts(rows)
        scratch = np.empty_like(hashes)
        for k, factor in enumerate(_FACTORS):
            np.multiply(hashes, factor, out=scratch)
            signature[rows[starts], k] = (mix(np.minimum.reduceat(scratch, starts)) & np.uint64(0xFFFF))
    return signature


def least_matches(similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """``(values compared, fewest equal ones)`` that keep the posterior at ``TOLERANCE`` or more.

    The prior of the similarity is uniform; equal values follow a binomial law.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    table = []
    for n in range(STEP, _SIGNATURE + 1, STEP):
        for m in range(n + 1):
            likelihood = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid))
            if likelihood[grid >= similarity].sum() >= TOLERANCE * likelihood.sum():
                table.append((n, m))
                break
    return table


def _linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows is linked to through the pairs ``a, b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _in_blocks(members: DataFrame, key: str, node: str, size: str) -> DataFrame:
    """Deal members of large groups to pairs of blocks, so that every pair of members meets.

    Adds ``unit``, what one comparison works on, and ``side``: 0 if the unit holds
    one block, else 1 or 2 for the block the member is in.
    """
    parts = F.ceil(F.col(size) / BLOCK).cast("int")
    block = F.pmod(F.xxhash64(node), parts).cast("int")
    dealt = (members.withColumn("_parts", parts).withColumn("_block", block)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    side = F.when(low == high, 0).when(F.col("_block") == low, 1).otherwise(2)
    return (dealt.withColumn("unit", F.xxhash64(key, low, high)).withColumn("side", side)
            .drop("_parts", "_block", "_other"))


def sign_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the hashes ``high`` and ``low`` of its words (null: none) and its signature."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, hashes, high, low = shingles(block)
                none = np.bincount(rows, minlength=block.rows) == 0
                data = _signatures(rows, hashes, block.rows)
                edges = np.arange(block.rows + 1, dtype=np.int32) * (2 * _SIGNATURE)
                yield pa.record_batch([
                    batch.column(0).slice(block.first, block.rows),
                    pa.array(high.view(np.int64), mask=none), pa.array(low.view(np.int64), mask=none),
                    pa.Array.from_buffers(pa.binary(), block.rows, [None, pa.py_buffer(edges), pa.py_buffer(data)])],
                    ["doc_id", "high", "low", "signature"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        signed, "doc_id bigint, high bigint, low bigint, signature binary")


def _signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), _SIGNATURE)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per band of each signature: the bucket and the text."""
    factors = _FACTORS[:BAND_ROWS]
    for batch in batches:
        if batch.num_rows:
            values = _signature_matrix(batch.column(1)).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = mix((mix(values + np.uint64(1)) * factors).sum(2, dtype=np.uint64)
                       + np.arange(BANDS, dtype=np.uint64) * _FACTORS[-1])
            yield pa.record_batch([pa.array(keys.ravel().view(np.int64)),
                                   pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["bucket", "text_id"])


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the signatures inside each unit and link what may reach the threshold."""
    table = least_matches()
    for batch in whole_groups(batches, "unit"):
        unit, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        side, signature = batch.column(2).to_numpy(), _signature_matrix(batch.column(3))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        apart = 1
        while len(a := np.flatnonzero(unit[apart:] == unit[:-apart])):
            b = a + apart
            wanted = (side[a] != side[b]) | (side[a] == 0)
            a, b, equal = a[wanted], b[wanted], 0
            for n, least in table:
                equal = equal + (signature[a, n - STEP:n] == signature[b, n - STEP:n]).sum(1)
                stay = equal >= least
                a, b, equal = a[stay], b[stay], equal[stay]
            left.append(a)
            right.append(b)
            apart += 1
        label = _linked(len(ids), np.concatenate(left), np.concatenate(right))
        tied = np.flatnonzero(label != np.arange(len(ids)))
        yield pa.record_batch([pa.array(ids[tied]), pa.array(ids[label[tied]])], ["a", "b"])


def _common(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct shingles that each two of ``n`` texts share, as a matrix."""
    order = np.lexsort((rows, hashes))
    rows, hashes = rows[order], hashes[order]
    single = group_starts(hashes, rows)
    rows, hashes = rows[single], hashes[single]
    starts = group_starts(hashes)
    sizes = np.diff(np.append(starts, len(hashes)))
    total = np.zeros((n, n), np.float32)
    total[np.diag_indices(n)] = np.bincount(rows, minlength=n)
    shared = np.repeat(sizes > 1, sizes)
    column = np.repeat(np.cumsum(sizes > 1) - 1, sizes)[shared]
    rows = rows[shared]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        held = np.zeros((n, 4096), np.float32)
        held[rows[part], column[part] - low] = 1
        product = held @ held.T
        product[np.diag_indices(n)] = 0
        total += product
    return total


def _near(texts: pa.Array) -> np.ndarray:
    """Which of these texts are similar to each other, as a matrix."""
    rows, hashes = [], []
    for block in blocks(texts):
        of_block, found, _, _ = shingles(block)
        rows.append(of_block + block.first)
        hashes.append(found)
    common = _common(np.concatenate(rows), np.concatenate(hashes), len(texts)).astype(np.int64)
    size = np.diag(common)
    near = common >= SIMILARITY * (size[:, None] + size - common) - 1e-9
    np.fill_diagonal(near, False)
    return near


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarity of all pairs of a unit: the links of each text and its smallest linked text."""
    for batch in whole_groups(batches, "unit"):
        edges = np.append(group_starts(batch.column(0).to_numpy()), batch.num_rows)
        ids, side = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        copies = batch.column(3).to_numpy()
        links, labels = np.zeros(len(ids), np.int64), ids.copy()
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            n = last - first
            if n < 2:
                continue
            here = side[first:last]
            near = _near(batch.column(4).slice(first, n)) & ((here[:, None] != here) | (here[:, None] == 0))
            links[first:last] = near @ copies[first:last]
            label = _linked(n, *np.nonzero(near))
            labels[first:last] = ids[first:last][label]
        yield pa.record_batch([pa.array(ids), pa.array(links), pa.array(labels)], ["text_id", "links", "linked_to"])


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each unit, in order, that are similar to none kept before.

    Rows marked ``settled`` come first: they were kept earlier and are not returned.
    """
    for batch in whole_groups(batches, "unit"):
        edges = np.append(group_starts(batch.column(0).to_numpy()), batch.num_rows).tolist()
        settled, kept = batch.column(1).to_numpy(zero_copy_only=False), []
        for first, last in zip(edges, edges[1:]):
            old = int(settled[first:last].sum())
            near = _near(batch.column(4).slice(first, last - first)) if last - first > 1 else np.zeros((1, 1), bool)
            if old:
                kept.extend((np.flatnonzero(~near[old:, :old].any(1)) + first + old).tolist())
                continue
            taken: list[int] = []
            for k in range(last - first):
                if not near[k, taken].any():
                    taken.append(k)
            kept.extend(first + k for k in taken)
        yield pa.record_batch([batch.column(3).take(pa.array(kept, pa.int64()))], ["text_id"])


def _candidate_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signed documents, classes of equal words, and the groups that texts with similar signatures form."""
    spark = docs.sparkSession
    path = fresh_path(spark, "signatures")
    sign_texts(docs.where(F.col("doc_id").isNotNull())).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = (signed.where(F.col("high").isNotNull()).groupBy("high", "low")
               .agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")).checkpoint())

    texts = (signed.join(classes.select(F.col("text_id").alias("doc_id"), "high", "low"), ["doc_id", "high", "low"])
             .select(F.col("doc_id").alias("text_id"), "signature"))
    buckets = texts.mapInArrow(_bands, "bucket bigint, text_id bigint").distinct()
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    met = _in_blocks(buckets.join(crowded, "bucket"), "bucket", "text_id", "size").checkpoint()
    candidates = (met.join(texts.dropDuplicates(["text_id"]), "text_id")
                  .select("unit", "text_id", "side", "signature")
                  .repartition("unit").sortWithinPartitions("unit"))
    groups = components_of_pairs(candidates.mapInArrow(_prune, "a bigint, b bigint"), "a", "b",
                                 "text_id", "group_id").checkpoint()
    return signed, classes, groups


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_id``, ``class_id`` and ``n_links``.

    Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more.  ``text_id`` is the smallest id with the same words,
    ``class_id`` the smallest id that links lead to, and ``n_links`` the number of
    other documents linked to this one.  Texts without words are linked to none.
    ``doc_id`` is an integer; rows with a null id are left out, repeated rows count
    as documents of their own.
    """
    signed, classes, groups = _candidate_groups(docs)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    members = broadcast_if_small(groups.join(sizes, "group_id").join(classes, "text_id"))
    whole = (docs.select(F.col("doc_id").alias("text_id"), "text").join(members, "text_id")
             .dropDuplicates(["text_id"]))
    compared = (_in_blocks(whole, "group_id", "text_id", "size").select("unit", "text_id", "side", "copies", "text")
                .repartition("unit").sortWithinPartitions("unit")
                .mapInArrow(_verify, "text_id bigint, links bigint, linked_to bigint").checkpoint())
    joined = components_of_pairs(compared, "text_id", "linked_to", "text_id", "class_id")
    linked = compared.groupBy("text_id").agg(F.sum("links").alias("links")).join(joined, "text_id", "left")
    known = classes.join(linked, "text_id", "left").select(
        "high", "low", "text_id", F.coalesce("class_id", "text_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (signed.select("doc_id", "high", "low").join(known, ["high", "low"], "left")
            .select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id"),
                    F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))


def _apart(texts: DataFrame) -> DataFrame:
    """``text_id`` of a selection of ``texts`` (``group_id, text_id, later, text``).

    No two selected texts are similar, and every other text is similar to a selected one.

    A group of up to ``BLOCK`` texts is settled in one task.  Of a larger one, a first
    block is settled; its other texts are compared with what that block keeps, and
    those similar to none go through the same again.
    """
    left, selected, number = stored(texts, "similar-texts"), [], 0
    while not selected or not left.isEmpty():
        number += 1
        sizes = (left.groupBy("group_id", "later").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("group_id").agg(F.sum("n").alias("size"), F.min(F.struct("later", "n")).alias("head")))
        place = F.xxhash64("text_id", F.lit(number))
        head = ((F.col("later") == F.col("head.later"))
                & (F.pmod(place, F.ceil(F.col("head.n") / BLOCK)) == 0))
        dealt = left.join(sizes, "group_id").withColumn("first", head).withColumn(
            "unit", F.xxhash64("group_id", F.pmod(F.xxhash64(place), F.ceil(F.col("size") / BLOCK))))
        columns = ["unit", "settled", "later", "text_id", "text"]

        def kept(rows: DataFrame) -> DataFrame:
            ordered = rows.select(*columns).repartition("unit").sortWithinPartitions(
                "unit", F.desc("settled"), "later", "text_id")
            return ordered.mapInArrow(_keep, "text_id bigint")

        firsts = dealt.where("first").withColumn("settled", F.lit(False)).withColumn("unit", F.col("group_id"))
        selected.append(stored(kept(firsts), "kept-texts"))
        others = dealt.where("not first").withColumn("settled", F.lit(False))
        if others.isEmpty():
            break
        units = others.select("group_id", "unit").distinct()
        known = (left.join(selected[-1], "text_id").join(units, "group_id").withColumn("settled", F.lit(True)))
        left = stored(left.join(kept(known.select(*columns).unionByName(others.select(*columns))), "text_id"), "similar-texts")
    return reduce(DataFrame.union, selected)


def one_of_each_group(docs: DataFrame, later: DataFrame | None = None) -> DataFrame:
    """Documents without near copies of others, with all their columns.

    A document goes only if it is similar to one that stays, and no two that stay are
    similar.  Smaller ids stay first; documents whose ``doc_id`` is in ``later`` stay only
    if no other one does instead.  Of rows that repeat both id and text, one is kept.
    Rows with a null id all stay.
    """
    signed, classes, groups = _candidate_groups(docs)
    grouped = broadcast_if_small(groups)
    texts = docs.select(F.col("doc_id").alias("text_id"), "text").join(grouped, "text_id").dropDuplicates(["text_id"])
    if later is None:
        texts = texts.withColumn("later", F.lit(False))
    else:
        marked = later.select(F.col("doc_id").alias("text_id"), F.lit(True).alias("later")).distinct()
        texts = texts.join(marked, "text_id", "left").withColumn("later", F.coalesce("later", F.lit(False)))
    gone = grouped.select("text_id").join(_apart(texts), "text_id", "left_anti").withColumn("gone", F.lit(True))
    copy = F.coalesce(F.col("gone") | (F.col("doc_id") != F.col("text_id")), F.lit(False))
    ids = (signed.select("doc_id", "high", "low").join(classes.join(gone, "text_id", "left"), ["high", "low"], "left")
           .groupBy("doc_id").agg(F.max(copy).alias("copy"), F.count(F.lit(1)).alias("rows")))
    found = broadcast_if_small(ids.where(F.col("copy") | (F.col("rows") > 1)).select("doc_id", "copy"))
    kept = docs.join(found, "doc_id", "left_anti").select(*docs.columns)
    repeated = found.where(~F.col("copy")).select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
                            .dropDuplicates(["doc_id", "text"]))
