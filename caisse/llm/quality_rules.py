"""Quality filter over document statistics.

Hard rules reject very short and very repetitive texts.  The rest is judged by
gradient-boosted trees over the statistics of the text, fitted on labelled
documents.  More symbols, repeated lines or repeated passages can only lower the
probability of being kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.batches import Block, blocks, group_starts, in_small_batches, mix, windows
from caisse.llm.boosted_trees import Trees, fit_trees
from caisse.llm.labelled import labelled_sample

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Documents that the trees give a lower probability of good quality are dropped.
THRESHOLD = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and how the probability may follow it (-1: never rise).
FEATURES = {"log_words": 0, "chars_per_word": 0, "symbols_per_char": -1, "duplicate_lines_per_line": -1,
            "repeated_word_share": -1, "capitals_per_char": 0, "exclamations_per_word": -1,
            "equal_neighbours_per_word": -1, "stops_per_word": 0, "single_char_word_share": 0}


def _kinds(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _kinds(b"#*$%&|<>")
_CAPITALS = _kinds(bytes(range(0x41, 0x5B)))
_MARKS = _kinds(b"!")
_STOPS = _kinds(b".,;:?")
_CHARACTER_STARTS = ~_kinds(bytes(range(0x80, 0xC0)))


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes found twice or more in a row: all their places, and those after the first."""
    keys = mix(hashes ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    starts = group_starts(keys[order])
    sizes = np.diff(np.append(starts, len(keys)))
    many = np.repeat(sizes > 1, sizes)
    later = many.copy()
    later[starts] = False
    return order[many], order[later]


def statistics(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of every row of a block."""
    n = block.rows
    starts, ends = block.words()
    rows = block.row_of(starts)
    hashes = block.hashes(starts, ends)
    per_row = lambda at, weights=None: np.bincount(at, weights, n)[:n]
    flagged = lambda table: np.add.reduceat(np.append(table[block.data], False), block.offsets[:-1],
                                            dtype=np.int64) * (np.diff(block.offsets) > 0)

    n_words = per_row(rows)
    characters = np.append(0, np.cumsum(_CHARACTER_STARTS[block.data]))
    word_chars = per_row(rows, characters[ends] - characters[starts])

    line_rows, line_starts, line_ends = block.lines()
    words_before = np.searchsorted(starts, [line_starts, line_ends])
    filled = words_before[1] > words_before[0]
    line_rows = line_rows[filled]
    _, repeated_lines = _repeats(line_rows, block.hashes(line_starts[filled], line_ends[filled]))
    n_dup_lines = per_row(line_rows[repeated_lines])

    first, window_hashes = windows(hashes, rows, WINDOW)
    found, _ = _repeats(rows[first], window_hashes)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first[found], 1)
    np.add.at(change, first[found] + WINDOW, -1)
    n_repeat_words = per_row(rows[np.cumsum(change)[:-1] > 0])

    neighbours = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    n_symbols = flagged(_SYMBOLS)
    counts = np.column_stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]).astype(np.int64)
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.column_stack([
        np.log1p(n_words), word_chars / some_words, n_symbols / some_chars,
        n_dup_lines / np.maximum(per_row(line_rows), 1), n_repeat_words / some_words,
        flagged(_CAPITALS) / some_chars, flagged(_MARKS) / some_words, per_row(rows[neighbours]) / some_words,
        flagged(_STOPS) / some_words, per_row(rows[characters[ends] - characters[starts] == 1]) / some_words])
    return counts, features


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = 10_000, max_chars: int = 50_000) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents of at most ``max_chars`` characters."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(b)[1] for b in blocks(batch.column(1))]
            table = np.concatenate(found) if found else np.empty((0, len(FEATURES)))
            yield pa.record_batch([batch.column(0), batch.column(2), *map(pa.array, table.T.copy())],
                                  ["doc_id", "quality", *FEATURES])

    sample = labelled_sample(docs, labels, rows, max_chars)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, quality int, " + ", ".join(f"{f} double" for f in FEATURES)
    table = sample.mapInArrow(measured, schema).toPandas().sort_values("doc_id")  # at most ``rows`` rows
    return fit_trees(table[list(FEATURES)].to_numpy(float), table["quality"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` for every document.

    A null or empty text has no words and fails the hard rules.  Repeated rows
    are judged one by one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts, features = statistics(block)
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows),
                                       *map(pa.array, counts.T.copy()), pa.array(trees.score(features))],
                                      ["doc_id", *COUNTS, "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", score double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words")
                                               > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (in_small_batches(docs).select("doc_id", "text").mapInArrow(judged, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD)))
