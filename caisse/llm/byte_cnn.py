"""Document quality from raw bytes: a small convolutional network in numpy.

Learned filters of ``TAPS`` bytes slide over every position of the text.  Their
responses are max-pooled over chunks of 512 bytes that overlap by half, a hidden
layer reads each chunk, and the largest and the mean hidden response over all
chunks of the document give one probability.  Nothing but the bytes of the text
is an input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.batches import Block, blocks, in_small_batches
from caisse.llm.labelled import held_out, labelled_sample

TAPS = 6
FILTERS = 16
HIDDEN = 12
HALF = 256  # bytes; a chunk is two neighbouring halves

#: Documents with a probability below this are rejected.
THRESHOLD = 0.3

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 7) -> Weights:
    draw = np.random.default_rng(seed).normal
    return {
        "taps": draw(0, 0.15, (TAPS, 256, FILTERS)).astype(np.float32),
        "offset": np.zeros(FILTERS, np.float32),
        "hidden": draw(0, 0.3, (FILTERS + 1, HIDDEN)).astype(np.float32),
        "hidden_offset": np.full(HIDDEN, 0.1, np.float32),
        "out": draw(0, 0.3, 2 * HIDDEN).astype(np.float32),
        "out_offset": np.zeros(1, np.float32),
    }


def halves(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half chunks of every row as a byte matrix (zeros past the end), their share of text, and row edges."""
    lengths = np.diff(block.offsets)
    per_row = np.maximum(-(-lengths // HALF), 1)
    edges = np.append(0, np.cumsum(per_row))
    step = np.arange(edges[-1]) - np.repeat(edges[:-1], per_row)
    begin = np.repeat(block.offsets[:-1], per_row) + step * HALF
    end = np.repeat(block.offsets[1:], per_row)
    padded = np.append(block.data, np.zeros(HALF + TAPS, np.uint8))
    view = np.lib.stride_tricks.sliding_window_view(padded, HALF + TAPS - 1)
    data = view[begin]
    short = np.flatnonzero(end - begin < HALF + TAPS - 1)
    data[short] *= np.arange(HALF + TAPS - 1) < (end - begin)[short, None]
    return data, np.minimum(end - begin, HALF).astype(np.float32) / HALF, edges


def responses(weights: Weights, data: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Largest response of each filter in each half chunk, and where it stands."""
    best = np.empty((len(data), FILTERS), np.float32)
    at = np.empty((len(data), FILTERS), np.int32) if where else None
    for low in range(0, len(data), 128):  # keeps the responses of all positions in the cache
        part = data[low:low + 128]
        total = weights["taps"][0].take(part[:, :HALF], 0)
        for k in range(1, TAPS):
            total += weights["taps"][k].take(part[:, k:k + HALF], 0)
        if where:
            at[low:low + 128] = total.argmax(1)
        best[low:low + 128] = total.max(1)
    return best + weights["offset"], at


def _combine(weights: Weights, pooled: np.ndarray, fill: np.ndarray, edges: np.ndarray):
    """Chunk and document layers; returns what the backward pass needs as well."""
    n = len(pooled)
    mate = np.minimum(np.arange(1, n + 1), n - 1)
    mate[edges[1:] - 1] = edges[1:] - 1  # the last half of a row forms a chunk of its own
    second = pooled[mate] > pooled
    chunk = np.maximum(np.where(second, pooled[mate], pooled), 0)
    inputs = np.column_stack([chunk, (fill + fill[mate]) / 2])
    hidden = np.maximum(inputs @ weights["hidden"] + weights["hidden_offset"], 0)
    counts = np.diff(edges)
    top = np.maximum.reduceat(hidden, edges[:-1])
    mean = np.add.reduceat(hidden, edges[:-1]) / counts[:, None]
    document = np.column_stack([top, mean])
    score = 1 / (1 + np.exp(-np.clip(document @ weights["out"] + weights["out_offset"][0], -30, 30)))
    return score, (mate, second, inputs, hidden, counts, top, document)


def score_block(weights: Weights, block: Block) -> np.ndarray:
    """Probability of label 1 for every row; all chunks of the whole text count."""
    data, fill, edges = halves(block)
    return _combine(weights, responses(weights, data)[0], fill, edges)[0]


def _gradients(weights: Weights, data, fill, edges, labels) -> Weights:
    pooled, at = responses(weights, data, where=True)
    score, (mate, second, inputs, hidden, counts, top, document) = _combine(weights, pooled, fill, edges)
    error = ((score - labels) / len(labels)).astype(np.float32)
    to_document = error[:, None] * weights["out"]
    rows = np.repeat(np.arange(len(counts)), counts)
    is_top = hidden == top[rows]
    to_hidden = to_document[rows, :HIDDEN] * is_top + to_document[rows, HIDDEN:] / counts[rows, None]
    to_hidden *= hidden > 0
    to_chunk = (to_hidden @ weights["hidden"].T)[:, :FILTERS] * (inputs[:, :FILTERS] > 0)
    to_pooled = np.where(second, 0, to_chunk)
    np.add.at(to_pooled, mate, np.where(second, to_chunk, 0))
    taps = np.zeros((TAPS, 256 * FILTERS), np.float32)
    column, line = np.arange(FILTERS), np.arange(len(data))[:, None]
    for k in range(TAPS):
        cell = data[line, at + k].astype(np.int64) * FILTERS + column
        taps[k] = np.bincount(cell.ravel(), to_pooled.ravel(), 256 * FILTERS)
    return {"taps": taps.reshape(TAPS, 256, FILTERS), "offset": to_pooled.sum(0),
            "hidden": inputs.T @ to_hidden, "hidden_offset": to_hidden.sum(0),
            "out": document.T @ error, "out_offset": error.sum(keepdims=True)}


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 8, seed: int = 7) -> Weights:
    """Fit the network with Adam on mini-batches of 32 whole documents; an empty sample keeps every text."""
    weights = new_weights(seed)
    if not len(labels):
        weights["out"][:] = 0
        weights["out_offset"][:] = 3
        return weights
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    step, steps = 0, epochs * -(-len(labels) // 32)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), 32):
            rows = np.sort(order[low:low + 32])
            block = next(blocks(texts.take(pa.array(rows)), 1 << 62))
            change = _gradients(weights, *halves(block), labels[rows])
            step += 1
            rate = 0.01 * (1 - step / (steps + 1)) + 0.0005
            for k, g in change.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                               / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return weights


def fit_on_sample(docs: DataFrame, labels: DataFrame, rows: int = 3000, max_chars: int = 20_000) -> Weights:
    """Fit on at most ``rows`` labelled documents of at most ``max_chars`` characters, none of them held out."""
    sample = labelled_sample(docs, labels, rows, max_chars).toPandas().sort_values(["doc_id", "text"])
    return fit(pa.array(sample["text"], pa.string()), sample["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, weights: Weights, column: str = "quality_score") -> DataFrame:
    """Add the probability that a document is of good quality; a null text counts as empty.

    All columns of ``docs`` stay as they are; one named ``column`` is replaced.
    """
    kept = [c for c in docs.columns if c != column]
    at = kept.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # about 100 KB

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_block(shared.value, b) for b in blocks(batch.column(at))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                  [*batch.schema.names, column])

    schema = docs.select(*kept).schema.add(column, "double")
    return in_small_batches(docs).select(*kept).mapInArrow(scored, schema)


def quality_scores(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: keep) for every document."""
    scored = score_quality(docs.select("doc_id", "text"), weights, "score")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
