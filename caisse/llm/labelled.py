"""Labelled documents for fitting the quality models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in FOLDS is held out of all fitting, by the checksum of its id.
FOLDS = 5


def held_out(doc_id: Column | str) -> Column:
    """True for documents no model may learn from; they measure its accuracy."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, max_chars: int) -> DataFrame:
    """At most ``rows`` documents with their ``quality``, drawn by a hash of the id.

    Held-out documents, null labels and texts over ``max_chars`` characters are
    left out, so the sample fits one machine whatever the corpus.
    """
    drawn = (labels.where(~held_out("doc_id") & F.col("quality").isNotNull())
             .select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``rows`` rows
            .where(F.length("text") <= max_chars).select("doc_id", "text", "quality"))
